"""Streaming jobs over the stored tables, read as file streams.

Each job reads its source folder with `readStream`, BATCH_BYTES per micro-batch,
keeps its progress in a checkpoint folder under the shared workspace and maintains its
output with `foreachBatch`. Results do not depend on how rows fall into batches: the
reductions are associative (min/max of a struct key, counts), kept either in Spark's
state store or in a small versioned table, and duplicates across batches are removed by
Spark's streaming deduplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.operators.vectors import materialize
from talentlens.plans.common import Tables
from talentlens.plans.demand import CELL, backfill_of, grid_of, pages_of, state_category_demand_of
from talentlens.plans.submissions import submission_advice_of
from talentlens.schema import PROFILE_SCHEMA, RESULT_PAGE_SCHEMA, SUBMISSION_SCHEMA
from talentlens.sources import demand as dsrc
from talentlens.sources import submissions as ssrc
from talentlens.sources.tables import is_folder, table_path
from talentlens.streaming.tables import BatchOutputs, ChangeLog, VersionedTable

UPSERT_COLUMNS = ["id", "name", "city", "position", "followers", "fetched_at", "copies"]
#: Stored bytes that one micro-batch of a table reads: each batch has a fixed cost, whatever its size.
BATCH_BYTES = 4 * 1024**3


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*",
                files_per_trigger: int | None = 1) -> DataFrame:
    """The files of `folder` as a stream, so many per micro-batch; with None, as many as hold BATCH_BYTES."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("pathGlobFilter", glob).parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table as a stream of its files, whether it is one file or a folder of them."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, files_per_trigger=None)
    return file_stream(spark, tables_dir, schema, f"{name}.parquet", files_per_trigger=None)


def run_to_end(stream_df: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a later call resumes from `checkpoint`."""
    q = (stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def profile_upserts(spark: SparkSession, source: DataFrame, root: str) -> ChangeLog:
    """Keep the latest copy of every profile, and the number of copies seen, from a stream.

    A streaming aggregate holds, per id, the smallest (-fetched_at, columns...) struct and
    the copy count in Spark's state store, so a late older copy never replaces a newer
    one. In update mode each micro-batch emits only the ids it changed; they are appended
    to a change log keyed by batch id, and the table is the newest change of every id.
    """
    others = [c for c in PROFILE_SCHEMA.fieldNames() if c != "id"]
    best = F.min(F.struct((-F.unix_micros("fetched_at")).alias("__k"), *[F.col(c) for c in others]))
    updates = source.groupBy("id").agg(best.alias("best"), F.count(F.lit(1)).alias("copies")).select(
        "id", *[F.col("best").getField(c).alias(c) for c in others], "copies")
    log = ChangeLog(spark, f"{root}/changes", "id")
    run_to_end(updates, lambda batch, batch_id: log.write(batch, batch_id), f"{root}/_checkpoint", "update")
    return log


def stream_profile_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-copy profile table maintained from the profile fetches read as a stream."""
    t = Tables(spark, tables_dir)
    root = t.out("stream_profile_upserts")
    log = profile_upserts(spark, table_stream(spark, t.dir, "profiles", PROFILE_SCHEMA), root)
    return log.current().select(*UPSERT_COLUMNS)


def page_count_stream(spark: SparkSession, t: Tables, source: DataFrame, root: str) -> DataFrame:
    """Demand table kept filled from result pages read as a stream."""
    state = VersionedTable(spark, f"{root}/fresh")

    def merge(batch: DataFrame, batch_id: int) -> None:
        pages = pages_of(batch).where(F.col("usable_count").isNotNull()).select(
            *CELL, F.struct("fetched_at", "page_id", "usable_count").alias("best"))
        prev = state.before(batch_id)
        if prev is not None:
            pages = pages.unionByName(prev)
        state.write(pages.groupBy(*CELL).agg(F.max("best").alias("best")), batch_id)

    run_to_end(source, merge, f"{root}/_checkpoint")
    fresh = state.current()
    grid = grid_of(t.regions, t.categories)
    stored = dsrc.combine_results(t.demand_counts)
    if fresh is None:
        fresh_pages = spark.createDataFrame([], "state string, category string, usable_count bigint, "
                                                "fetched_at timestamp, page_id bigint")
    else:
        fresh_pages = fresh.select(*CELL, F.col("best.usable_count").alias("usable_count"),
                                   F.col("best.fetched_at").alias("fetched_at"),
                                   F.col("best.page_id").alias("page_id"))
    return backfill_of(grid, stored, fresh_pages).select("state", "category", "job_count")


def stream_result_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand table filled from stored result pages read as a stream."""
    t = Tables(spark, tables_dir)
    root = t.out("stream_result_page_counts")
    src = table_stream(spark, t.dir, "result_pages", RESULT_PAGE_SCHEMA)
    return page_count_stream(spark, t, src, root)


ADVICE_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("score_rank", T.IntegerType()),
    T.StructField("suggestions", T.ArrayType(T.StringType())),
])
QUARANTINE_SCHEMA = T.StructType([T.StructField("submission_id", T.LongType()),
                                  T.StructField("reason", T.StringType())])


def submission_advice_stream(spark: SparkSession, t: Tables, source: DataFrame, root: str) -> DataFrame:
    """Advice per submission from a stream of deliveries, each submission once.

    Redeliveries are exact copies and give equal advice, so repeats are dropped inside each
    batch and again when the outputs are read. No state is kept and no row is too late.
    """
    advice = BatchOutputs(spark, f"{root}/advice")
    quarantine = BatchOutputs(spark, f"{root}/quarantine")
    demand = materialize(state_category_demand_of(dsrc.combine_results(t.demand_counts)), small=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ssrc.validated(batch.dropDuplicates(["submission_id"])).persist()
        quarantine.write(ssrc.quarantine_of(checked), batch_id)
        # titles, scores and suggestions all read the parsed rows: without this, each field would parse the payload again
        parsed = materialize(ssrc.parse_valid(checked), small=True)
        adv = submission_advice_of(parsed, t.categories, t.term_vectors, demand)
        advice.write(adv.select(*ADVICE_SCHEMA.fieldNames()), batch_id)
        checked.unpersist()

    run_to_end(source, handle, f"{root}/_checkpoint")
    return advice.read(ADVICE_SCHEMA).dropDuplicates(["submission_id"])


def stream_submission_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice for each submitted edit, once per submission, from the intake stream."""
    t = Tables(spark, tables_dir)
    root = t.out("stream_submission_advice")
    src = table_stream(spark, t.dir, "submissions", SUBMISSION_SCHEMA)
    return submission_advice_stream(spark, t, src, root)


def quarantined_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return BatchOutputs(spark, f"{t.out('stream_submission_advice')}/quarantine").read(
        QUARANTINE_SCHEMA).dropDuplicates(["submission_id"])
