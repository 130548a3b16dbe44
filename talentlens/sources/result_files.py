"""Per-state result files: read, filled from stored pages and written back under their names.

A file is `results_<State>.csv` with the header State,Job,Count. Each is written whole under
another name first and takes its own name by one rename, so readers see the old rows or the
new ones, never a part. A run that was stopped leaves a mix of old and filled files, and the
next run fills the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators.vectors import broadcast_if_small
from talentlens.sources.demand import RAW_DEMAND_SCHEMA, parse_stored_count, state_from_file_name

#: Quotes in a text are doubled, and a text may hold line breaks.
_CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
FILES = "results_*.csv"


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line, State, Job and Count of every row of the result files in `folder`, all values as text.

    `line` rises within a file. A file is read by one task, as its texts may hold line breaks.
    """
    rows = spark.read.options(**_CSV, multiLine="true", pathGlobFilter=FILES).schema(RAW_DEMAND_SCHEMA).csv(folder)
    # Spark reports names percent-encoded, but for '+'
    name = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    return rows.select(name.alias("file_name"), F.monotonically_increasing_id().alias("line"), "State", "Job", "Count")


def write_result_files(rows: DataFrame, folder: str) -> None:
    """Writes `rows` (file_name, line, State, Job, Count) as one file per name, rows by `line`.

    Files of those names in `folder` are replaced, others stay.
    """
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    numbered = rows.withColumn("file", F.xxhash64("file_name"))
    stage = f"{folder.rstrip('/')}/_new-{uuid.uuid4().hex}"
    (numbered.repartition("file").sortWithinPartitions("file", "line").select("State", "Job", "Count", "file")
     .write.partitionBy("file").options(**_CSV).csv(stage))
    names = {r["file"]: r["file_name"] for r in numbered.select("file", "file_name").distinct().toLocalIterator()}
    fs = path(stage).getFileSystem(conf)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for number, name in sorted(names.items(), key=lambda item: item[1]):
        (part,) = (s.getPath() for s in fs.listStatus(path(f"{stage}/file={number}")) if s.getPath().getName().startswith("part-"))
        files.rename(part, path(path(folder), name), overwrite)
    fs.delete(path(stage), True)


def filled(rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """`rows` of result files; a Count that is no number gives way to that of `fresh` (state, category, fresh_count).

    The state is that of the file's name. Rows without a fresh count keep their text.
    """
    counts = broadcast_if_small(fresh.select(F.col("state").alias("__state"), F.col("category").alias("__job"), "fresh_count"))
    own = parse_stored_count(F.col("Count"))
    joined = rows.withColumn("__of", state_from_file_name(F.col("file_name"))).join(
        counts, (F.col("__of") == F.col("__state")) & (F.col("Job") == F.col("__job")), "left")
    return joined.select("file_name", "line", "State", "Job",
                         F.when(own.isNull() & F.col("fresh_count").isNotNull(), F.col("fresh_count").cast("string"))
                         .otherwise(F.col("Count")).alias("Count"))


def demand_rows(rows: DataFrame) -> DataFrame:
    """state, category and job_count of each row of the result files."""
    return rows.select(state_from_file_name(F.col("file_name")).alias("state"), F.col("Job").alias("category"),
                       parse_stored_count(F.col("Count")).alias("job_count"))
