"""One run from stored pages and profile fetches to published scores, tiers and advice.

Its tables belong together, so they are published together: a run writes them to a folder of
its own, and one pointer names the folder of the newest complete run. Readers follow the
pointer, and see the tables of the run before until the last one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.vectors import broadcast_if_small
from talentlens.plans.advice import advice_of
from talentlens.plans.common import Tables
from talentlens.plans.demand import CELL, build_demand_table
from talentlens.plans.scoring import score_frame, score_parts, tiers_of
from talentlens.plans.titles import classify_titles_of
from talentlens.schema import PROFILE_FIELD_NAMES
from talentlens.session import scratch_path
from talentlens.streaming.tables import VersionedTable


class Release:
    """The tables of one run, not visible to readers before `publish`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.folder = spark, root, scratch_path(spark, "release")

    def write(self, name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def publish(self) -> None:
        VersionedTable(self.spark, self.root).add(self.spark.createDataFrame([(self.folder,)], "folder string"))


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table `name` of the newest complete run under `root`, if there is one."""
    newest = VersionedTable(spark, root).current()
    return None if newest is None else spark.read.parquet(f"{newest.first()['folder']}/{name}")


def release_root(t: Tables) -> str:
    return t.out("published_scores")


def publish_profile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, tiers and advice of every located profile, by the demand table completed from stored pages.

    Publishes the tables demand, title_map, scored_profiles (with all profile columns) and
    advice. A category without a count in a state has demand 1.
    """
    t = Tables(spark, tables_dir)
    release = Release(spark, release_root(t))
    demand = release.write("demand", build_demand_table(spark, tables_dir))
    title_map = release.write("title_map", classify_titles_of(t.titles, t.categories, t.term_vectors))
    counted = demand.where("job_count is not null").select(*CELL, P.log_demand("job_count").alias("demand"))
    rows = t.latest.select("id", *PROFILE_FIELD_NAMES, "fetched_at", "copies", *score_parts(), P.suggestions().alias("suggestions"))
    scored = tiers_of(score_frame(rows, title_map, counted)).join(broadcast_if_small(demand), CELL, "left")
    scored = release.write("scored_profiles", scored.withColumn("score_rank", P.advice_rank("tier", "suggestions").cast("int")))
    release.write("advice", advice_of(scored, "tier"))
    release.publish()
    return published(spark, release.root, "scored_profiles").select(
        "id", "category", "state", "job_count", "demand", "score", "tier", "score_rank", "suggestions")
