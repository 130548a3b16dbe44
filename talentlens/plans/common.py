"""Access to the input tables of one folder, with the derived tables most jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions.profile import normalized_title
from talentlens.operators.dedupe import latest_copies
from talentlens.sources import tables as io
from talentlens.session import output_path


class Tables:
    """Input tables under `tables_dir` (one Parquet table per name).

    Profiles are read with the declared schema; `validate` also checks every file's
    footer against it first (the ingestion job does)."""

    def __init__(self, spark: SparkSession, tables_dir: str, validate: bool = False):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self.validate = validate

    def path(self, name: str) -> str:
        return io.table_path(self.dir, name)

    def out(self, name: str) -> str:
        return output_path(self.spark, self.dir, name)

    def raw(self, name: str) -> DataFrame:
        return io.read_table(self.spark, self.path(name))

    @cached_property
    def profiles(self) -> DataFrame:
        return io.read_profiles(self.spark, self.path("profiles"), self.validate)

    @cached_property
    def latest(self) -> DataFrame:
        """Latest copy of every profile, all columns, with the number of fetches in `copies`.

        Jobs that need only some fields take `latest_of`, which shuffles no others."""
        return latest_copies(self.profiles, "id", "fetched_at", "copies")

    def latest_of(self, *cols) -> DataFrame:
        """(id, cols...) of the latest copy of every profile, computing only the given
        columns or expressions before the latest-copy aggregate, so the scan reads just
        the fields they use (nested fields included).

        Copies of one id never share the greatest fetched_at (a promise of the table), so
        these are the values of the latest full copy."""
        exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
        narrow = self.profiles.select("id", "fetched_at", *exprs)
        return latest_copies(narrow, "id", "fetched_at", None).drop("fetched_at")

    @cached_property
    def titles(self) -> DataFrame:
        """(id, title) of the latest copy of every profile, reading only the two source
        fields of the title (nested pruning keeps bios and descriptions out of the scan).

        Copies of one id never share the greatest fetched_at (a promise of the table), so
        the latest title is that of the latest full copy."""
        return self.latest_of(normalized_title().alias("title"))

    @cached_property
    def submissions(self) -> DataFrame:
        return io.read_submissions(self.spark, self.path("submissions"))

    @cached_property
    def result_pages(self) -> DataFrame:
        return io.read_result_pages(self.spark, self.path("result_pages"))

    @cached_property
    def demand_counts(self) -> DataFrame:
        return self.raw("demand_counts")

    @cached_property
    def regions(self) -> DataFrame:
        return self.raw("regions")

    @cached_property
    def categories(self) -> DataFrame:
        return self.raw("job_categories").select("category").where(F.col("category").isNotNull())

    @cached_property
    def term_vectors(self) -> DataFrame:
        return self.raw("term_vectors")
