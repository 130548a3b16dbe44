"""Exactly-once table maintenance for Structured Streaming `foreachBatch` sinks.

`VersionedTable` suits small tables (bounded by a fixed key space): each micro-batch
writes a complete new version to `<root>/batch=<id>`, computed from the newest earlier
version and the batch. If the query stops after a
version is written but before Spark commits the batch, the restart replays the same
batch id and overwrites the same version from the same predecessor, so nothing is
lost or counted twice. Readers take the newest finished version.

`ChangeLog` suits tables that grow with the data: a stateful streaming query emits only
the rows a batch changed, each batch's rows go to `<root>/batch=<id>` (a replay
overwrites them), and the table is the newest change of every key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Finished versions (those with a success marker), oldest first."""
        fs, p, jvm = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/batch={version}"

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest version written by an earlier batch, or None."""
        older = [v for v in self.versions() if v < batch_id]
        return self.spark.read.parquet(self.path(older[-1])) if older else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def add(self, df: DataFrame) -> None:
        """Write `df` as the version after the newest finished one."""
        self.write(df, max(self.versions(), default=-1) + 1)

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(self.path(v[-1])) if v else None


class BatchOutputs:
    """Append-only output whose rows are written per batch id (a replay overwrites)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, schema) -> DataFrame:
        fs, p, _ = _fs(self.spark, self.root)
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root).select(*schema.fieldNames())


class ChangeLog:
    """Changed rows per micro-batch; the current table is each key's newest change."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def current(self) -> DataFrame | None:
        fs, p, _ = _fs(self.spark, self.root)
        if not fs.exists(p):
            return None
        log = self.spark.read.option("basePath", self.root).parquet(self.root)
        cols = [c for c in log.columns if c not in (self.key, "batch")]
        newest = log.groupBy(self.key).agg(F.max(F.struct("batch", *cols)).alias("__n"))
        return newest.select(self.key, *[F.col("__n").getField(c).alias(c) for c in cols])
