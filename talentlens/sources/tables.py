"""Reading and writing the Parquet tables that every job exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from talentlens.schema import PROFILE_SCHEMA, RESULT_PAGE_SCHEMA, SUBMISSION_SCHEMA
from talentlens.session import scratch_path


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table as stored."""
    return spark.read.parquet(path)


def _shape(dt: T.DataType):
    """A data type with nullability stripped, for comparing declared and stored schemas."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def read_declared(spark: SparkSession, path: str, schema: T.StructType, validate: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema, rejecting files that differ.

    With `validate`, the footers of all files are first merged by a distributed job
    (`mergeSchema`): a file with another type fails the merge, and an extra or missing
    column shows up in the merged schema. Without it the declared schema is applied
    directly, and an incompatible file fails when it is read.
    """
    if not validate:
        return spark.read.schema(schema).parquet(path)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        raise SchemaMismatch(f"{path}: files do not share one schema: {exc}") from exc
    if _shape(merged) != _shape(schema):
        raise SchemaMismatch(f"{path}: stored schema {merged.simpleString()} "
                             f"differs from declared {schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def read_profiles(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_declared(spark, path, PROFILE_SCHEMA, validate)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SUBMISSION_SCHEMA)


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, RESULT_PAGE_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a stage output as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` even when `df` reads `path` itself.

    The result is first written to a fresh staging folder and then copied over the
    target, so the target is never read while it is being replaced. The staging folder
    made by this call is removed afterwards.
    """
    stage = scratch_path(spark, "stage")
    df.write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    _delete(spark, stage)
    return spark.read.parquet(path)
