"""Per-state demand result files: reading, stacking and writing them as headered CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_DEMAND_SCHEMA = T.StructType(
    [T.StructField("State", T.StringType()), T.StructField("Job", T.StringType()),
     T.StructField("Count", T.StringType())]
)
DEMAND_CSV_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("job_count", T.LongType()),
     T.StructField("state", T.StringType())]
)
CSV_OPTIONS = {"header": "true", "escape": "\"", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def state_from_file_name(file_name: Column) -> Column:
    """'results_<State>.csv' gives '<State>', as is."""
    return F.regexp_replace(F.regexp_replace(file_name, r"^results_", ""), r"\.csv$", "")


def parse_stored_count(text: Column) -> Column:
    """Count text with every ',' removed, read as a decimal; whole numbers only.

    '2,091' gives 2091 and '276.0' gives 276; fractions, junk, '' and blanks give NULL.
    """
    bare = F.regexp_replace(text, ",", "")
    d = bare.try_cast("decimal(38,6)")
    fraction = bare.rlike(r"\.[0-9]*[1-9][0-9]*\s*$")  # the cast drops digits after the sixth
    return F.when(~fraction & (d == F.floor(d)), d.try_cast("bigint"))


def combine_results(stacked: DataFrame) -> DataFrame:
    """One demand row per stacked input row: state from the file name, category as stored."""
    return stacked.select(
        state_from_file_name(F.col("file_name")).alias("state"),
        F.col("job").alias("category"),
        parse_stored_count(F.col("count")).alias("job_count"),
    )


def read_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stack every `results_*.csv` under `folder`, all values as text, with its file name.

    Spark reports file names percent-encoded; they are decoded with '+' kept literal.
    """
    df = (spark.read.options(**CSV_OPTIONS).schema(RAW_DEMAND_SCHEMA)
          .option("pathGlobFilter", "results_*.csv").csv(folder))
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B")
    return df.select(F.url_decode(name).alias("file_name"), F.col("State").alias("state"),
                     F.col("Job").alias("job"), F.col("Count").alias("count"))


def write_demand_csv(demand: DataFrame, folder: str, by_state: bool = True) -> None:
    """Headered CSV: one folder per state, or one combined table of all states."""
    w = demand.select("state", "category", "job_count").write.mode("overwrite").options(**CSV_OPTIONS)
    if by_state:
        w = w.partitionBy("state")
    w.csv(folder)


def read_demand_csv(spark: SparkSession, folder: str, by_state: bool = True) -> DataFrame:
    """Read a demand CSV table back; per-state folders give the state from the folder name."""
    if by_state:
        return (spark.read.options(**CSV_OPTIONS).schema(DEMAND_CSV_SCHEMA).csv(folder)
                .select("state", "category", "job_count"))
    combined = T.StructType([DEMAND_CSV_SCHEMA["state"], DEMAND_CSV_SCHEMA["category"],
                             DEMAND_CSV_SCHEMA["job_count"]])
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(combined).csv(folder)
