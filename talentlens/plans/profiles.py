"""Profile-level jobs: ingestion, field extraction, completeness and data-quality reports.

Each job takes (spark, tables_dir) and works on the latest copy of every profile; the
DataFrame-level functions beside them take already loaded frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.vectors import broadcast_if_small
from talentlens.plans.common import Tables
from talentlens.schema import PROFILE_FIELD_NAMES, PROFILE_FIELDS
from talentlens.sources import tables as io


def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw fetches against the declared schema, keep the latest copy of each
    profile and overwrite the clean profile table; reruns write the same table."""
    t = Tables(spark, tables_dir, validate=True)
    path = t.out("profiles_latest")
    io.write_table(t.latest, path)
    return spark.read.parquet(path)


def current_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company name and first job title beside each profile's identity columns."""
    return Tables(spark, tables_dir).latest_of(
        "name", "city", "position", P.company_name().alias("company"), P.first_job_title().alias("job_title"))


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lower-cased job title per profile: first experience title, else position."""
    return Tables(spark, tables_dir).titles.withColumn("title_for_matching", P.title_for_matching("title"))


def profile_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State parsed from the city text, and whether it is one of the known regions."""
    t = Tables(spark, tables_dir)
    states = broadcast_if_small(t.regions.select("state").distinct().withColumn("__known", F.lit(True)))
    df = t.latest_of("city").withColumn("state", P.state_of())
    return (df.join(states, "state", "left")
            .select("id", "city", "state", F.coalesce("__known", F.lit(False)).alias("known_state")))


def profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text that describes a profile for embedding: bio and position joined."""
    return Tables(spark, tables_dir).latest_of(P.profile_text().alias("text"))


def education_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First education entry as one line: degree in field from school."""
    return Tables(spark, tables_dir).latest_of(P.education_text().alias("education_text"))


def profile_count_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education, experience and language counts beside followers and recommendations."""
    return Tables(spark, tables_dir).latest_of(*P.count_features())


def profile_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled count and percentage of the thirteen key fields."""
    return Tables(spark, tables_dir).latest_of(
        P.filled_fields().cast("int").alias("filled_fields"), P.filled_pct().alias("filled_pct"))


def seniority_of(latest: DataFrame) -> DataFrame:
    ph = P.keyword_hits("position").cast("int")
    th = P.keyword_hits(P.first_job_title()).cast("int")
    return latest.select("id", ph.alias("position_hits"), th.alias("title_hits")).withColumn(
        "seniority", P.seniority(F.col("position_hits"), F.col("title_hits")))


def seniority_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seniority from leadership keywords in the position and the first job title."""
    return seniority_of(Tables(spark, tables_dir).latest_of(
        "position", F.array(F.struct(P.first_job_title().alias("title"))).alias("experience")))


def profile_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement codes that apply to each profile, in fixed order."""
    return Tables(spark, tables_dir).latest_of(P.suggestions().alias("suggestions"))


def completeness_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile count, mean completeness and fully filled profiles per country code."""
    df = Tables(spark, tables_dir).latest_of(
        "country_code", P.filled_fields().alias("ff"), P.filled_pct().alias("fp"))
    return df.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.avg("fp").alias("mean_filled_pct"),
        F.sum((F.col("ff") == 13).cast("long")).alias("full_profiles"),
    )


def profile_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile field: NULLs, empties (blank strings, empty arrays) and the filled share.

    One pass computes all 39 counters as a single aggregate; `stack` turns the one row
    into one row per field.
    """
    latest = Tables(spark, tables_dir).latest
    aggs = [F.count(F.lit(1)).alias("rows")]
    types = dict(PROFILE_FIELDS)
    for name in PROFILE_FIELD_NAMES:
        c = F.col(name)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"n_{name}"))
        tname = types[name].typeName()
        if tname == "string":
            empty = c.isNotNull() & (F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) == 0)
        elif tname == "array":
            empty = c.isNotNull() & (F.array_size(c) == 0)
        else:
            empty = F.lit(False)
        aggs.append(F.sum(empty.cast("long")).alias(f"e_{name}"))
    one = latest.agg(*aggs)
    stack = "stack({n}, {items}) as (column_name, nulls, empties)".format(
        n=len(PROFILE_FIELD_NAMES),
        items=", ".join(f"'{n}', n_{n}, e_{n}" for n in PROFILE_FIELD_NAMES))
    out = one.selectExpr("rows", stack)
    return out.select(
        "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("empties", F.lit(0)).cast("bigint").alias("empties"),
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("nulls") - F.col("empties")) / F.col("rows"))
        .alias("filled_share"),
    )


def profile_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles fetched more than once: copies, distinct copies, fetch span, follower change.

    Rows are compared by a digest of all their columns, so only that and two numbers are
    shuffled, and a heavily refetched profile shrinks before the shuffle.
    """
    prof = Tables(spark, tables_dir).profiles
    others = F.struct(*[c for c in prof.columns if c != "fetched_at"])
    digest = F.sha2(F.to_json(others, {"ignoreNullFields": "false"}), 256)
    per_row = prof.select("id", "fetched_at", "followers", digest.alias("digest")).groupBy(
        "id", "fetched_at", "followers", "digest").agg(F.count(F.lit(1)).alias("n"))
    known = F.count("followers")
    return (per_row.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        ((known > 0) & ((known < F.count(F.lit(1))) | (F.min("followers") < F.max("followers")))).alias("changed_followers"),
    ).where(F.col("copies") > 1))
