"""Rule-based advice: improvement codes, advice rank and message per profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.plans.scoring import scored_profiles, tiers_of, tier_table
from talentlens.schema import SUGGESTION_CODES
from talentlens.plans.common import Tables
from talentlens.sources import tables as io


def advice_of(df: DataFrame, tier_col: str) -> DataFrame:
    """id, name, url, score_rank, score_message, suggestions from rows with a tier and suggestions."""
    return df.select(
        "id", "name", "url",
        P.advice_rank(tier_col, "suggestions").cast("int").alias("score_rank"),
        P.rank_message(P.advice_rank(tier_col, "suggestions")).alias("score_message"),
        "suggestions")


def advise_by_score_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice table from score tiers for every scored profile, written to the shared folder."""
    t = Tables(spark, tables_dir)
    path = t.out("advice_by_tier")
    scored = scored_profiles(spark, tables_dir, "name", "url", P.suggestions().alias("suggestions"))
    io.write_table(advice_of(tiers_of(scored), "tier"), path)
    return spark.read.parquet(path)


def suggestion_frequency_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each improvement code applies within each score tier (zero-filled)."""
    scored = scored_profiles(spark, tables_dir, P.suggestions().alias("suggestions"))
    df = tiers_of(scored).where(F.col("tier").isNotNull())
    per_tier = df.groupBy("tier").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(F.array_contains("suggestions", c).cast("long")).alias(c) for c in SUGGESTION_CODES])
    stack = "stack({n}, {items}) as (code, profiles)".format(
        n=len(SUGGESTION_CODES), items=", ".join(f"'{c}', `{c}`" for c in SUGGESTION_CODES))
    long = per_tier.selectExpr("tier", "__n", stack)
    grid = tier_table(spark).select(
        "tier", F.explode(F.array(*[F.lit(c) for c in SUGGESTION_CODES])).alias("code"))
    out = grid.join(F.broadcast(long), ["tier", "code"], "left")
    return out.select(
        "tier", "code", F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.when(F.coalesce("__n", F.lit(0)) > 0, F.col("profiles") / F.col("__n")).otherwise(0.0).alias("share"))
