"""Approximate summaries with bounded error, computed in one distributed pass.

* distinct titles per state: HyperLogLog++ (`approx_count_distinct`), 1% standard error;
* score quantiles per state: `percentile_approx` with accuracy 10,000, whose rank error
  is at most n / 10,000 and whose answers are values of the data;
* frequent titles: exact partial-aggregated counts and a bounded top-k, which meets any
  count-error bound and costs one hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.plans.common import Tables
from talentlens.plans.scoring import scored_profiles


def approx_distinct_titles_by_state(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized titles per state, with the exact profile count."""
    df = Tables(spark, tables_dir).latest_of(
        P.state_of().alias("state"), P.normalized_title().alias("title")).where(
        F.col("state").isNotNull() & F.col("title").isNotNull())
    return df.groupBy("state").agg(F.count(F.lit(1)).alias("profiles"),
                                   F.approx_count_distinct("title", rsd).alias("distinct_titles")).select(
        "state", F.col("profiles").cast("bigint"), F.col("distinct_titles").cast("bigint"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of the scores of each state."""
    df = scored_profiles(spark, tables_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return df.groupBy("state").agg(F.count(F.lit(1)).alias("profiles"), q.alias("q")).select(
        "state", F.col("profiles").cast("bigint"),
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_top_titles(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent normalized titles with their counts, most frequent first."""
    df = Tables(spark, tables_dir).titles.where(F.col("title").isNotNull())
    counts = df.groupBy("title").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("title")).limit(k)
