"""Profile scoring, the flagship job, and the reports built on it.

score = ln(followers / ((seniority + demand) / 2) + 1) * filled_pct / 20, where the
demand is the mean log job count of the profile's (state, category) cell. Scoring is
one pass of built-in expressions over the latest copies plus two left joins: the title
map (grows with distinct titles; broadcast only under a row-count bound, otherwise a
shuffle join that AQE can split for hot titles) and the demand table (bounded by
states x categories, broadcast after a check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.ranking import global_rank
from talentlens.operators.vectors import broadcast_if_small, materialize
from talentlens.plans.common import Tables
from talentlens.plans.demand import build_demand_table, state_category_demand_of
from talentlens.plans.titles import classify_titles_of
from talentlens.schema import FALLBACK_CATEGORY, PROFILE_FIELD_NAMES, STRONG_TIERS, TIER_NAMES
from talentlens.sources import demand as dsrc
from talentlens.sources import tables as io

SCORE_COLUMNS = ["id", "name", "city", "position", "followers", "category", "state", "demand",
                 "seniority", "filled_pct", "score"]


def score_parts() -> list[Column]:
    """What a score needs of a profile row beside its followers, in a few short columns."""
    return [P.normalized_title().alias("title"), P.state_of().alias("state"),
            P.seniority(P.keyword_hits("position"), P.keyword_hits(P.first_job_title())).alias("seniority"),
            P.filled_pct().alias("filled_pct")]


def score_frame(profiles: DataFrame, title_map: DataFrame, demand: DataFrame,
                keep_unlocated: bool = False) -> DataFrame:
    """Add category, demand and score to rows with followers and the columns of `score_parts`.

    Rows with no state are dropped unless `keep_unlocated`, in which case their demand
    is 1. Other columns pass through unchanged.
    """
    df = profiles if keep_unlocated else profiles.where(F.col("state").isNotNull())
    tm = broadcast_if_small(title_map.select("title", F.col("category").alias("__cat")))
    dm = broadcast_if_small(demand.select("state", "category", F.col("demand").alias("__demand")))
    df = df.join(tm, "title", "left").withColumn("category", F.coalesce("__cat", F.lit(FALLBACK_CATEGORY)))
    df = df.join(dm, ["state", "category"], "left").withColumn(
        "demand", F.coalesce("__demand", F.lit(1.0)))
    return df.withColumn("score", P.composite_score("followers", "seniority", "demand", "filled_pct")).drop(
        "__cat", "__demand")


class Scoring:
    """Scores the profiles of one table folder with one title map and demand table.

    The map covers the titles of all latest copies, or those in the given `titles` (id, title)."""

    def __init__(self, spark: SparkSession, tables_dir: str, titles: DataFrame | None = None):
        self.t = Tables(spark, tables_dir)
        self.title_map = materialize(
            classify_titles_of(self.t.titles if titles is None else titles, self.t.categories, self.t.term_vectors), small=True)
        self.demand = materialize(
            state_category_demand_of(dsrc.combine_results(self.t.demand_counts)), small=True)

    def score(self, profiles: DataFrame, keep_unlocated: bool = False) -> DataFrame:
        return score_frame(profiles, self.title_map, self.demand, keep_unlocated)

    def scored(self, *columns: str | Column) -> DataFrame:
        """Scored latest copies with the given further columns.

        `columns` are names or expressions over the stored profile fields. They are computed
        in the scan, so only they and the parts of the score are shuffled."""
        return self.score(self.t.latest_of("followers", *score_parts(), *columns))


def scored_profiles(spark: SparkSession, tables_dir: str, *columns: str | Column) -> DataFrame:
    return Scoring(spark, tables_dir).scored(*columns)


def score_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every located profile and write the scored table (all profile columns plus
    the score and its parts) to the shared folder."""
    s = Scoring(spark, tables_dir)
    path = s.t.out("scored_profiles")
    full = s.score(s.t.latest.select("*", *score_parts()))
    keep = ["id"] + PROFILE_FIELD_NAMES + ["fetched_at", "copies", "title", "category", "state",
                                           "demand", "seniority", "filled_pct", "score"]
    io.write_table(full.select(*keep), path)
    return spark.read.parquet(path).select(*SCORE_COLUMNS)


def tiers_of(scored: DataFrame) -> DataFrame:
    return scored.withColumn("tier", P.tier_of("score")).withColumn("tier_name", P.tier_name("tier"))


def profile_score_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality tiers from the score; a NULL or NaN score has no tier."""
    return tiers_of(scored_profiles(spark, tables_dir)).select("id", "score", "tier", "tier_name")


def profile_leaderboard(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Scored profiles from the highest score down, with the parts of each score."""
    df = scored_profiles(spark, tables_dir, "name").where(F.col("score").isNotNull() & ~F.isnan("score")).select(
        "id", "name", "state", "category", "demand", "filled_pct", "score")
    order = [F.col("score").desc(), F.col("id").asc()]
    if k is not None:
        top = df.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        ranked = global_rank(df, order)
    return ranked.select("rank", "id", "name", "state", "category", "demand", "filled_pct", "score")


def tier_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(TIER_NAMES)], "tier int, tier_name string")


def histogram_of(spark: SparkSession, tiers: DataFrame, tier_col: str = "tier") -> DataFrame:
    """Profiles per tier 0..4, zero-filled, with each tier's share of the tiered rows."""
    counts = tiers.where(F.col(tier_col).isNotNull()).groupBy(F.col(tier_col).alias("tier")).agg(
        F.count(F.lit(1)).alias("profiles"))
    out = tier_table(spark).join(F.broadcast(counts), "tier", "left").withColumn(
        "profiles", F.coalesce("profiles", F.lit(0)).cast("bigint"))
    total = F.sum("profiles").over(Window.partitionBy())
    return out.withColumn("share", F.when(total > 0, F.col("profiles") / total).otherwise(0.0)).select(
        "tier", "tier_name", "profiles", "share")


def tier_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles in each quality tier, empty tiers shown as zero."""
    return histogram_of(spark, tiers_of(scored_profiles(spark, tables_dir)))


def strong_profiles_of(scored: DataFrame) -> DataFrame:
    return tiers_of(scored).where(F.col("tier").isin(*STRONG_TIERS))


def strong_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles in the top two tiers (score at least 15)."""
    return strong_profiles_of(scored_profiles(spark, tables_dir, "name")).select(
        "id", "name", "category", "state", "score", "tier")


def score_by_state_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score summary per state and job category."""
    df = tiers_of(scored_profiles(spark, tables_dir))
    valid = F.col("score").isNotNull() & ~F.isnan("score")
    return df.groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum(valid.cast("long")).alias("scored"),
        F.avg(F.when(valid, F.col("score"))).alias("mean_score"),
        F.max(F.when(valid, F.col("score"))).alias("max_score"),
        F.sum(F.col("tier").isin(*STRONG_TIERS).cast("long")).alias("strong"),
    ).select("state", "category", F.col("profiles").cast("bigint"), F.col("scored").cast("bigint"),
             "mean_score", "max_score", F.coalesce(F.col("strong"), F.lit(0)).cast("bigint").alias("strong"))


def category_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How located profiles spread over job categories within each state."""
    df = scored_profiles(spark, tables_dir).groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("profiles"))
    return df.withColumn("share_of_state", F.col("profiles") / F.sum("profiles").over(
        Window.partitionBy("state"))).select("state", "category", F.col("profiles").cast("bigint"),
                                             "share_of_state")


def company_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employers ranked by their strong profiles."""
    df = tiers_of(scored_profiles(spark, tables_dir, P.company_name().alias("company")))
    valid = F.col("score").isNotNull() & ~F.isnan("score")
    agg = df.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum(F.coalesce(F.col("tier").isin(*STRONG_TIERS), F.lit(False)).cast("long")).alias("strong"),
        F.avg(F.when(valid, F.col("score"))).alias("mean_score"))
    return agg.select("company", F.col("profiles").cast("bigint"), F.col("strong").cast("bigint"),
                      (F.col("strong") / F.col("profiles")).alias("strong_share"), "mean_score")


def score_drift_between_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of the first and the latest copy of profiles fetched at two or more times.

    One aggregate per id picks both copies, from the parts of the score alone; they are
    stacked, scored with the same title map and demand as the latest copies, and folded
    back per id.
    """
    s = Scoring(spark, tables_dir)
    prof = s.t.profiles.select("id", "fetched_at", "followers", *score_parts())
    others = [c for c in prof.columns if c != "id"]
    micros = F.unix_micros("fetched_at")
    per_id = prof.groupBy("id").agg(
        F.min(F.struct(micros.alias("__k"), *[F.col(c) for c in others])).alias("first"),
        F.min(F.struct((-micros).alias("__k"), *[F.col(c) for c in others])).alias("last"),
    ).where(F.col("first.fetched_at") < F.col("last.fetched_at"))
    stacked = per_id.select("id", F.explode(F.array(
        F.struct(F.lit("first").alias("which"), F.col("first").alias("r")),
        F.struct(F.lit("last").alias("which"), F.col("last").alias("r")))).alias("x")).select(
        "id", F.col("x.which").alias("which"), *[F.col("x.r").getField(c).alias(c) for c in others])
    scored = tiers_of(s.score(stacked))
    f = F.col("which") == "first"
    agg = scored.groupBy("id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.when(f, F.col("score"))).alias("first_score"),
        F.max(F.when(~f, F.col("score"))).alias("last_score"),
        F.max(F.when(f, F.col("tier"))).alias("__t1"),
        F.max(F.when(~f, F.col("tier"))).alias("__t2"),
    ).where(F.col("__n") == 2)
    return agg.select("id", "first_score", "last_score",
                      (F.col("last_score") - F.col("first_score")).alias("delta"),
                      (F.col("__t1") != F.col("__t2")).alias("tier_changed"))


def demand_vs_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demand cell: advertised jobs against located profiles of that state and category.

    One row per (state, category) of the demand grid; `jobs_per_profile` is NULL when the
    cell has no count or no profile. Profile counts are one aggregate over the scored
    profiles, joined to the grid-sized demand table.
    """
    table = build_demand_table(spark, tables_dir)
    supply = scored_profiles(spark, tables_dir).groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("profiles"))
    j = table.join(supply, ["state", "category"], "left").withColumn(
        "profiles", F.coalesce("profiles", F.lit(0)).cast("bigint"))
    return j.select("state", "category", "job_count", "profiles",
                    F.when(F.col("profiles") > 0, F.col("job_count") / F.col("profiles")).alias("jobs_per_profile"))
