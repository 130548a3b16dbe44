"""How profiles develop, and what would bring them on: scores over time, the effect of edits
and suggestions, and the exemplars at hand for rewriting weak profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.vectors import materialize
from talentlens.plans.common import Tables
from talentlens.plans.scoring import Scoring, score_parts, scored_profiles, tiers_of
from talentlens.plans.submissions import upsert_profile_edits
from talentlens.schema import COMPLETENESS_FIELDS, FALLBACK_CATEGORY, LOW_FOLLOWERS, STRONG_TIERS, SUGGESTION_CODES


def tiers_with_unlocated(scoring: Scoring, versions: DataFrame) -> DataFrame:
    """Score and tier of each row of `versions`; a row without a state keeps its place, with neither."""
    scored = scoring.score(versions, keep_unlocated=True)
    return tiers_of(scored.withColumn("score", F.when(F.col("state").isNotNull(), F.col("score"))))


def profile_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and tier of every profile at each of its fetches, and the change of tier since the one before.

    All fetches are scored with the same demand. Titles that only older copies have are classified too.
    """
    fetches = Tables(spark, tables_dir).profiles.select("id", "fetched_at", "followers", *score_parts())
    scoring = Scoring(spark, tables_dir, fetches.select("id", "title"))
    tiers = tiers_with_unlocated(scoring, fetches.dropDuplicates(["id", "fetched_at"]))
    before = F.lag("tier").over(Window.partitionBy("id").orderBy("fetched_at"))
    return tiers.select("id", "fetched_at", "score", "tier", (F.col("tier") - before).alias("tier_change"))


def measure_edit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, tier and suggestions of each edited profile before and after its newest edit.

    Both versions are stacked, scored in one pass and folded back per profile.
    """
    parts = ["followers", *score_parts(), P.suggestions().alias("suggestions")]
    edited = upsert_profile_edits(spark, tables_dir).where(F.col("edited_at").isNotNull())
    after = edited.select("id", "edited_at", *parts)
    before = Tables(spark, tables_dir).latest_of(*parts).join(after.select("id"), "id", "left_semi")
    versions = materialize(before.withColumn("edited_at", F.lit(None).cast("timestamp")).unionByName(after), small=True)
    tiers = tiers_with_unlocated(Scoring(spark, tables_dir, versions.select("id", "title")), versions)
    is_after = F.col("edited_at").isNotNull()
    sides = [F.max(F.when(side, F.col(c))).alias(f"{c}_{name}")
             for c in ("score", "tier", "suggestions") for name, side in (("before", ~is_after), ("after", is_after))]
    return tiers.groupBy("id").agg(F.max("edited_at").alias("edited_at"), *sides).select(
        "id", "edited_at", "score_before", "score_after", (F.col("score_after") - F.col("score_before")).alias("score_gain"),
        "tier_before", "tier_after", F.array_except("suggestions_before", "suggestions_after").alias("resolved"),
        F.array_except("suggestions_after", "suggestions_before").alias("introduced"))


def suggestion_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each suggestion would add to its profile's score if it alone were followed, greatest gain first.

    More followers means LOW_FOLLOWERS of them, a first recommendation changes nothing (a count of
    zero is filled already), and any other suggestion fills one more field. The few suggestions of
    a profile are ranked inside its row, so nothing is shuffled for it.
    """
    one_more = F.round((P.filled_fields() + 1).cast("double") / len(COMPLETENESS_FIELDS) * 100.0, 2)
    scored = scored_profiles(spark, tables_dir, P.suggestions().alias("suggestions"), one_more.alias("one_more"))
    followed = {"low_followers": P.composite_score(F.lit(LOW_FOLLOWERS), "seniority", "demand", "filled_pct"),
                "no_recommendations": F.col("score")}
    filled = P.composite_score("followers", "seniority", "demand", "one_more")
    scores = F.create_map(*[x for c in SUGGESTION_CODES for x in (F.lit(c), followed.get(c, filled))])

    def option(code, place):
        after = scores[code]
        gain = after - F.col("score")
        return F.struct(gain.isNull().alias("unknown"), (0.0 - F.round(gain, 9)).alias("order"), place.alias("place"),
                        code.alias("code"), after.alias("score_after"), gain.alias("gain"))

    ranked = scored.select("id", "score", F.posexplode(F.array_sort(F.transform("suggestions", option))).alias("at", "s"))
    return ranked.select("id", "s.code", "score", "s.score_after", "s.gain", P.tier_of("s.score_after").alias("tier_after"),
                         (F.col("at") + 1).alias("gain_rank"))


def exemplar_pool_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job category, the strong profiles with a bio and the weaker profiles that could be modelled on them."""
    tiers = tiers_of(scored_profiles(spark, tables_dir, F.col("about").isNotNull().alias("has_bio")))
    strong = F.col("tier").isin(*STRONG_TIERS)
    counts = tiers.where(F.col("tier").isNotNull()).groupBy("category").agg(
        F.count_if(strong & F.col("has_bio")).alias("exemplars"), F.count_if(~strong).alias("to_rewrite"))
    fallback = spark.range(1).select(F.lit(FALLBACK_CATEGORY).alias("category"))
    categories = Tables(spark, tables_dir).categories.unionByName(fallback).distinct()
    exemplars, to_rewrite = (F.coalesce(c, F.lit(0)) for c in ("exemplars", "to_rewrite"))
    return categories.join(counts, "category", "left").select(
        "category", exemplars.alias("exemplars"), to_rewrite.alias("to_rewrite"),
        F.when(to_rewrite > 0, exemplars / to_rewrite).alias("exemplars_per_rewrite"))
