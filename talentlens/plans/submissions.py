"""Jobs over user-submitted profile edits: conform, merge into profiles, advise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.vectors import materialize
from talentlens.plans.common import Tables
from talentlens.plans.demand import state_category_demand_of
from talentlens.plans.scoring import score_frame, score_parts, tiers_of
from talentlens.plans.titles import classify_titles_of, titles_of
from talentlens.schema import PROFILE_FIELD_NAMES
from talentlens.sources import demand as dsrc
from talentlens.sources import submissions as ssrc
from talentlens.sources import tables as io

CONFORMED = ["submission_id", "profile_id", "submitted_at"] + PROFILE_FIELD_NAMES


def conform(spark: SparkSession, t: Tables, write: bool = True) -> DataFrame:
    """Valid submissions in the profile schema (with `present_keys`); the invalid ones are
    written to the quarantine table with a reason. Without `write` they are only dropped, and the
    valid ones are saved for this run, since later steps read them several times."""
    checked = ssrc.validated(t.submissions)
    if write:
        qpath = t.out("submission_quarantine")
        io.write_table(ssrc.quarantine_of(checked), qpath)
        vpath = t.out("submissions_conformed")
        io.write_table(ssrc.parse_valid(checked), vpath)
        return spark.read.parquet(vpath)
    return materialize(ssrc.parse_valid(checked), small=True)


def conform_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted edits parsed into the full profile schema; redeliveries dropped and invalid
    payloads quarantined."""
    return conform(spark, Tables(spark, tables_dir)).select(*CONFORMED)


def upsert_profile_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid edit of each existing profile merged field by field into the latest
    profile table, which is replaced as a whole so a rerun gives the same table."""
    t = Tables(spark, tables_dir)
    subs = conform(spark, t).where(F.col("profile_id").isNotNull())
    newest = subs.groupBy(F.col("profile_id").alias("id")).agg(F.max(F.struct(
        "submitted_at", "submission_id", *PROFILE_FIELD_NAMES, "present_keys")).alias("e"))
    base = t.latest.drop("copies", "fetched_at")
    j = base.join(newest, "id", "left")
    cols = [F.col("id")]
    for n in PROFILE_FIELD_NAMES:
        sent = F.coalesce(F.array_contains(F.col("e.present_keys"), n), F.lit(False))
        cols.append(F.when(sent, F.col(f"e.{n}")).otherwise(F.col(n)).alias(n))
    cols.append(F.col("e.submitted_at").alias("edited_at"))
    merged = j.select(*cols)
    out = io.replace_table(spark, merged, t.out("profiles_edited"))
    return out.select("id", *[n for n in PROFILE_FIELD_NAMES if n != "url"], "edited_at")


def submission_advice_of(conformed: DataFrame, categories: DataFrame, term_vectors: DataFrame,
                         demand: DataFrame) -> DataFrame:
    """Score, tier and advise each conformed submission as a profile whose id is its
    submission_id; submissions with no state are dropped."""
    as_profiles = conformed.withColumn("id", F.col("submission_id"))
    title_map = classify_titles_of(titles_of(as_profiles), categories, term_vectors)
    parts = as_profiles.select("submission_id", "profile_id", "followers", *score_parts(),
                               P.suggestions().alias("suggestions"))
    scored = tiers_of(score_frame(parts, title_map, demand))
    return scored.select(
        "submission_id", "profile_id", "score", "tier",
        P.advice_rank("tier", "suggestions").cast("int").alias("score_rank"), "suggestions")


def submission_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, tier and advice of every valid, located submission."""
    t = Tables(spark, tables_dir)
    demand = state_category_demand_of(dsrc.combine_results(t.demand_counts))
    return submission_advice_of(conform(spark, t, write=False), t.categories, t.term_vectors, demand)
