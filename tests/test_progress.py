"""The effect of edits equals a plain scoring of the profile table before and after them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.plans import progress, scoring
from talentlens.plans.common import Tables


def test_edit_impact_equals_scoring_both_tables(spark, sf001, tmp_path):
    got = {r.id: r for r in progress.measure_edit_impact(spark, sf001).collect()}
    edited = spark.read.parquet(Tables(spark, sf001).out("profiles_edited"))
    for name in os.listdir(sf001):
        if name != "profiles.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    profiles = edited.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
    profiles.select(*Tables(spark, sf001).profiles.columns).write.parquet(str(tmp_path / "profiles.parquet"))

    def of(folder):
        tiers = {r.id: (r.score, r.tier) for r in scoring.profile_score_tiers(spark, folder).collect()}
        codes = Tables(spark, folder).latest_of(P.suggestions().alias("codes"))
        return tiers, {r.id: r.codes for r in codes.collect()}

    (before, codes_before), (after, codes_after) = of(sf001), of(str(tmp_path))
    assert set(got) == {r.id for r in edited.where("edited_at is not null").select("id").collect()} and got
    for i, r in got.items():
        for have, want in (((r.score_before, r.tier_before), before), ((r.score_after, r.tier_after), after)):
            assert have == pytest.approx(want.get(i, (None, None)), nan_ok=True)
        assert r.resolved == [c for c in codes_before[i] if c not in codes_after[i]]
        assert r.introduced == [c for c in codes_after[i] if c not in codes_before[i]]
        if None not in (r.score_before, r.score_after):
            assert r.score_gain == pytest.approx(r.score_after - r.score_before, nan_ok=True)


def test_last_fetch_has_the_published_tier(spark, sf001):
    history = progress.profile_rank_history(spark, sf001)
    last = {r.id: r.s for r in history.groupBy("id").agg(F.max_by(F.struct("score", "tier"), "fetched_at").alias("s")).collect()}
    tiers = scoring.profile_score_tiers(spark, sf001).collect()
    assert tiers and all(tuple(last[r.id]) == pytest.approx((r.score, r.tier), nan_ok=True) for r in tiers)
