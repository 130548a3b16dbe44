"""Scores are published with their tables, all at once."""

from __future__ import annotations

import math

import pytest

from talentlens.plans import publishing, scoring
from talentlens.plans.common import Tables
from talentlens.plans.demand import build_demand_table


def test_scores_follow_the_completed_demand(spark, sf0001):
    rows = {r.id: r for r in publishing.publish_profile_scores(spark, sf0001).collect()}
    stored = {r.id: r for r in scoring.scored_profiles(spark, sf0001).collect()}
    counts = {(r.state, r.category): r.job_count for r in build_demand_table(spark, sf0001).collect()}
    assert set(rows) == set(stored)
    for i, r in rows.items():
        s = stored[i]
        assert (r.category, r.state, r.job_count) == (s.category, s.state, counts.get((s.state, s.category)))
        assert r.demand == pytest.approx(1 if r.job_count is None else math.log2(r.job_count + 1) + 1)
        if s.followers is None:
            assert r.score is r.tier is r.score_rank is None
        else:
            assert r.score == pytest.approx(math.log(s.followers / ((s.seniority + r.demand) / 2) + 1) * s.filled_pct / 20)
    again = {r.id: r for r in publishing.publish_profile_scores(spark, sf0001).collect()}
    assert again == rows


def test_a_stopped_run_leaves_the_tables_before(spark, sf0001, monkeypatch):
    publishing.publish_profile_scores(spark, sf0001)
    root = publishing.release_root(Tables(spark, sf0001))
    before = [publishing.published(spark, root, name).inputFiles() for name in ("demand", "title_map", "scored_profiles", "advice")]

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(publishing, "advice_of", stopped)
    with pytest.raises(KeyboardInterrupt):
        publishing.publish_profile_scores(spark, sf0001)
    assert [publishing.published(spark, root, name).inputFiles() for name in ("demand", "title_map", "scored_profiles", "advice")] == before
    assert publishing.published(spark, root + "-none", "demand") is None
