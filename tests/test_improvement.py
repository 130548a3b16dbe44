"""Scoring from narrow rows, and the jobs that advise and rewrite chosen profiles."""

from __future__ import annotations

import pytest

from talentlens.plans import  scoring, submissions
from talentlens.schema import SUGGESTION_CODES, SUGGESTION_SENTENCES


@pytest.fixture()
def refusing_backend():
    """Made-up text generator that refuses some prompts."""
    def factory():
        def generate(prompts):
            if any(len(p) % 3 == 0 for p in prompts):
                raise RuntimeError("refused")
            return ["New bio." for _ in prompts]
        return generate
    return factory


def holds_laws(r) -> bool:
    if r.exemplar_id is None:
        return r.new_about is None and r.error is None and r.tier_after is None
    return (r.new_about is None) != (r.error is None) and (r.tier_after is None) == (r.new_about is None)


def test_every_code_has_its_own_sentence():
    assert list(SUGGESTION_SENTENCES) == SUGGESTION_CODES
    assert len(set(SUGGESTION_SENTENCES.values())) == len(SUGGESTION_CODES)


def test_scores_shuffle_no_long_texts(spark, sf0001):
    plan = scoring.scored_profiles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate [id" in line]
    assert aggregates and not any("about" in line or "posts" in line for line in aggregates)
