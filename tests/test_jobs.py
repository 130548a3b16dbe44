"""Job-level laws on the small tables: round trips, idempotent reruns, exactness of the
exemplar search against brute force, and the model's split, metrics and reload."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from talentlens.plans import demand, model, profiles, sketches, submissions
from talentlens.plans.common import Tables
from talentlens.sources import submissions as S


def test_payload_validation():
    # made-up payloads for the test, covering each way a payload can be invalid
    assert S.payload_problem(None) == "missing payload"
    assert S.payload_problem("") == "empty payload"
    assert S.payload_problem("null") == "not a json object"
    assert S.payload_problem("[]") == "not a json object"
    assert S.payload_problem('{"name": "A", "city": "B') == "invalid json"
    assert S.payload_problem('{"followers": "1.2k"}').startswith("wrong type")
    assert S.payload_problem('{"followers": 12.0}').startswith("wrong type")
    assert S.payload_problem('{"followers": true}').startswith("wrong type")
    assert S.payload_problem('{"experience": "CEO"}').startswith("wrong type")
    assert S.payload_problem('{"name": 5}').startswith("wrong type")
    assert S.payload_problem('{"experience": [{"title": 3}]}').startswith("wrong type")
    assert S.payload_problem("{}") is None
    assert S.payload_problem('{"zz": 1, "name": null, "current_company": {"name": "X", "extra": 1}}') is None


def test_parse_keeps_strings_and_keys(spark):
    rows = [(1, None, None, None, "web", '{"name": " A\\u00e9 ", "followers": null, "posts": []}')]
    df = spark.createDataFrame(rows, "submission_id bigint, profile_id bigint, submitted_at timestamp, "
                                     "received_at timestamp, channel string, payload string")
    got = S.parse_valid(S.validated(df)).first()
    assert got.name == " Aé " and got.followers is None and got.posts == []
    assert sorted(got.present_keys) == ["followers", "name", "posts"]


def test_conform_drops_redeliveries_and_quarantines(spark, sf001):
    t = Tables(spark, sf001)
    out = submissions.conform_submissions(spark, sf001)
    ids = [r.submission_id for r in out.select("submission_id").collect()]
    assert len(ids) == len(set(ids))
    q = spark.read.parquet(t.out("submission_quarantine"))
    distinct = t.submissions.select("submission_id").distinct().count()
    assert len(ids) + q.count() == distinct
    assert q.where(F.col("reason").isNull()).count() == 0


def test_upsert_is_idempotent_and_complete(spark, sf001):
    a = submissions.upsert_profile_edits(spark, sf001)
    n = Tables(spark, sf001).profiles.select("id").distinct().count()
    assert a.count() == n
    rows_a = {tuple(map(str, r)) for r in a.collect()}
    b = submissions.upsert_profile_edits(spark, sf001)
    assert {tuple(map(str, r)) for r in b.collect()} == rows_a


def test_demand_table_resumes_to_same_table(spark, sf001):
    first = {tuple(r) for r in demand.build_demand_table(spark, sf001).collect()}
    again = {tuple(r) for r in demand.build_demand_table(spark, sf001).collect()}
    assert first == again
    grid = demand.demand_grid(spark, sf001).count()
    assert len(first) == grid


def test_backfill_never_changes_stored(spark, sf001):
    bf = demand.backfill_demand_counts(spark, sf001)
    bad = bf.where(F.col("stored_count").isNotNull() & (F.col("job_count") != F.col("stored_count")))
    assert bad.count() == 0
    assert bf.where((F.col("source") == "stored") != F.col("stored_count").isNotNull()).count() == 0


def test_csv_round_trip(spark, sf001):
    table = {tuple(r) for r in demand.build_demand_table(spark, sf001).collect()}
    back = {tuple(r) for r in demand.write_demand_by_state(spark, sf001).collect()}
    assert table == back


def test_page_health_law(spark, sf001):
    for r in demand.page_fetch_health(spark, sf001).collect():
        assert r.failed + r.blocked + r.parsed + r.no_count == r.pages


def test_rounds_use_earliest_day(spark, sf001):
    rounds = demand.demand_backfill_rounds(spark, sf001)
    pages = demand.pages_of(Tables(spark, sf001).result_pages).where(F.col("usable_count").isNotNull())
    first_day = pages.groupBy("state", "category").agg(F.min(demand.utc_day("fetched_at")).alias("d"))
    j = rounds.where(F.col("filled_day").isNotNull()).join(first_day, ["state", "category"])
    assert j.where(F.col("filled_day") != F.col("d")).count() == 0


def test_split_is_reproducible_and_disjoint(spark, sf001):
    a = model.train_test_split(spark, sf001)
    b = model.split_of(a.select("id", "tier").repartition(5))
    ja = {(r.id, r.part) for r in a.collect()}
    assert ja == {(r.id, r.part) for r in b.collect()}
    assert len({i for i, _ in ja}) == len(ja)


def test_metrics_agree_with_mllib(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (3.0, 0.0), (3.0, 3.0), (3.0, 3.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    mine = model.metrics_of(df).first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert mine.rows == len(rows)
    assert math.isclose(mine.accuracy, acc) and math.isclose(mine.weighted_f1, f1)


def test_classifier_beats_majority_and_reloads(spark, sf001):
    res = model.train_tier_classifier(spark, sf001).first()
    preds = model.predict_profile_tiers(spark, sf001)
    counts = [r["count"] for r in preds.groupBy("label").count().collect()]
    assert res.test_rows == preds.count()
    assert res.accuracy >= max(counts) / sum(counts)
    again = {tuple(r) for r in model.predict_profile_tiers(spark, sf001).collect()}
    assert again == {tuple(r) for r in preds.collect()}


def test_features_have_fixed_tail(spark, sf0001):
    feats = model.build_profile_features(spark, sf0001)
    counts = profiles.profile_count_features(spark, sf0001)
    j = feats.join(counts, "id").collect()
    assert j and all(len(r.features) == 133 for r in j)
    assert all(r.features[128:] == [float(r.education_count), float(r.experience_count), float(r.language_count),
                                    float(r.followers), float(r.recommendations)] for r in j)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    from talentlens.plans.scoring import scored_profiles
    scores = scored_profiles(spark, sf001).where(F.col("score").isNotNull()).select("state", "score").toPandas()
    for r in sketches.approx_score_quantiles(spark, sf001).collect():
        s = np.sort(scores[scores.state == r.state].score.to_numpy())
        n = len(s)
        assert r.profiles == n and r.p25 <= r.p50 <= r.p75 <= r.p90
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("k", [5, 100])
def test_top_titles_exact(spark, sf001, k):
    got = sketches.approx_top_titles(spark, sf001, k).collect()
    titles = profiles.normalize_titles(spark, sf001).where(F.col("title").isNotNull())
    exact = {r.title: r["count"] for r in titles.groupBy("title").count().collect()}
    assert all(exact[r.title] == r.est_count for r in got)
    n = sum(exact.values())
    assert {t for t, c in exact.items() if c > n / k} <= {r.title for r in got}


def test_ingest_rejects_a_file_with_another_schema(spark, tmp_path):
    from talentlens.sources.tables import SchemaMismatch, read_profiles
    folder = str(tmp_path / "profiles")
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_profiles(spark, folder)


def test_demand_vs_supply_covers_grid_and_profiles(spark, sf001):
    from talentlens.plans.scoring import demand_vs_supply, scored_profiles
    out = demand_vs_supply(spark, sf001)
    rows = out.collect()
    assert len(rows) == demand.demand_grid(spark, sf001).count()
    grid = {(r.state, r.category) for r in rows}
    scored = scored_profiles(spark, sf001).select("state", "category").collect()
    assert sum(r.profiles for r in rows) == sum((s.state, s.category) in grid for s in scored)
    for r in rows:
        if r.profiles and r.job_count is not None:
            assert math.isclose(r.jobs_per_profile, r.job_count / r.profiles)
        else:
            assert r.jobs_per_profile is None
