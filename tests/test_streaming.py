"""Streaming jobs give the batch result whatever the batch boundaries, and resume after a
stop without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from talentlens.plans import demand, submissions
from talentlens.plans.common import Tables
from talentlens.schema import PROFILE_SCHEMA, RESULT_PAGE_SCHEMA, SUBMISSION_SCHEMA
from talentlens.streaming import jobs


def _split_into_files(df, folder, parts, order=None):
    """Write `df` as `parts` separate Parquet files, each its own stream batch: in random
    pieces, or in consecutive ranges of `order` when the stream arrives in that order."""
    os.makedirs(folder, exist_ok=True)
    if order is None:
        pieces = df.randomSplit([1.0] * parts, seed=11)
    else:
        ranked = df.withColumn("__piece", F.ntile(parts).over(Window.orderBy(order)))
        pieces = [ranked.where(F.col("__piece") == i + 1).drop("__piece") for i in range(parts)]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _stage(src, dst):
    """Move one staged part folder into the stream's source folder."""
    os.rename(src, dst)


def test_profile_upserts_match_batch_and_resume(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    staged = _split_into_files(t.profiles, str(tmp_path / "staged"), 4)
    src = tmp_path / "src"
    src.mkdir()
    root = str(tmp_path / "out")
    for i, p in enumerate(staged[:2]):
        _stage(p, str(src / f"part{i}"))
    stream = jobs.file_stream(spark, str(src) + "/*", PROFILE_SCHEMA)
    jobs.profile_upserts(spark, stream, root)
    for i, p in enumerate(staged[2:], start=2):
        _stage(p, str(src / f"part{i}"))
    stream = jobs.file_stream(spark, str(src) + "/*", PROFILE_SCHEMA)
    table = jobs.profile_upserts(spark, stream, root).current()
    want = {tuple(r) for r in t.latest.select(*jobs.UPSERT_COLUMNS).collect()}
    assert {tuple(r) for r in table.select(*jobs.UPSERT_COLUMNS).collect()} == want


def test_page_counts_match_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    staged = _split_into_files(t.result_pages, str(tmp_path / "pages"), 3)
    stream = jobs.file_stream(spark, str(tmp_path / "pages") + "/*", RESULT_PAGE_SCHEMA)
    got = jobs.page_count_stream(spark, t, stream, str(tmp_path / "out"))
    want = {tuple(r) for r in demand.build_demand_table(spark, sf001).collect()}
    assert len(staged) == 3
    assert {tuple(r) for r in got.collect()} == want


def test_submission_advice_once_per_submission(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    doubled = t.submissions.unionByName(t.submissions.orderBy("submission_id").limit(40))
    _split_into_files(doubled, str(tmp_path / "subs"), 3, order="received_at")
    stream = jobs.file_stream(spark, str(tmp_path / "subs") + "/*", SUBMISSION_SCHEMA)
    got = jobs.submission_advice_stream(spark, t, stream, str(tmp_path / "out"))
    rows = got.collect()
    ids = [r.submission_id for r in rows]
    assert len(ids) == len(set(ids))
    want = submissions.submission_advice(spark, sf001).collect()
    assert {(r.submission_id, r.tier, r.score_rank) for r in rows} == \
        {(r.submission_id, r.tier, r.score_rank) for r in want}


def test_small_files_of_a_table_share_a_batch(spark, sf001, tmp_path):
    Tables(spark, sf001).submissions.repartition(5).write.parquet(str(tmp_path / "tables" / "submissions.parquet"))
    batches = []
    stream = jobs.table_stream(spark, str(tmp_path / "tables"), "submissions", SUBMISSION_SCHEMA)
    jobs.run_to_end(stream, lambda batch, n: batches.append(batch.count()), str(tmp_path / "checkpoint"))
    assert batches == [Tables(spark, sf001).submissions.count()]
