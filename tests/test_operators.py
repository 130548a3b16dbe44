"""Operators against brute-force versions on small frames the tests build."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from talentlens.operators.dedupe import latest_copies
from talentlens.operators.ranking import global_rank


def test_latest_copies_independent_of_layout(spark):
    rows = [(1, "a", 10), (1, "b", 30), (1, "b", 30), (2, "x", 5), (3, None, 7), (3, "z", 7), (2, "y", 1)]
    df = spark.createDataFrame(rows, "id bigint, v string, ts bigint")
    expected = {(1, "b", 30, 3), (2, "x", 5, 2), (3, None, 7, 2)}
    for parts in (1, 3, 7):
        got = latest_copies(df.repartition(parts), "id", "ts", "copies").collect()
        assert {tuple(r) for r in got} == expected


def test_global_rank_matches_row_number(spark):
    random.seed(3)
    rows = [(i, random.choice([0.0, 1.5, 2.5, None, float(i % 7)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, s double").where(F.col("s").isNotNull())
    order = [F.col("s").desc(), F.col("id").asc()]
    got = {(r.id, r["rank"]) for r in global_rank(df, order, partitions=5).collect()}
    want = {(r.id, r.rn) for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def _brute(queries, cands):
    """For each query, the best (rounded sim desc, id asc) candidate id, NULL sims last."""
    out = {}
    for qid, qt, qe, self_ids in queries:
        best = None
        for cid, ct, ce in cands:
            if cid in self_ids:
                continue
            vs = [qt, qe, ct, ce]
            if any(np.linalg.norm(v) == 0 for v in vs):
                key = (1, 0.0, cid, None)
            else:
                s = (np.dot(qt, ct) / np.linalg.norm(qt) / np.linalg.norm(ct)
                     + np.dot(qe, ce) / np.linalg.norm(qe) / np.linalg.norm(ce))
                key = (0, -round(s, 9), cid, s)
            if best is None or key[:3] < best[:3]:
                best = key
        if best is not None:
            out[qid] = (best[2], best[3])
    return out
