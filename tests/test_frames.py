"""Frame-level operators and the text-file sources, on small rows the tests build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from talentlens.operators import frames
from talentlens.schema import PROFILE_SCHEMA
from talentlens.sources import demand as D


def test_conform_lifts_partial_records(spark):
    df = spark.createDataFrame([(1, "Ann", 5)], "id bigint, name string, followers int")
    out = frames.conform(df, PROFILE_SCHEMA)
    assert out.columns == PROFILE_SCHEMA.fieldNames()
    r = out.first()
    assert r.name == "Ann" and r.followers == 5 and r.experience is None and r.city is None
    assert dict(out.dtypes)["followers"] == "bigint"


def test_drop_incomplete_and_presence(spark):
    df = spark.createDataFrame([(1, 1.0, [1]), (2, float("nan"), []), (3, None, None), (4, 2.0, [2, 3])],
                               "id bigint, x double, a array<int>")
    assert [r.id for r in frames.drop_incomplete(df).orderBy("id").collect()] == [1, 4]
    assert [r.id for r in frames.drop_incomplete(df, ["a"]).orderBy("id").collect()] == [1, 2, 4]
    with_a, without = frames.split_by_presence(df, "a")
    assert sorted(r.id for r in with_a.collect()) == [1, 4]
    assert sorted(r.id for r in without.collect()) == [2, 3]


def test_take_batch_and_union(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "id bigint")
    assert [r.id for r in frames.take_batch(df.repartition(3), 2).collect()] == [1, 3]
    u = frames.union_batches(df, df.withColumn("extra", F.lit("x")))
    assert u.count() == 8 and u.where(F.col("extra").isNull()).count() == 4


def test_state_files_round_trip(spark, tmp_path):
    folder = str(tmp_path / "results")
    os.makedirs(folder)
    # made-up result files for the test, in the stored per-state layout
    files = {"results_New York.csv": "State,Job,Count\nNew York,Sales,\"2,091\"\nnew york,Legal,276.0\n",
             "results_Île Vasse.csv": "State,Job,Count\nOther,Design ,n/a\n",
             "notes.csv": "State,Job,Count\nX,Y,1\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    stacked = D.read_state_files(spark, folder)
    got = sorted(tuple(r) for r in D.combine_results(stacked).collect())
    assert got == [("New York", "Legal", 276), ("New York", "Sales", 2091), ("Île Vasse", "Design ", None)]


@pytest.mark.parametrize("by_state", [True, False])
def test_demand_csv_round_trip(spark, tmp_path, by_state):
    rows = [("A B", "Sales", 10), ("A B", "Legal", None), ("C", "Sales", 0)]
    df = spark.createDataFrame(rows, "state string, category string, job_count bigint")
    folder = str(tmp_path / "csv")
    D.write_demand_csv(df, folder, by_state)
    back = D.read_demand_csv(spark, folder, by_state)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
