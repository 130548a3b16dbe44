"""Jobs after a stop, tables stored as folders, and hand-written parsing cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from talentlens.plans import demand, submissions
from talentlens.plans.common import Tables
from talentlens.schema import RESULT_PAGE_SCHEMA
from talentlens.session import WORKSPACE_CONF
from talentlens.sources.demand import parse_stored_count
from talentlens.streaming import jobs


@pytest.fixture()
def workspace(spark, tmp_path):
    """A workspace of this test's own."""
    before = spark.conf.get(WORKSPACE_CONF)
    spark.conf.set(WORKSPACE_CONF, str(tmp_path / "workspace"))
    yield str(tmp_path / "workspace")
    spark.conf.set(WORKSPACE_CONF, before)


@pytest.fixture()
def folder_tables(spark, sf0001, tmp_path):
    """The small tables, the streamed ones as folders of several files, latest rows first."""
    folder = tmp_path / "tables"
    folder.mkdir()
    order = {"profiles": "fetched_at", "result_pages": "fetched_at", "submissions": "received_at"}
    for file in os.listdir(sf0001):
        name = file.removesuffix(".parquet")
        if name in order:
            spark.read.parquet(f"{sf0001}/{file}").repartitionByRange(3, F.desc(order[name])).write.parquet(str(folder / file))
        else:
            os.symlink(f"{sf0001}/{file}", folder / file)
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("text, count", [
    ("2,091", 2091), ("276.0", 276), ("12.0000001", None), ("12.5", None), ("7.", 7), ("n/a", None), ("", None), (None, None)])
def test_stored_counts(spark, text, count):
    assert spark.createDataFrame([(text,)], "t string").select(parse_stored_count(F.col("t"))).first()[0] == count


def test_no_html_is_shuffled(spark, sf0001):
    plan = demand.pages_of(Tables(spark, sf0001).result_pages)._jdf.queryExecution().executedPlan().toString()
    exchange = plan[plan.index("Exchange"):]
    assert "html" not in exchange[:exchange.index("\n")]


def test_streams_read_folders_and_late_rows(spark, folder_tables, workspace):
    got = jobs.stream_submission_advice(spark, folder_tables)
    want = submissions.submission_advice(spark, folder_tables)
    assert rows(got.select("submission_id", "tier")) == rows(want.select("submission_id", "tier"))
    assert jobs.stream_profile_upserts(spark, folder_tables).count() == Tables(spark, folder_tables).latest.count()
    assert rows(jobs.stream_result_page_counts(spark, folder_tables)) == rows(demand.build_demand_table(spark, folder_tables))
    assert jobs.table_stream(spark, folder_tables, "result_pages", RESULT_PAGE_SCHEMA).isStreaming


def test_demand_table_after_a_stopped_write(spark, sf0001, workspace):
    want = rows(demand.build_demand_table(spark, sf0001))
    os.makedirs(Tables(spark, sf0001).out("demand_table") + "/batch=1/_temporary/0")
    assert rows(demand.build_demand_table(spark, sf0001)) == want
