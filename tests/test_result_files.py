"""Result files are filled in place, keep their rows and survive a stop."""

import os

import pytest
from pyspark.sql import functions as F

from talentlens.plans.demand import fill_result_files
from talentlens.schema import RESULT_PAGE_SCHEMA
from talentlens.sources import result_files

ODD = 'Sales, "field" work '
ROWS = [("results_Nord Øst.csv", i, "wrong", job, count) for i, (job, count) in enumerate(
    [("Sales", "2,091"), (ODD, None), ("Design", "n/a"), ("Sales", ""), ("None such", " "), ("Two\nlines", "7")])]
ROWS += [("results_A+B%20.csv", 0, None, "Design", ""), ("notes.csv", 0, "x", "Sales", "5")]
PAGE = '<div class="results-count-pane"><span>{} jobs</span></div>'


@pytest.fixture()
def pages(spark):
    at = "timestamp'2026-03-0{} 00:00:00'"
    rows = [(1, "Nord Øst", ODD, 1, "12"), (2, "Nord Øst", ODD, 2, "1,300"), (3, "Nord Øst", "Design", 1, "0"), (4, "Nord Øst", "Sales", 1, "8"),
            (5, "A+B%20", "Design", 3, "4"), (6, "wrong", "None such", 1, "9")]
    made = [spark.range(1).select(F.lit(i).cast("long").alias("page_id"), F.lit(s).alias("state"), F.lit(c).alias("category"), F.lit("u").alias("url"),
                                  F.lit(200).alias("http_status"), F.expr(at.format(d)).alias("fetched_at"), F.lit(PAGE.format(n)).alias("html"))
            for i, s, c, d, n in rows]
    out = made[0]
    for m in made[1:]:
        out = out.unionByName(m)
    return out.select(*RESULT_PAGE_SCHEMA.fieldNames())


def contents(spark, folder):
    out = {}
    for r in sorted(result_files.read_result_files(spark, folder).collect(), key=lambda r: r.line):
        out.setdefault(r.file_name, []).append((r.State, r.Job, r.Count))
    return out


def test_missing_counts_are_filled_and_all_else_stays(spark, pages, tmp_path):
    folder = str(tmp_path / "files")
    result_files.write_result_files(spark.createDataFrame(ROWS, "file_name string, line long, State string, Job string, Count string"), folder)
    assert sorted(f for f in os.listdir(folder) if not f.startswith((".", "_"))) == ["notes.csv", "results_A+B%20.csv", "results_Nord Øst.csv"]
    want = [("Nord Øst", "Sales", 2091), ("Nord Øst", ODD, 1300), ("Nord Øst", "Design", 0), ("Nord Øst", "Sales", 8), ("Nord Øst", "None such", None),
            ("Nord Øst", "Two\nlines", 7), ("A+B%20", "Design", 4)]
    key = lambda r: (r[0], r[1], r[2] or -1)
    for run in ("first", "second"):
        got = [tuple(r) for r in fill_result_files(spark, folder, pages, str(tmp_path / run)).collect()]
        assert sorted(got, key=key) == sorted(want, key=key)
        files = contents(spark, folder)
        assert [j for _, j, _ in files["results_Nord Øst.csv"]] == [r[3] for r in ROWS[:6]]
        assert files["results_Nord Øst.csv"][0] == ("wrong", "Sales", "2,091")
    assert not [f for f in os.listdir(folder) if f.startswith("_new")]


def test_a_stop_between_two_files_leaves_whole_files(spark, pages, tmp_path, monkeypatch):
    folder = str(tmp_path / "files")
    result_files.write_result_files(spark.createDataFrame(ROWS, "file_name string, line long, State string, Job string, Count string"), folder)
    before = contents(spark, folder)
    write = result_files.write_result_files

    def stopped(rows, target):
        write(rows.where("file_name like '%Øst%'"), target)
        raise KeyboardInterrupt

    monkeypatch.setattr(result_files, "write_result_files", stopped)
    with pytest.raises(KeyboardInterrupt):
        fill_result_files(spark, folder, pages, str(tmp_path / "all"))
    half = contents(spark, folder)
    assert half["results_A+B%20.csv"] == before["results_A+B%20.csv"] and half["results_Nord Øst.csv"] != before["results_Nord Øst.csv"]
    monkeypatch.undo()
    assert fill_result_files(spark, folder, pages, str(tmp_path / "all")).where("job_count is null").count() == 1
