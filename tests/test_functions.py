"""Column expressions on small hand-built rows, including NULLs and odd values, with ANSI
mode both on and off."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.sources import demand as D


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_keyword_hits(ansi):
    df = one_col(ansi, ["Senior Vice President", "Coordinator", "CEO/CTO", "Exec", None, "exec vice president"])
    got = [r[0] for r in df.select(P.keyword_hits("v")).collect()]
    assert got == [2, 1, 1, 0, 0, 1]


def test_state_of(ansi):
    df = one_col(ansi, ["A, B, C", "A, B", "A,B,C", "Greater X Area", None, "A, "])
    assert [r[0] for r in df.select(P.state_of("v")).collect()] == ["B", "B", None, None, None, ""]


def test_tier_cuts(ansi):
    df = one_col(ansi, [4.999, 5.0, 15.0, 20.0, None, float("nan"), 0.0], "double")
    assert [r[0] for r in df.select(P.tier_of("v")).collect()] == [0, 1, 3, 4, None, None, 0]


def test_title_tokens(spark):
    df = one_col(spark, ["a b", "  a  b ", "", " ", "a\tb", None])
    got = [r[0] for r in df.select(P.title_tokens("v")).collect()]
    assert got == [["a", "b"], ["", "", "a", "", "b"], [""], [], ["a", "b"], None]


def test_profile_and_education_text(ansi):
    rows = [(None, None, None), (None, "x", [("BA, Honors", None, "U")]), ("", "", []),
            ("bio", "pos", [("[MSc]", "Quality", "S"), ("PhD", "A", "B")])]
    df = ansi.createDataFrame(rows, "about string, position string, "
                                    "education array<struct<degree:string,field:string,title:string>>")
    got = df.select(P.profile_text().alias("t"), P.education_text().alias("e")).collect()
    assert [(r.t, r.e) for r in got] == [("No Info", ""), (" x", "BA in null from U"), ("No Info", ""),
                                         ("bio pos", "MSc in Quality from S")]


def test_normalized_title(ansi):
    rows = [([], "VP Sales"), ([("", None, None)], "x"), (None, None), ([(None, None, None)], "Lead")]
    df = ansi.createDataFrame(rows, "experience array<struct<title:string,company:string,description:string>>, "
                                    "position string")
    got = [r[0] for r in df.select(P.normalized_title()).collect()]
    assert got == ["vp sales", "", None, "lead"]


def test_stored_count_parsing(ansi):
    df = one_col(ansi, ["2,091", "276.0", "87", None, "", "n/a", "—", "captcha", "1,2OO", " ", "12.5"])
    got = [r[0] for r in df.select(D.parse_stored_count(F.col("v"))).collect()]
    assert got == [2091, 276, 87, None, None, None, None, None, None, None, None]


def test_state_from_file_name(spark):
    df = one_col(spark, ["results_New York.csv", "results_Île Vasse.csv"])
    assert [r[0] for r in df.select(D.state_from_file_name(F.col("v"))).collect()] == ["New York", "Île Vasse"]


PAGES = [
    '<div class="results-count-pane"><span>1,000+ jobs</span></div>',
    '<div class="results-count-pane-tip"><span>Tip: 3 filters</span></div>'
    '<div class="results-count-pane compact"><span>25 jobs</span></div>',
    '<div class="results-count-pane">Jobs</div><div class="job-card"><span>7 jobs</span></div>',
    '<div class="other results-count-pane"><span>7 jobs</span>',
    '<p>no jobs here</p>',
    None,
]


def test_completeness_and_suggestions(ansi):
    schema = ("id bigint, name string, url string, city string, country_code string, about string, "
              "position string, current_company struct<name:string>, "
              "experience array<struct<title:string,company:string,description:string>>, "
              "education array<struct<degree:string,field:string,title:string>>, "
              "languages array<struct<subtitle:string,title:string>>, posts array<struct<title:string>>, "
              "followers bigint, recommendations_count bigint")
    full = (1, "n", "u", "c", "cc", "a", "p", ("co",), [("t", None, None)], [("d", "f", "s")],
            [("-", "English")], [("Post",)], 100, 3)
    odd = (2, "[]", None, "", None, "[]", None, (None,), [], None, [], None, 0, None)
    low = (3, "n", "u", "c", "cc", "a", "p", ("co",), [("t", None, None)], [("d", "f", "s")],
           [("-", "English")], [("Post",)], 19, 0)
    nul = (4, None, None, None, None, None, None, None, None, None, None, None, None, None)
    df = ansi.createDataFrame([full, odd, low, nul], schema)
    got = df.select("id", P.filled_fields().alias("n"), P.filled_pct().alias("p"),
                    P.suggestions().alias("s")).orderBy("id").collect()
    assert [(r.n, r.p) for r in got] == [(13, 100.0), (4, 30.77), (13, 100.0), (1, 7.69)]
    assert got[0].s == []
    assert got[1].s == ["no_languages", "no_position", "low_followers", "no_experience"]
    assert got[2].s == ["no_recommendations", "low_followers"]
    assert got[3].s == ["no_company", "no_position"]


def test_advice_rank_and_message(spark):
    df = spark.createDataFrame([(4, []), (3, []), (4, ["no_posts"]), (None, []), (7, ["x"])],
                               "t int, s array<string>")
    got = df.select(P.advice_rank("t", "s").alias("r")).select("r", P.rank_message("r").alias("m")).collect()
    assert [r.r for r in got] == [100, 3, 4, None, 7]
    assert got[3].m == "Unknown" and got[4].m == "Unknown"
    assert len({r.m for r in got[:3]}) == 3


@pytest.mark.parametrize("followers,demand,seniority,filled,expected", [
    (500, 11.0, 3.0, 100.0, 21.413004), (500, 1.0, 2.0, 100.0, 29.060692), (100, 1.0, 2.0, 76.92, 16.209327),
    (19, 4.0, 2.0, 76.92, 7.662886), (5, 11.0, 2.0, 53.85, 1.536192), (0, 11.0, 2.0, 100.0, 0.0),
    (None, 11.0, 2.0, 92.31, None),
])
def test_worked_scores(spark, followers, demand, seniority, filled, expected):
    df = spark.createDataFrame([(followers, demand, seniority, filled)], "f bigint, d double, s double, p double")
    got = df.select(P.composite_score("f", "s", "d", "p")).first()[0]
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, abs_tol=1e-6)


def test_log_demand(spark):
    df = spark.createDataFrame([(1023,), (None,), (0,)], "c bigint")
    assert [r[0] for r in df.select(P.log_demand("c")).collect()] == [11.0, 1.0, 1.0]
