"""Column expressions over profile records.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
(apart from the higher-order array functions) and give the same NULLs with ANSI mode
on or off: indexing uses `get`, casts use `try_cast`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlens.schema import (
    COMPLETENESS_FIELDS,
    SENIORITY_KEYWORDS,
    SUGGESTION_CODES,
    LOW_FOLLOWERS,
    TIER_CUTS,
    TIER_NAMES,
    RANK_MESSAGES,
    UNKNOWN_MESSAGE,
)

ARRAY_FIELDS = {"experience", "education", "languages", "posts"}
STRING_FIELDS = {"name", "url", "city", "country_code", "about", "position"}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_job_title(experience="experience") -> Column:
    """Title of the first experience entry; NULL for a NULL or empty list."""
    return F.get(col(experience), 0).getField("title")


def company_name(current_company="current_company") -> Column:
    return col(current_company).getField("name")


def normalized_title(experience="experience", position="position") -> Column:
    """Lower-cased first job title, else the position; white space is kept as is."""
    return F.lower(F.coalesce(first_job_title(experience), col(position)))


def title_for_matching(title="title") -> Column:
    return F.coalesce(col(title), F.lit(""))


def state_of(city="city") -> Column:
    """Second piece of the city text split on ', '; NULL when there is none."""
    return F.get(F.split(col(city), ", "), 1)


def title_tokens(text) -> Column:
    """Split on each white-space character, dropping trailing empty pieces.

    Leading and inner empty pieces are kept, '' gives [''] and text made only of white
    space gives no token, as a whitespace tokenizer does.
    """
    t = col(text)
    stripped = F.regexp_replace(t, r"\s+$", "")
    return (
        F.when(t.isNull(), F.lit(None))
        .when((t != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\s"))
    )


def is_filled(name: str) -> Column:
    """Whether a completeness field counts as filled."""
    c = F.col(name)
    if name in ARRAY_FIELDS:
        return c.isNotNull() & (F.array_size(c) > 0)
    if name in STRING_FIELDS:
        return c.isNotNull() & (c != "[]")
    return c.isNotNull()


def filled_fields(fields=COMPLETENESS_FIELDS) -> Column:
    return sum((is_filled(f).cast("int") for f in fields), F.lit(0))


def filled_pct(fields=COMPLETENESS_FIELDS) -> Column:
    """Share of filled fields in percent, rounded half up to two decimals."""
    n = len(fields)
    return F.round(filled_fields(fields).cast("double") / F.lit(n) * 100.0, 2)


def keyword_hits(text, keywords=SENIORITY_KEYWORDS) -> Column:
    """Pieces of lower(text) split at single spaces that contain any keyword; NULL gives 0."""
    pattern = "|".join(keywords)
    pieces = F.split(F.lower(col(text)), " ")
    return F.coalesce(F.array_size(F.filter(pieces, lambda p: p.rlike(pattern))), F.lit(0))


def seniority(position_hits: Column, title_hits: Column) -> Column:
    return (position_hits + title_hits + F.lit(4)).cast("double") / 2.0


def log_demand(job_count) -> Column:
    """log2(count + 1) + 1, a missing count giving 1."""
    return F.log2(F.coalesce(col(job_count), F.lit(0)).cast("double") + 1.0) + 1.0


def composite_score(followers, seniority_col, demand, filled) -> Column:
    """ln(followers / ((seniority + demand) / 2) + 1) * filled / 20."""
    scale = (col(seniority_col) + col(demand)) / 2.0
    return F.log(col(followers).cast("double") / scale + 1.0) * col(filled) / 20.0


def tier_of(score, cuts=TIER_CUTS) -> Column:
    """Tier 0..len(cuts); a score on a cut goes up; NULL or NaN gives NULL."""
    s = col(score)
    expr = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(s < F.lit(cut), F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def tier_name(tier, names=TIER_NAMES) -> Column:
    return F.get(F.array(*[F.lit(n) for n in names]), col(tier))


def suggestions(null_is_missing: bool = False) -> Column:
    """Improvement codes whose rule holds, in fixed order.

    A NULL array or count fires no rule unless `null_is_missing` is set.
    """
    def empty(name):
        c = F.col(name)
        cond = F.array_size(c) == 0
        return (c.isNull() | cond) if null_is_missing else cond

    def missing(name):
        return F.col(name).isNull()

    rules = {
        "no_education": empty("education"),
        "no_company": missing("current_company"),
        "no_languages": empty("languages"),
        "no_posts": empty("posts"),
        "no_recommendations": (F.col("recommendations_count") == 0)
        | (F.col("recommendations_count").isNull() if null_is_missing else F.lit(False)),
        "no_position": missing("position"),
        "low_followers": (F.col("followers") < LOW_FOLLOWERS)
        | (F.col("followers").isNull() if null_is_missing else F.lit(False)),
        "no_experience": empty("experience"),
    }
    parts = [F.when(F.coalesce(rules[c], F.lit(False)), F.lit(c)) for c in SUGGESTION_CODES]
    return F.array_compact(F.array(*parts))


def advice_rank(tier, suggestions_col) -> Column:
    """100 for a top-tier profile with nothing to improve, otherwise the tier."""
    t = col(tier)
    return F.when((t == 4) & (F.array_size(col(suggestions_col)) == 0), F.lit(100)).otherwise(t)


def rank_message(rank, messages=RANK_MESSAGES, unknown=UNKNOWN_MESSAGE) -> Column:
    m = F.create_map(*[x for k, v in messages.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col(rank).cast("int")), F.lit(unknown))


def profile_text(about="about", position="position") -> Column:
    """Bio and position joined by a space, NULL as ''; a lone space becomes 'No Info'."""
    joined = F.concat(F.coalesce(col(about), F.lit("")), F.lit(" "),
                      F.coalesce(col(position), F.lit("")))
    return F.when(joined == " ", F.lit("No Info")).otherwise(joined)


def education_text(education="education") -> Column:
    """'DEGREE in FIELD from SCHOOL' for the first entry; '' when there is none.

    The degree is cut at its first ', ' and loses a leading '[' and a trailing ']'; a
    NULL part prints as 'null'.
    """
    e = F.get(col(education), 0)
    degree = F.regexp_replace(
        F.regexp_replace(F.substring_index(e.getField("degree"), ", ", 1), r"^\[", ""), r"\]$", "")

    def part(c):
        return F.coalesce(c, F.lit("null"))

    text = F.concat(part(degree), F.lit(" in "), part(e.getField("field")), F.lit(" from "),
                    part(e.getField("title")))
    return F.when(F.coalesce(F.array_size(col(education)), F.lit(0)) == 0, F.lit("")).otherwise(text)


def count_features() -> list[Column]:
    """Education, experience and language counts, followers and recommendations; NULL as 0."""
    return [
        F.coalesce(F.array_size("education"), F.lit(0)).alias("education_count"),
        F.coalesce(F.array_size("experience"), F.lit(0)).alias("experience_count"),
        F.coalesce(F.array_size("languages"), F.lit(0)).alias("language_count"),
        F.coalesce(F.col("followers"), F.lit(0)).cast("bigint").alias("followers"),
        F.coalesce(F.col("recommendations_count"), F.lit(0)).cast("bigint").alias("recommendations"),
    ]
