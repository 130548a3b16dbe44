"""Job-title classification: map each distinct normalized title to one of the job
categories by cosine similarity of mean term vectors.

Work is done once per distinct title, not per profile: profiles are first reduced to
(title, profiles) so a title held by a third of all profiles is one row after the
map-side combine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions import profile as P
from talentlens.operators.vectors import (
    broadcast_if_small, collect_bounded, cosine_to_targets, embed_texts, term_table,
)
from talentlens.plans.common import Tables
from talentlens.schema import VECTOR_DIM
from talentlens.sources import tables as io

MAX_CATEGORIES = 10_000


def title_counts(titles: DataFrame) -> DataFrame:
    """(title, profiles) from (id, title) rows, NULL title included as one group."""
    return titles.groupBy("title").agg(F.count(F.lit(1)).alias("profiles"))


def titles_of(profiles: DataFrame) -> DataFrame:
    """(id, title) of profile rows."""
    return profiles.select("id", P.normalized_title().alias("title"))


def title_vocabulary_of(titles: DataFrame, term_vectors: DataFrame) -> DataFrame:
    counts = title_counts(titles).where(F.col("title").isNotNull())
    tok = counts.select("profiles", F.explode(P.title_tokens("title")).alias("token"), "title")
    per_title = tok.groupBy("title", "token").agg(F.count(F.lit(1)).alias("n"),
                                                  F.first("profiles").alias("profiles"))
    agg = per_title.groupBy("token").agg(
        F.sum("profiles").cast("bigint").alias("profiles"),
        F.sum(F.col("n") * F.col("profiles")).cast("bigint").alias("occurrences"))
    vocab = broadcast_if_small(term_table(term_vectors, "title").select(
        F.col("term").alias("token"), F.lit(True).alias("__has")))
    return agg.join(vocab, "token", "left").select(
        "token", "profiles", "occurrences", F.coalesce("__has", F.lit(False)).alias("has_vector"))


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of normalized titles: profiles holding each, total occurrences, vector known."""
    t = Tables(spark, tables_dir)
    return title_vocabulary_of(t.titles, t.term_vectors)


def embed_titles_of(titles: DataFrame, term_vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    distinct = title_counts(titles).where(F.col("title").isNotNull()).select("title")
    return embed_texts(distinct, "title", term_table(term_vectors, "title"), dim).select(
        "title", "tokens", "known_tokens", "vector")


def embed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 'title' term vector of each distinct normalized title."""
    t = Tables(spark, tables_dir)
    return embed_titles_of(t.titles, t.term_vectors)


def category_vectors(categories: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM,
                     label_col: str = "term", vector_col: str = "vector"):
    """(names, matrix) of the categories: the vector of the lower-cased label, else zeros.

    The category table is a small dimension table; its size is checked before it is
    brought to the driver and shipped with the tasks.
    """
    labels = categories.select("category", F.lower("category").alias("__label")).distinct()
    found = labels.join(vectors.select(F.col(label_col).alias("__label"), F.col(vector_col).alias("v")),
                        "__label", "left")
    rows = collect_bounded(found, MAX_CATEGORIES, "job_categories")
    names = sorted({r["category"] for r in rows})
    got = {r["category"]: r["v"] for r in rows if r["v"] is not None}
    mat = np.zeros((len(names), dim))
    for i, n in enumerate(names):
        if got.get(n) is not None:
            mat[i, :] = np.asarray(got[n], dtype=np.float64)
    return names, mat


def title_similarity_arrays(titles: DataFrame, categories: DataFrame, term_vectors: DataFrame,
                            dim: int = VECTOR_DIM, vectors: DataFrame | None = None):
    """(names, frame of title, known_tokens, sims array aligned with names)."""
    terms = vectors if vectors is not None else term_table(term_vectors, "title")
    names, mat = category_vectors(categories, terms, dim)
    distinct = title_counts(titles).where(F.col("title").isNotNull()).select("title")
    emb = embed_texts(distinct, "title", terms, dim).select("title", "known_tokens", "vector")
    sims = cosine_to_targets(emb, "vector", mat, "sims").drop("vector")
    return names, sims


def _pairs(names: list[str], sims: DataFrame) -> DataFrame:
    zipped = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("category"), F.col("sims").alias("similarity"))
    return sims.select("title", F.explode(zipped).alias("p")).select(
        "title", F.col("p.category").alias("category"), F.col("p.similarity").alias("similarity"))


def title_category_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of every distinct title to every job category."""
    t = Tables(spark, tables_dir)
    names, sims = title_similarity_arrays(t.titles, t.categories, t.term_vectors)
    return _pairs(names, sims)


def best_category(names: list[str], sims_col: str = "sims"):
    """Struct(category, similarity) of the best category in a sims array.

    Similarities are compared rounded to 9 decimals, ties go to the smaller category
    name and NULLs rank last, so a title with no signal gets the smallest name.
    """
    keyed = F.transform(
        F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("c"), F.col(sims_col).alias("s")),
        lambda x: F.struct(x["s"].isNull().alias("k0"), (-F.round(x["s"], 9)).alias("k1"),
                           x["c"].alias("category"), x["s"].alias("similarity")))
    return F.array_min(keyed)


def classify_titles_of(titles: DataFrame, categories: DataFrame, term_vectors: DataFrame,
                       vectors: DataFrame | None = None) -> DataFrame:
    """Title map (title, category, similarity) of the distinct titles in (id, title) rows."""
    names, sims = title_similarity_arrays(titles, categories, term_vectors, vectors=vectors)
    b = best_category(names)
    return sims.select("title", b.getField("category").alias("category"),
                       b.getField("similarity").alias("similarity"))


def classify_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title map: each distinct normalized title with its most similar category; written
    to the shared folder for the scoring job."""
    t = Tables(spark, tables_dir)
    path = t.out("title_map")
    io.write_table(classify_titles_of(t.titles, t.categories, t.term_vectors), path)
    return spark.read.parquet(path)


def low_confidence_titles(spark: SparkSession, tables_dir: str, gap_max: float = 0.05) -> DataFrame:
    """Titles whose best two categories are within `gap_max` of each other."""
    t = Tables(spark, tables_dir)
    names, sims = title_similarity_arrays(t.titles, t.categories, t.term_vectors)
    ranked = F.array_sort(F.filter(
        F.transform(F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("c"), F.col("sims").alias("s")),
                    lambda x: F.struct((-x["s"]).alias("k"), x["c"].alias("c"), x["s"].alias("s"))),
        lambda x: x["s"].isNotNull()))
    df = sims.select("title", ranked.alias("r")).where(F.array_size("r") >= 2).select(
        "title", F.col("r")[0]["c"].alias("best_category"), F.col("r")[1]["c"].alias("second_category"),
        (F.col("r")[0]["s"] - F.col("r")[1]["s"]).alias("gap"))
    df = df.where(F.col("gap") <= gap_max)
    counts = title_counts(t.titles).where(F.col("title").isNotNull())
    return df.join(counts, "title").select("title", "best_category", "second_category", "gap",
                                           F.col("profiles").cast("bigint").alias("profiles"))


def unclassified_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw titles that carry no category signal: the NULL title and titles with no known token."""
    t = Tables(spark, tables_dir)
    counts = title_counts(t.titles)
    emb = embed_titles_of(t.titles, t.term_vectors).select("title", "known_tokens")
    no_known = counts.join(emb.where(F.col("known_tokens") == 0), "title").select(
        "title", F.lit("no_known_token").alias("reason"), "profiles")
    no_title = counts.where(F.col("title").isNull()).select(
        "title", F.lit("no_title").alias("reason"), "profiles")
    return no_known.unionByName(no_title).select(
        "title", "reason", F.col("profiles").cast("bigint").alias("profiles"))
