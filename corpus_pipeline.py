"""Turns raw documents into packed training sequences, one saved stage after another.

Stages, each on all that its predecessor kept:

1. toxicity: documents that the toxicity model rejects are removed;
2. line dedup: repeated and near-repeated lines are taken out of the texts;
3. near duplicates: one document of each group of near copies stays;
4. decontamination: documents that hold a benchmark item are removed;
5. packing: the rest is tokenized, cut and placed in training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.decontamination import contaminated
from talentlens.llm.line_dedup import dedup_lines
from talentlens.llm.linking import saved, small_side
from talentlens.llm.near_dedup import near_duplicates
from talentlens.llm.packing import pack, tokenizer_file
from talentlens.llm.toxicity import score_toxicity, train_on_labels
from talentlens.session import scratch_path


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `ids`."""
    return docs.join(small_side(saved(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, by a model trained on the labels table."""
    model = train_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; of each group of near-equal lines only the first occurrence is left."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return dedup_lines(docs).select(columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    return without(docs, near_duplicates(docs, shingle_words=5, percent=80).where("not kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without(docs, contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table, writing and rereading each result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
