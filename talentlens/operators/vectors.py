"""Dense-vector operators: size-checked broadcast, text embedding by term vectors, cosine.

Vectors travel as `array<double>`. Mean token vectors are computed with a join of
tokens to the term table (broadcast only below a checked size) and a vector sum per
distinct text, so neither the vocabulary nor the texts have to fit on one machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.functions.profile import title_tokens
from talentlens.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True if `df` has at most `max_rows` rows; reads no more than max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only behind a row-count check; larger sides go through a shuffle join."""
    return F.broadcast(df) if fits(df, max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a dimension table to the driver after proving it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay a small dimension table")
    return rows


def term_table(term_vectors: DataFrame, space: str) -> DataFrame:
    """(term, vector) of one vocabulary; repeated rows are copies and collapse."""
    return (term_vectors.where(F.col("space") == space)
            .select("term", "vector").dropDuplicates(["term"]))


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def embed_texts(texts: DataFrame, text_col: str, terms: DataFrame, dim: int,
                lowercase: bool = False) -> DataFrame:
    """Mean term vector of each distinct text.

    Tokens are joined to the vocabulary and summed per text; a group holds the known
    tokens of one distinct text, so its size is bounded by that text's length.
    Returns (text_col, tokens, known_tokens, vector). Tokens split on each white-space
    character; a token with no vector adds zero but counts in the divisor, and a text
    with no known token gets a zero vector.
    """
    base = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    src = F.lower(F.col(text_col)) if lowercase else F.col(text_col)
    base = base.withColumn("__tokens", title_tokens(src))
    tok = base.select(text_col, F.explode("__tokens").alias("term"))
    vec_sum = F.aggregate(F.collect_list("vector"), zeros(dim),
                          lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y))
    known = (tok.join(broadcast_if_small(terms), "term")
             .groupBy(text_col)
             .agg(vec_sum.alias("__sum"), F.count(F.lit(1)).alias("known_tokens")))
    n = F.array_size("__tokens")
    out = base.join(known, text_col, "left").select(
        F.col(text_col),
        n.cast("int").alias("tokens"),
        F.coalesce(F.col("known_tokens"), F.lit(0)).cast("int").alias("known_tokens"),
        F.when(F.col("__sum").isNull() | (n == 0), zeros(dim))
        .otherwise(F.transform("__sum", lambda x: x / n)).alias("vector"),
    )
    return out


def cosine_to_targets(df: DataFrame, vector_col: str, targets: np.ndarray, out_col: str) -> DataFrame:
    """Append `out_col`: cosine of `vector_col` to each row of `targets`, NULL for zero vectors.

    The small target matrix is shipped with the task; rows are processed in Arrow
    batches with one matrix product per batch.
    """
    t = np.asarray(targets, dtype=np.float64)
    tn = np.linalg.norm(t, axis=1)
    t_unit = np.divide(t, tn[:, None], out=np.zeros_like(t), where=tn[:, None] > 0)
    t_zero = tn == 0
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out_col] = pd.Series([], dtype=object)
                yield pdf
                continue
            m = np.stack(pdf[vector_col].to_numpy()).astype(np.float64)
            mn = np.linalg.norm(m, axis=1)
            m_unit = np.divide(m, mn[:, None], out=np.zeros_like(m), where=mn[:, None] > 0)
            sims = m_unit @ t_unit.T
            mask = (mn == 0)[:, None] | t_zero[None, :]
            pdf[out_col] = [[None if z else float(v) for v, z in zip(r, mr)] for r, mr in zip(sims, mask)]
            yield pdf

    return df.mapInPandas(run, schema)


def materialize(df: DataFrame, small: bool = False) -> DataFrame:
    """Compute a frame that several later steps reuse, once.

    Small tables are checkpointed into the session's checkpoint folder, which also
    cuts their lineage; large ones are persisted (memory, then disk) and recomputed
    from lineage if an executor holding them is lost.
    """
    if small:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)
