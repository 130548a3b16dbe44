"""Latest-copy selection for tables fetched or delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_copies(df: DataFrame, key: str = "id", order: str = "fetched_at",
                  copies: str | None = "copies") -> DataFrame:
    """One row per `key`: the row with the greatest `order`.

    Among different rows that share the greatest `order`, the one whose columns compare
    smallest in column order wins (NULL first), so the result does not depend on input
    order or partitioning. Exact repeats collapse into one.

    This is a single hash-partitioned aggregate of `min(struct(...))`, so each map task
    reduces its share of a hot key to one row before the shuffle: a key holding a third
    of the rows costs no more shuffle than any other.
    """
    others = [c for c in df.columns if c not in (key,)]
    rank_key = F.struct(
        (-F.unix_micros(F.col(order))).alias("__neg_order") if dict(df.dtypes)[order].startswith("timestamp")
        else (-F.col(order)).alias("__neg_order"),
        *[F.col(c) for c in others],
    )
    aggs = [F.min(rank_key).alias("__best")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("__best").getField(c).alias(c) for c in others]
    if copies:
        cols.append(F.col(copies))
    return out.select(*cols)
