"""Looks up corpus-wide counts for the keys of each document, however many keys there are.

Keys that hold at least one LISTED-th of all occurrences are LISTED at most. They go to every
task, which settles most occurrences on the spot. The others are joined by key; none of them
is frequent enough to make a large group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.session import scratch_path

#: Most keys that are sent to every task (about 16 bytes each).
LISTED = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder, compressed, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequent(counts: DataFrame, total: int, *columns: str) -> tuple[np.ndarray, ...]:
    """Of `counts` (key, n, ...), the keys with a large share of `total` in rising order, and their `columns`."""
    most = counts.where(F.col("n") * LISTED >= total).select("key", *columns).toPandas().sort_values("key")
    return tuple(most[c].to_numpy() for c in ("key", *columns))


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each `wanted` value in the sorted `keys`, and whether it is there."""
    if len(keys) == 0:
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def with_rare(rows: DataFrame, counts: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Adds to `rows` (row, rare, ...) the sums over their `rare` keys of expressions on `counts`; nulls become 0."""
    looked_up = rows.select("row", F.explode("rare").alias("key")).join(counts, "key")
    added = looked_up.groupBy("row").agg(*[F.sum(c).alias(f"rare_{name}") for name, c in sums.items()])
    return (rows.drop("rare").join(added, "row", "left")
            .withColumns({name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in sums})
            .drop(*[f"rare_{name}" for name in sums]))
