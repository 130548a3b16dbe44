"""Small frame-level operators shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Lift partial records to `schema`: absent columns become typed NULLs, present ones are
    cast, and columns come in schema order (extra columns are dropped)."""
    have = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (and, for floating columns, no NaN) in `cols`, or in all columns."""
    names = cols or df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in names:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def has_entries(c: str | Column) -> Column:
    """True for a non-empty array, false for a NULL or empty one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_size(col), F.lit(0)) > 0


def split_by_presence(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose array `col` has entries, rows where it is NULL or empty)."""
    flag = has_entries(col)
    return df.where(flag), df.where(~flag)


def take_batch(df: DataFrame, n: int, order: list[str | Column] | None = None) -> DataFrame:
    """The first `n` rows in a stated order (by `id` unless given), so a capped batch is
    the same on every run."""
    return df.orderBy(*(order or ["id"])).limit(n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
