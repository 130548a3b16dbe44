"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ["profiles", "regions", "job_categories", "demand_counts", "term_vectors", "result_pages",
          "submissions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in row) for row in rel.fetchall()), key=repr)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit], "only_reference": sorted(sb - sa, key=repr)[:limit],
            "spark_rows": len(a), "reference_rows": len(b)}


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a, b) -> bool:
    """Equal row sets, floats compared with a small tolerance (values rounded to 6
    decimals can land on both sides of a half-way point)."""
    if a == b:
        return True
    if len(a) != len(b):
        return False
    ka = sorted(a, key=lambda r: repr(_coarse(r)))
    kb = sorted(b, key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(ka, kb))
