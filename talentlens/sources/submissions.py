"""Submitted profile edits: payload validation and parsing into the profile schema.

Validation is a small per-row helper run in Arrow batches (a JSON value's type must
match the declared profile type exactly, which the JVM JSON reader does not check for
strings). Parsing itself uses Spark's `from_json`, and the present top-level keys come
from `json_object_keys`, so an edit can tell "set to NULL" from "not sent".
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.schema import PROFILE_FIELDS

PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PROFILE_FIELDS])
INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1


def _check(value, dtype: T.DataType, where: str) -> str | None:
    """Reason why `value` is not of `dtype`, or None."""
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return None if isinstance(value, str) else f"{where}: expected a string"
    if isinstance(dtype, T.LongType):
        ok = isinstance(value, int) and not isinstance(value, bool) and INT64_MIN <= value <= INT64_MAX
        return None if ok else f"{where}: expected an integer"
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return f"{where}: expected an object"
        for f in dtype.fields:
            r = _check(value.get(f.name), f.dataType, f"{where}.{f.name}")
            if r:
                return r
        return None
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return f"{where}: expected an array"
        for i, v in enumerate(value):
            r = _check(v, dtype.elementType, f"{where}[{i}]")
            if r:
                return r
        return None
    return f"{where}: unsupported type"


def payload_problem(payload: str | None) -> str | None:
    """Why a payload is not a valid profile edit, or None when it is."""
    if payload is None:
        return "missing payload"
    if payload.strip() == "":
        return "empty payload"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "invalid json"
    if not isinstance(obj, dict):
        return "not a json object"
    for name, dtype in PROFILE_FIELDS:
        if name in obj:
            r = _check(obj[name], dtype, name)
            if r:
                return f"wrong type: {r}"
    return None


@F.pandas_udf(T.StringType())
def payload_problems(payloads: pd.Series) -> pd.Series:
    return payloads.map(payload_problem)


def validated(submissions: DataFrame) -> DataFrame:
    """Distinct submissions with a `problem` column (NULL for a valid payload)."""
    return submissions.dropDuplicates(["submission_id"]).withColumn(
        "problem", payload_problems(F.col("payload")))


def parse_valid(df: DataFrame) -> DataFrame:
    """Valid submissions as profile rows: the 13 fields plus `present_keys`."""
    parsed = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    keys = F.filter(F.json_object_keys("payload"),
                    lambda k: k.isin(*[n for n, _ in PROFILE_FIELDS]))
    return df.where(F.col("problem").isNull()).select(
        "submission_id", "profile_id", "submitted_at",
        *[parsed.getField(n).alias(n) for n, _ in PROFILE_FIELDS],
        keys.alias("present_keys"))


def quarantine_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("problem").isNotNull()).select(
        "submission_id", F.col("problem").alias("reason"))
