"""Helpers for small hand-built tables."""

import pytest


@pytest.fixture()
def table(spark):
    """Makes a DataFrame from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
