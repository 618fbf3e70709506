"""Datasets made from local records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

MAX_LOCAL_ROWS = 100_000


def inline_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with an explicit schema, rows kept as given."""
    rows = list(rows)
    if len(rows) > MAX_LOCAL_ROWS:
        raise ValueError(f"{len(rows)} local rows; load larger data from storage")
    return spark.createDataFrame(rows, schema)
