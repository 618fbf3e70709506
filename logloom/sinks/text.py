"""Echo lines: ``key``, three spaces, ``value``; a null is written as ``null``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "   "


def echo_column(key: Column, value: Column) -> Column:
    """The echo line for a key and a value."""
    return F.concat(F.coalesce(key.cast("string"), F.lit("null")), F.lit(SEPARATOR),
                    F.coalesce(value.cast("string"), F.lit("null")))
