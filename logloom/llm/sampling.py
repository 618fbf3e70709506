"""Bounded samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _draw(id_column: str) -> Column:
    """A number from 0 to 1 that depends on the id alone."""
    return F.xxhash64(F.lit("sample"), F.col(id_column)).bitwiseAND(F.lit(2**53 - 1)) / F.lit(2.0**53)


def hashed_sample(rows: DataFrame, most: int, id_column: str) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of the id.

    Only about half as many again as wanted are put in order, however many rows there are.
    """
    near = rows.withColumn("draw", _draw(id_column)).where(F.col("draw") * F.lit(rows.count()) <= 1.5 * most + 20)
    return near.orderBy("draw", id_column).limit(most).drop("draw")


def hashed_sample_by(rows: DataFrame, most: int, id_column: str, by: str, shares: int = 1_000) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, drawn likewise and numbered in ``place`` from 1.

    Each value's rows are dealt into ``shares`` first, of which only the best
    are put in order together, so even a value that most rows have is no burden.
    """
    share = F.pmod(F.xxhash64(id_column), F.lit(shares))
    within = F.row_number().over(Window.partitionBy(by, "share").orderBy("draw", id_column))
    place = F.row_number().over(Window.partitionBy(by).orderBy("draw", id_column))
    near = rows.withColumn("draw", _draw(id_column)).withColumn("share", share).withColumn("place", within).where(F.col("place") <= most)
    return near.withColumn("place", place).where(F.col("place") <= most).drop("draw", "share")
