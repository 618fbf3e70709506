"""Numbered rows of many sources: each row's predecessor, and the numbers that are missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_predecessors(rows: DataFrame, keys: Sequence[str], order: str, previous: str, chunk_bits: int = 16) -> DataFrame:
    """Add the greatest smaller ``order`` value of the same source as ``previous``; null for a source's first row.

    ``rows`` has no null in ``keys`` and ``order``, and no value of ``order``
    twice in a source.  Rows are looked at in chunks of ``2**chunk_bits``
    consecutive values, so no task gets a whole source.  The first row of a
    chunk takes the greatest value of the nearest chunk before it, from a table with one
    row per chunk.
    """
    chunk = F.shiftright(order, chunk_bits).alias("_chunk")
    along = Window.partitionBy(*keys).orderBy("_chunk")
    ends = rows.groupBy(*keys, chunk).agg(F.max(order).alias("_end")).withColumn("_end", F.lag("_end").over(along))
    within = F.lag(order).over(Window.partitionBy(*keys, "_chunk").orderBy(order))
    found = rows.select("*", chunk).withColumn("_own", within).join(ends, [*keys, "_chunk"])
    return found.select(*rows.columns, F.coalesce("_own", "_end").alias(previous))


def missing_ranges(rows: DataFrame, keys: Sequence[str], order: str, previous: str) -> DataFrame:
    """The ranges of numbers between rows and their predecessors: ``first_missing``, ``last_missing`` and ``n_missing``.

    Between the ends of the 64-bit range more can be missing than a bigint holds, so the number is a decimal.
    """
    gaps = rows.where(F.col(previous) + 1 < F.col(order))
    missing = F.col(order).cast("decimal(20,0)") - F.col(previous) - 1
    return gaps.select(*keys, (F.col(previous) + 1).alias("first_missing"), (F.col(order) - 1).alias("last_missing"), missing.cast("decimal(20,0)").alias("n_missing"))


def running(rows: DataFrame, keys: Sequence[str], order: str, value: str, name: str, how=F.sum, chunk_bits: int = 16) -> DataFrame:
    """Add ``how`` (a sum or a maximum) of ``value`` over all earlier rows of the same keys as ``name``; null if there are none.

    ``rows`` has no value of ``order`` twice for the same keys.  As above,
    rows are added up within chunks, to which the total of all earlier chunks comes.
    """
    chunk = F.shiftright(order, chunk_bits).alias("_chunk")
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, chunk).agg(how(value).alias("_past")).withColumn("_past", how("_past").over(before))
    within = how(value).over(Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    found = rows.select("*", chunk).withColumn("_own", within).join(totals, [*keys, "_chunk"])
    both = F.array(F.col("_past"), F.col("_own"))
    joined = F.array_max(both) if how is F.max else F.coalesce(F.col("_past") + F.col("_own"), "_past", "_own")
    return found.select(*rows.columns, joined.alias(name))


def uncovered_ranges(ranges: DataFrame, covers: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """The ranges (``first`` to ``last``) that don't lie wholly within a range of ``covers`` with the same keys.

    A range lies within another exactly if one that starts no later ends no
    earlier, so one running maximum answers for all of them.  ``ranges`` has no start twice.
    """
    ends = ranges.select(*keys, first, F.lit(None).cast("long").alias("_end")).unionByName(covers.select(*keys, first, F.col(last).alias("_end")))
    reach = running(ends.groupBy(*keys, first).agg(F.max("_end").alias("_end")), keys, first, "_end", "_reach", F.max)
    found = reach.select(*keys, first, F.greatest("_end", "_reach").alias("_covered"))
    return ranges.join(found, [*keys, first]).where(F.col("_covered").isNull() | (F.col("_covered") < F.col(last))).select(*ranges.columns)
