"""Pairs of events of different sources that happen together, and whether that is more than chance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def poisson_tail(least: int, mean: float) -> float:
    """The probability that a Poisson variable with this mean is ``least`` or more."""
    if least <= mean:
        # Summed from below, where there are few terms; the tail is about a half or more.
        return 1 - sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(least)) if mean < 700 else 1.0
    if mean <= 0:
        return 0.0
    term = total = 1.0
    i = least
    while term > 1e-17 * total:
        i += 1
        term *= mean / i
        total += term
    return total * math.exp(least * math.log(mean) - mean - math.lgamma(least + 1))


def close_pairs(events: DataFrame, source: str, at: str, within_us: int, *keep: str) -> DataFrame:
    """Pairs of events of two sources, ``<name>_a`` and ``<name>_b`` for each column, that are at most ``within_us`` apart.

    ``at`` is in microseconds.  The source that comes first by code point is
    ``a``.  Time is cut into buckets as long as the reach, so an event can only meet
    those of its own bucket and of the two beside it: the join is by bucket,
    and no other pairs are made.
    """
    bucket = F.floor(F.col(at) / F.lit(within_us)).alias("_bucket")
    columns = [source, at, *keep]
    a = events.select(*[F.col(c).alias(f"{c}_a") for c in columns], F.explode(F.array(*[bucket + i for i in (-1, 0, 1)])).alias("_bucket"))
    b = events.select(*[F.col(c).alias(f"{c}_b") for c in columns], bucket)
    near = F.abs(F.col(f"{at}_a") - F.col(f"{at}_b")) <= within_us
    return a.join(b, "_bucket").where(near & (F.col(f"{source}_a") < F.col(f"{source}_b"))).drop("_bucket")


def more_than_chance(events: DataFrame, pairs: DataFrame, source: str, length_s: float, within_s: float, level: float = 0.01) -> DataFrame:
    """The pairs of sources with more close pairs of events than chance explains.

    If events fell anywhere in ``length_s`` seconds, two of them would be at
    most ``within_s`` apart with probability ``1 - (1 - within/length)**2``.
    A pair of sources is returned if a Poisson variable with the expected
    number reaches the number found with a probability of at most ``level``,
    divided by the number of pairs of sources that there are.

    Returns both sources, their events ``n_a`` and ``n_b``, ``n_together`` and ``n_expected``.
    """
    counts = events.groupBy(source).agg(F.count("*").alias("n"))
    together = pairs.groupBy(f"{source}_a", f"{source}_b").agg(F.count("*").alias("n_together"))
    share = 1 - (1 - within_s / length_s) ** 2 if length_s > within_s else 1.0
    n_sources = counts.count()
    limit = level / max(1, n_sources * (n_sources - 1) // 2)
    found = together
    for side in "ab":
        found = found.join(counts.select(F.col(source).alias(f"{source}_{side}"), F.col("n").alias(f"n_{side}")), f"{source}_{side}")
    found = found.withColumn("n_expected", (F.col("n_a") * F.col("n_b")).cast("double") * F.lit(share))

    @F.pandas_udf("double")
    def tail(least: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series([poisson_tail(n, expected) for n, expected in zip(least, mean)], dtype=float)

    # A number below the expected one is never beyond chance, so its probability isn't worked out.
    beyond = found.where(F.col("n_together") > F.col("n_expected")).where(tail("n_together", "n_expected") <= limit)
    return beyond.select(f"{source}_a", f"{source}_b", "n_a", "n_b", "n_together", "n_expected")
