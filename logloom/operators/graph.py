"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has the nodes' numbers in its first two columns; repeated links,
    loops and links with a null are harmless. Nodes without links to others
    aren't returned.

    Stars are merged by turns: every node ties its larger neighbours, and then
    its smaller ones, to the smallest node it knows, until nothing changes.
    Each turn is cut off by a checkpoint. Work per turn is in proportion to
    the links, and the turns grow with the logarithm of a component's size.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low and high is not null and low is not null").distinct().checkpoint()
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = mark
        ways = stars.selectExpr("high as node", "low as other").union(stars.selectExpr("low", "high"))
        least = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = ways.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = small.union(least.select("high", "least")).distinct().checkpoint()
