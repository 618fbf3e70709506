"""One K-means model per group (e.g. per input file), all groups at once.

Lloyd's iterations run as DataFrame jobs over every group together: the
current centres are a table with one row per group that is joined to the
points, each point picks its nearest centre inside the row, and partial sums
per group and cluster are combined map-side before the shuffle.  Points are
dealt once, by group and ``share``, and stay there: an iteration moves only
centres and sums.  A large group has many shares and so many tasks, and nothing
but a single number per iteration reaches the driver, however many groups
there are.

Initial centres are the k distinct points of each group with the smallest
seeded hash.  Only points whose hash, read as a fraction, lies below about
``8k / group size`` are ranked.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OVERSAMPLE = 8


def initial_centres(points: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """(group, centres): the k distinct points of smallest hash, in its order."""
    h = F.xxhash64(F.col("features"), F.lit(seed))
    # The hash as a fraction in [0, 1); a group without k points below its limit is beyond chance.
    u = F.shiftright(F.col("_h"), 11).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    distinct = points.select(group, "features").distinct().withColumn("_h", h)
    sizes = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_h", "features"))
    near = distinct.join(sizes, group).where(u * F.col("_n") <= OVERSAMPLE * k + 20)
    chosen = near.withColumn("_r", rank).where(F.col("_r") <= k)
    ranked = F.array_sort(F.collect_list(F.struct("_r", "features")))
    return chosen.groupBy(group).agg(F.transform(ranked, lambda x: x["features"]).alias("centres"))


def _nearest_in_row(features: Column, centres: Column) -> Column:
    cands = F.transform(centres, lambda c, i: F.struct(_squared(features, c).alias("d2"), i.alias("cluster")))
    return F.array_min(cands)


def _squared(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def _dealt(points: DataFrame, group: str, rows_per_share: int = 25_000) -> DataFrame:
    """Distinct vectors of each group with their ``weight``, cached where their group's ``share`` lies."""
    sizes = points.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    parts = max(1, -(-(sizes.agg(F.sum("_n")).first()[0] or 0) // rows_per_share))
    share = F.pmod(F.xxhash64("features"), F.ceil(F.col("_n") / rows_per_share)).alias("share")
    return (points.groupBy(group, "features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
            .join(sizes, group).select(group, share, "features", "weight")
            .repartition(parts, group, "share").sortWithinPartitions(group, "share", "features")
            .persist(StorageLevel.MEMORY_AND_DISK))


def fit_per_group(points: DataFrame, group: str, k: int = 8, max_iter: int = 30,
                  seed: int = 1, tol: float = 1e-4, width: int = 8) -> DataFrame:
    """(group, cluster, center, size, cost) for every group of ``points``.

    ``points`` holds ``group`` and ``features`` (``width`` doubles, no nulls).
    ``cost`` is the group's total squared distance, equal in its rows.
    """
    pts = _dealt(points, group)
    try:
        shares = pts.select(group, "share").distinct().checkpoint()
        table = initial_centres(pts, group, k, seed).checkpoint()
        for _ in range(max_iter):
            best = _nearest_in_row(F.col("features"), F.col("centres"))
            weight = F.col("weight")
            mean = F.array(*[F.sum(F.col("features")[d] * weight) / F.sum(weight) for d in range(width)])
            means = (pts.join(shares.join(table, group), [group, "share"]).select(group, best["cluster"].alias("cluster"), "features", "weight")
                     .groupBy(group, "cluster").agg(mean.alias("mean"))
                     .groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "mean"))).alias("means")))
            # A cluster that lost all its points keeps its centre.
            new = F.transform("centres", lambda c, i: F.coalesce(F.element_at("means", i), c))
            moved = F.array_max(F.zip_with("centres", "new", _squared))
            table = (table.join(means, group).withColumn("new", new)
                     .select(group, F.col("new").alias("centres"), moved.alias("moved")).checkpoint())
            farthest = table.agg(F.max("moved")).first()[0]
            if farthest is None or farthest <= tol**2:
                break
        best = _nearest_in_row(F.col("features"), F.col("centres"))
        stats = (pts.join(shares.join(table, group), [group, "share"]).select(group, best.alias("_b"), "weight")
                 .groupBy(group, F.col("_b.cluster").alias("cluster"))
                 .agg(F.sum("weight").cast("bigint").alias("size"), F.sum(F.col("_b.d2") * F.col("weight")).alias("sse")))
        rows = table.select(group, F.posexplode("centres").alias("cluster", "center")).join(stats, [group, "cluster"], "left")
        cost = F.coalesce(F.sum("sse").over(Window.partitionBy(group)), F.lit(0.0))
        return rows.select(group, "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                           cost.alias("cost")).checkpoint()
    finally:
        pts.unpersist()
