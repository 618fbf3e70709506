"""Euclidean K-means: fitting, centre tables, nearest-centre assignment, profiles.

Fitting uses ``pyspark.ml.clustering.KMeans`` (k-means|| seeding, Lloyd
iterations that broadcast the centres and shuffle only partial sums).  The
centre table is small by construction (k rows), so assignment turns it into
literal arrays inside one column expression: every row finds its nearest
centre in the JVM, with no join, no shuffle and nothing collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import double_array

# Largest centre table (k * dimensions) that is inlined into the plan.
MAX_INLINE_CENTRE_VALUES = 1_000_000

CENTRE_SCHEMA = "cluster int, center array<double>"


def prepare(points: DataFrame, *groups: str, features: str = "features",
            rows_per_task: int = 25_000) -> DataFrame:
    """Distinct vectors (of each group) with their ``weight``, cached for many passes.

    Equal vectors are worked on once, so one that most rows have is no burden.
    The number of partitions follows from the data and each is in order, so a
    seeded fit gives the same model on any number of cores.  ``_v`` is the vector
    in the form that the fit reads.  Unpersist the result after use.
    """
    parts = max(1, -(-points.count() // rows_per_task))
    return (points.groupBy(*groups, F.col(features).alias("features"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight"))
            .repartition(parts, "features").sortWithinPartitions(*groups, "features")
            .withColumn("_v", array_to_vector("features"))
            .persist(StorageLevel.MEMORY_AND_DISK))


def fit(prepared: DataFrame, k: int = 8, max_iter: int = 30, seed: int = 1,
        tol: float = 1e-4) -> KMeansModel:
    """Fit on the vectors of ``prepare`` (rows with nulls must be removed before)."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="_v", weightCol="weight",
                  predictionCol="_cluster").fit(prepared)


def centres_of(model: KMeansModel) -> list[list[float]]:
    """A fitted model's centres as lists, in cluster order."""
    return [[float(x) for x in c] for c in model.clusterCenters()]


def centre_table(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(cluster, center) rows, cluster numbered in the model's order."""
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                 CENTRE_SCHEMA)


def load_centres(centres: DataFrame,
                 max_values: int = MAX_INLINE_CENTRE_VALUES) -> list[list[float]]:
    """Bring a (cluster, center) table to the driver after checking its size."""
    n, width = centres.select(F.count(F.lit(1)), F.max(F.size("center"))).first()
    if n and n * (width or 0) > max_values:
        raise ValueError(f"centre table of {n} x {width} values exceeds {max_values}")
    rows = centres.orderBy("cluster").collect()
    if [r["cluster"] for r in rows] != list(range(len(rows))):
        raise ValueError("centre clusters must be numbered 0..k-1")
    return [list(r["center"]) for r in rows]


# Up to this many centre values, distances are written out as plain
# arithmetic (compiled by whole-stage code generation); beyond it they use
# array functions over one constant array per centre.
MAX_UNROLLED_VALUES = 256


def squared_distance(features: Column, centre: Sequence[float], unrolled: bool = False) -> Column:
    """Squared Euclidean distance from ``features`` to a constant centre."""
    if unrolled:
        terms = [(F.get(features, d) - F.lit(float(x))) * (F.get(features, d) - F.lit(float(x)))
                 for d, x in enumerate(centre)]
        total = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            total = total + t
        return total
    diffs = F.zip_with(features, double_array(centre),
                       lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower cluster.

    Rows must have the centres' width (the callers pass valid rows only).
    """
    values = len(centres) * max((len(c) for c in centres), default=0)
    if values > MAX_INLINE_CENTRE_VALUES:
        raise ValueError("centre table too large to inline")
    unrolled = values <= MAX_UNROLLED_VALUES
    cands = [F.struct(squared_distance(features, c, unrolled).alias("d2"),
                      F.lit(i).alias("cluster"))
             for i, c in enumerate(centres)]
    return F.array_min(F.array(*cands))


def assign(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features",
           valid: str | None = "valid") -> DataFrame:
    """Add ``cluster`` and ``distance`` (null where the row is not valid)."""
    ok = F.col(valid) if valid else F.lit(True)
    best = F.when(ok, nearest(F.col(features), centres))
    return (df.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster").cast("int"))
            .withColumn("distance", F.sqrt(F.col("_best.d2")))
            .drop("_best"))


def cluster_summary(prepared: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(cluster, center, size, cost) with cost the total squared distance.

    Sizes and costs come from an exact nearest-centre pass over the vectors of
    ``prepare`` (partial aggregates per cluster); clusters without members have size 0.
    """
    spark = prepared.sparkSession
    best = nearest(F.col("features"), centres)
    per = (prepared.select(best.alias("_b"), "weight")
           .groupBy(F.col("_b.cluster").cast("int").alias("cluster"))
           .agg(F.sum("weight").alias("size"), F.sum(F.col("_b.d2") * F.col("weight")).alias("sse")))
    table = centre_table(spark, centres)
    everything = Window.partitionBy()
    return (table.join(per, "cluster", "left")
            .select("cluster", "center",
                    F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce(F.sum("sse").over(everything), F.lit(0.0)).alias("cost")))


def cluster_profile(points: DataFrame, centres: Sequence[Sequence[float]],
                    features: str = "features") -> DataFrame:
    """(cluster, size, sse, mean) for given centres; mean is null when empty."""
    spark = points.sparkSession
    width = len(centres[0]) if centres else 0
    best = nearest(F.col(features), centres)
    per = (points.select(best.alias("_b"), F.col(features).alias("_f"))
           .groupBy(F.col("_b.cluster").cast("int").alias("cluster"))
           .agg(F.count(F.lit(1)).alias("size"), F.sum("_b.d2").alias("sse"),
                *[F.avg(F.col("_f")[i]).alias(f"_m{i}") for i in range(width)]))
    mean = F.when(F.col("size") > 0, F.array(*[F.col(f"_m{i}") for i in range(width)]))
    return (centre_table(spark, centres).join(per, "cluster", "left")
            .select("cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse"), mean.alias("mean")))


def training_cost(prepared: DataFrame, centres: Sequence[Sequence[float]]) -> float:
    """Sum of squared distances to the nearest centre (one aggregate job)."""
    best = nearest(F.col("features"), centres)
    value = prepared.select(F.sum(best["d2"] * F.col("weight"))).first()[0]
    return float(value or 0.0)


def silhouette(prepared: DataFrame, centres: Sequence[Sequence[float]]) -> float | None:
    """Mean silhouette by squared distance; null with fewer than two clusters that have members.

    A row's mean squared distance to a cluster follows from the cluster's
    size, mean and mean square, so no pair of rows is looked at.
    """
    x, weight = F.col("features"), F.col("weight")
    square = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    owned = prepared.select("features", "weight", square.alias("sq"), nearest(x, centres)["cluster"].alias("own"))
    width = len(centres[0]) if centres else 0
    sums = owned.groupBy("own").agg(F.sum("weight").alias("n"), F.sum(F.col("sq") * weight).alias("sq"),
                                    *[F.sum(x[d] * weight).alias(f"s{d}") for d in range(width)]).collect()
    if len(sums) < 2:
        return None

    def mean_distance(r) -> Column:
        dot = F.aggregate(F.zip_with(x, double_array([r[f"s{d}"] / r["n"] for d in range(width)]), lambda a, b: a * b),
                          F.lit(0.0), lambda acc, v: acc + v)
        return F.col("sq") + F.lit(r["sq"] / r["n"]) - 2 * dot

    inside, outside = F.lit(0.0), []
    for r in sums:
        own, distance = F.col("own") == r["own"], mean_distance(r)
        inside = F.when(own, distance * F.lit(r["n"] / max(r["n"] - 1, 1))).otherwise(inside)
        outside.append(F.when(~own, distance))
    a, b = inside, F.least(*outside) if len(outside) > 1 else outside[0]
    alone = F.col("own").isin([r["own"] for r in sums if r["n"] <= 1])
    both = owned.select("weight", alone.alias("alone"), F.greatest(a, F.lit(0.0)).alias("a"), F.greatest(b, F.lit(0.0)).alias("b"))
    value = F.when(F.col("alone") | (F.col("a") == F.col("b")), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return both.agg(F.sum(value * weight) / F.sum(weight)).first()[0]


def best_of_runs(prepared: DataFrame, runs: int = 3, seed: int = 1, k: int = 8,
                 max_iter: int = 30, parallelism: int = 4
                 ) -> tuple[list[tuple[int, float]], int, list[list[float]]]:
    """Fit ``runs`` times with seeds ``seed + r``; keep the lowest cost.

    Returns ([(run, cost)], chosen run, chosen centres).  All runs read the
    one cached table of ``prepare`` and are submitted as concurrent Spark
    jobs (at most ``parallelism`` at a time), as model-selection tools do, so
    small per-iteration jobs share the cluster.
    """
    def one(r: int):
        centres = centres_of(fit(prepared, k, max_iter, seed + r))
        return r, training_cost(prepared, centres), centres

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, runs))) as pool:
        results = list(pool.map(one, range(runs)))
    chosen = min(results, key=lambda t: (t[1], t[0]))
    return [(r, c) for r, c, _ in results], chosen[0], chosen[2]


def finite_vectors(df: DataFrame, column: str, width: int) -> DataFrame:
    """Rows whose ``column`` (any numeric array) has ``width`` finite values, as doubles."""
    arr = F.col(column).cast("array<double>")
    ok = (F.size(arr) == width) & F.forall(
        arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.col(column).isNotNull() & ok).withColumn("features", arr)

