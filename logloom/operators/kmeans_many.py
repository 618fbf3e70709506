"""Many K-means models of the same points, fitted side by side.

A pass over the points serves all models: each task adds up, for every centre
of every model, the points nearest to it, and these partial sums are all that is
shuffled.  The number of Spark jobs is that of a single fit, whatever the number
of models.

Every model starts from centres that were fitted to a bounded sample of the
points on the driver, so few passes are left to do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different points that the first centres are chosen from.
SAMPLE_ROWS = 4_000


@dataclass
class FittedModel:
    """Centres with the sum of squared distances to them, and the mean silhouette."""

    centres: np.ndarray
    cost: float
    silhouette: float | None


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From every point to every centre, added up in order of dimension."""
    total = np.zeros((len(points), len(centres)))
    for d in range(points.shape[1]):
        total += (points[:, d, None] - centres[None, :, d]) ** 2
    return total


def first_centres(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, trials: int = 4) -> np.ndarray:
    """Up to ``k`` of the points, far from each other: each is the best of some drawn by their distance to the others."""
    chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
    nearest = squared_distances(points, points[chosen])[:, 0]
    while len(chosen) < k and (pull := nearest * weights).any():
        drawn = rng.choice(len(points), trials, p=pull / pull.sum())
        left = np.minimum(nearest[:, None], squared_distances(points, points[drawn]))
        best = int((left * weights[:, None]).sum(axis=0).argmin())
        chosen.append(int(drawn[best]))
        nearest = left[:, best]
    return points[chosen]


def sums_by_centre(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre: weight, squared distance, squared length and coordinates of its points, added up; ties go to the first centre."""
    distances = squared_distances(points, centres)
    own = distances.argmin(axis=1)
    values = np.column_stack([np.ones(len(points)), distances[np.arange(len(points)), own], (points**2).sum(axis=1), points]) * weights[:, None]
    return np.stack([np.bincount(own, column, len(centres)) for column in values.T], axis=1)


def moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The means of the centres' points; a centre without points stays."""
    held = sums[:, :1] > 0
    return np.where(held, sums[:, 3:] / np.where(held, sums[:, :1], 1), centres)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1), batch.column(1).to_numpy()


def _sum_all(prepared: DataFrame, models: list[np.ndarray]) -> list[np.ndarray]:
    """``sums_by_centre`` of every model over all points, in one job."""
    every = np.concatenate(models)
    starts = np.cumsum([0, *map(len, models)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(every), every.shape[1] + 3))
        for points, weights in _batches(batches):
            for start, centres in zip(starts, models):
                total[start : start + len(centres)] += sums_by_centre(points, weights, centres)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(every))), *map(pa.array, total.T)], names=["centre", *names])

    names = [f"s{i}" for i in range(every.shape[1] + 3)]
    partial = prepared.select("features", "weight").mapInArrow(add_up, ", ".join(["centre long", *(f"{name} double" for name in names)]))
    rows = partial.groupBy("centre").agg(*[F.sum(name).alias(name) for name in names]).collect()
    total = np.zeros((len(every), len(names)))
    for row in rows:
        total[row[0]] = row[1:]
    return [total[a:b] for a, b in zip(starts, starts[1:])]


def silhouettes(points: np.ndarray, centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each point's silhouette by mean squared distance, from the clusters' sums alone."""
    own = squared_distances(points, centres).argmin(axis=1)
    n = np.where(sums[:, 0] > 0, sums[:, 0], np.nan)
    apart = (points**2).sum(axis=1)[:, None] + sums[:, 2] / n - 2 * points @ (sums[:, 3:] / n[:, None]).T
    apart = np.maximum(apart, 0)
    rows = np.arange(len(points))
    inside = apart[rows, own] * n[own] / np.maximum(n[own] - 1, 1)
    apart[rows, own] = np.nan
    outside = np.nanmin(apart, axis=1)
    largest = np.maximum(inside, outside)
    return np.where((n[own] <= 1) | (largest == 0), 0, (outside - inside) / np.where(largest > 0, largest, 1))


def _mean_silhouettes(prepared: DataFrame, models: list[np.ndarray], sums: list[np.ndarray]) -> list[float | None]:
    """Each model's mean silhouette over all points, in one job; None with fewer than two clusters that have points."""
    able = [i for i, s in enumerate(sums) if (s[:, 0] > 0).sum() > 1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(able))
        for points, weights in _batches(batches):
            total += [silhouettes(points, models[i], sums[i]) @ weights for i in able]
        yield pa.RecordBatch.from_arrays([pa.array(able, pa.int64()), pa.array(total)], names=["model", "total"])

    if not able:
        return [None] * len(models)
    rows = dict(prepared.select("features", "weight").mapInArrow(add_up, "model long, total double").groupBy("model").agg(F.sum("total")).collect())
    return [float(rows[i] / sums[i][:, 0].sum()) if i in rows else None for i in range(len(models))]


def fit_many(prepared: DataFrame, sizes: Sequence[int], runs: int = 3, seed: int = 1, max_iter: int = 30, tol: float = 1e-4) -> list[FittedModel]:
    """The best of ``runs`` fits for each number of clusters in ``sizes``.

    ``prepared`` comes from ``logloom.operators.kmeans.prepare``.  A model has
    fewer centres than asked for if there are fewer different points, and none without points.
    """
    sample = prepared.select("features", "weight").orderBy(F.xxhash64("features", F.lit(seed)), "features").limit(SAMPLE_ROWS).collect()
    if not sample:
        return [FittedModel(np.empty((0, 0)), 0.0, None) for _ in sizes]
    points, weights = np.array([r[0] for r in sample]), np.array([r[1] for r in sample])
    models = []
    for k in sizes:
        for run in range(runs):
            centres = first_centres(points, weights, k, np.random.default_rng([seed, run, k]))
            for _ in range(max_iter):
                before, centres = centres, moved(centres, sums_by_centre(points, weights, centres))
                if np.abs(centres - before).max() <= tol:
                    break
            models.append(centres)

    fitting = list(range(len(models)))
    for _ in range(max_iter):
        sums = _sum_all(prepared, [models[i] for i in fitting])
        still = []
        for i, found in zip(fitting, sums):
            before, models[i] = models[i], moved(models[i], found)
            if ((models[i] - before) ** 2).sum(axis=1).max() > tol**2:
                still.append(i)
        fitting = still
        if not fitting:
            break
    sums = _sum_all(prepared, models)
    costs = [float(found[:, 1].sum()) for found in sums]
    best = [min(range(at, at + runs), key=costs.__getitem__) for at in range(0, len(models), runs)]
    scores = _mean_silhouettes(prepared, [models[i] for i in best], [sums[i] for i in best])
    return [FittedModel(models[i], costs[i], score) for i, score in zip(best, scores)]
