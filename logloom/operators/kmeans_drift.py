"""K-means centres that follow new data and slowly forget old ones.

Data comes in numbered steps, and each step's rows belong to the centres that
the step before it left behind.  Steps are nevertheless worked on together: all
rows are assigned by a guess of every step's centres, and the sums found so give
the next guess.  A step is settled once no row of the steps before it changes
its cluster any more, so each pass settles one step at least, and since centres
move little, most passes settle many.  The result is that of going step by step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isclose

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators import kmeans as KM


@dataclass(frozen=True)
class Segment:
    """A centre with the rows that it stands for: old ones weigh less than new ones."""

    center: list[float]
    weight: float
    n_rows: int
    moved: float | None = None


def first_segments(points: DataFrame, k: int, runs: int, seed: int, max_iter: int) -> list[Segment]:
    """Fit the first centres; fewer than ``k`` if there are fewer different points."""
    prepared = KM.prepare(points)
    try:
        _, _, centres = KM.best_of_runs(prepared, runs=runs, seed=seed, k=k, max_iter=max_iter)
        rows = KM.cluster_summary(prepared, centres).orderBy("cluster").collect()
    finally:
        prepared.unpersist()
    return [Segment(list(r["center"]), float(r["size"]), r["size"]) for r in rows]


def follow(segments: Sequence[Segment], means: dict[int, tuple[int, list[float]]], keep: float = 0.9) -> list[Segment]:
    """Move each centre once, towards the mean of its points; ``means`` has their number and mean by cluster.

    What a centre stood for counts ``keep`` times its weight from now on.  A
    centre without points stays and fades.
    """
    found = []
    for cluster, old in enumerate(segments):
        past, (n, mean) = keep * old.weight, means.get(cluster, (0, []))
        center = [(past * c + n * x) / (past + n) for c, x in zip(old.center, mean)] if n else old.center
        moved = sum((a - b) ** 2 for a, b in zip(center, old.center)) ** 0.5
        found.append(Segment(center, past + n, n, moved))
    return found


def follow_steps(segments: Sequence[Segment], points: DataFrame, steps: range, keep: float = 0.9) -> list[list[Segment]]:
    """The segments after each of ``steps``, whose rows are in ``points`` (step, features).

    One aggregation of the unsettled steps' points in each pass; a few means per step reach the driver.
    """
    done: list[list[Segment]] = []
    guess = [segments] * len(steps)  # the segments before each step that is left
    earlier: list[dict] = []
    while len(done) < len(steps):
        left = steps[len(done):]
        means = _means(points.where(F.col("step").between(left[0], left[-1])), left[0], np.array([[s.center for s in g] for g in guess]))
        earlier = earlier[len(earlier) - len(left):] if earlier else [None] * len(left)
        current, settled, guess = done[-1] if done else segments, True, []
        for found, before in zip(means, earlier):
            guess.append(current)
            current = follow(current, found, keep)
            if settled:
                done.append(current)
            settled = settled and _same(found, before)
        guess, earlier = guess[len(guess) - len(steps) + len(done):], means
    return done


def _means(points: DataFrame, first: int, centres: np.ndarray) -> list[dict[int, tuple[int, list[float]]]]:
    """For each step from ``first`` on, the number and mean of the points nearest to each of its ``centres``; ties go to the lower cluster."""
    n_steps, k, width = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("step").to_numpy() - first
            x = batch.column("features").flatten().to_numpy().reshape(-1, width)
            own = sum((x[:, d, None] - centres[at, :, d]) ** 2 for d in range(width)).argmin(axis=1)
            places, row = np.unique(at * k + own, return_inverse=True)
            sums = [np.bincount(row, x[:, d], len(places)) for d in range(width)]
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.bincount(row, minlength=len(places))), *map(pa.array, sums)],
                                             ["place", "n", *names])

    names = [f"s{d}" for d in range(width)]
    partial = points.select("step", "features").mapInArrow(add_up, ", ".join(["place long", "n long", *[f"{name} double" for name in names]]))
    means: list[dict] = [{} for _ in range(n_steps)]
    for place, n, *sums in partial.groupBy("place").agg(F.sum("n"), *[F.sum(name) for name in names]).collect():
        means[place // k][place % k] = (n, [s / n for s in sums])
    return means


def _same(means: dict, earlier: dict | None) -> bool:
    """Whether the same points were found for each cluster, whatever the order in which they were summed."""
    return earlier is not None and means.keys() == earlier.keys() and all(
        n == earlier[c][0] and all(isclose(a, b, rel_tol=1e-13, abs_tol=1e-300) for a, b in zip(mean, earlier[c][1])) for c, (n, mean) in means.items())
