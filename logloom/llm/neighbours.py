"""Nearest neighbours by largest inner product, found in a forest of hash prefixes.

Each tree keeps the rows' hash strings, signs against random hyperplanes, in
sorted order, so that the rows sharing a prefix of any length are one range.
A query descends to its longest match in every tree and then climbs in all
trees at once, one sign at a time, until the ranges hold enough candidates.
Candidates are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.embeddings import usable

#: Signs in a hash string.
DEPTH = 32

#: Different candidates that each query gets at least, or every row if there are fewer.
LEAST_CANDIDATES = 500


class PrefixForest:
    """Sorted hash strings of one block of rows.

    Inner products are turned into angles by a further coordinate that brings
    every row to the length ``longest``.
    """

    def __init__(self, rows: np.ndarray, trees: int, longest: float, seed: int):
        self.planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1] + 1, trees * DEPTH))
        scaled = rows / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        codes = self._codes(np.hstack([scaled, rest])).T
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        signs = (rows @ self.planes > 0).reshape(len(rows), -1, DEPTH)
        return signs @ (np.int64(1) << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Each query's candidates, as row numbers: ``enough`` entries over all trees, or every row."""
        wanted = self._codes(np.hstack([queries, np.zeros((len(queries), 1))])).T
        low = np.zeros((len(self.codes), len(queries)), np.int64)
        high = low.copy()
        climbing = np.arange(len(queries))
        for free in range(DEPTH + 1):
            start = wanted[:, climbing] >> free << free
            for tree, codes in enumerate(self.codes):
                low[tree, climbing] = np.searchsorted(codes, start[tree])
                high[tree, climbing] = np.searchsorted(codes, start[tree] + (1 << free))
            climbing = climbing[(high - low)[:, climbing].sum(axis=0) < enough]
            if not len(climbing):
                break
        for query in range(len(queries)):
            seen = np.zeros(self.order.shape[1], bool)
            for tree, order in enumerate(self.order):
                seen[order[low[tree, query] : high[tree, query]]] = True
            yield np.flatnonzero(seen)


def nearest(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: object, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of the rows by inner product, ties to the smaller id, without those of the query's own id."""
    other = ids != own
    rows, ids = rows[other], ids[other]
    if len(ids) > neighbours:
        rough = rows @ query
        last = np.partition(rough, -neighbours)[-neighbours]
        near = rough >= last - 1e-9 * max(1.0, np.abs(rough).max())
        rows, ids = rows[near], ids[near]
    # Summed row by row, so that equal rows get equal scores.
    scores = (rows * query).sum(axis=1)
    best = np.lexsort((ids, -scores))[:neighbours]
    return ids[best], scores[best]


def nearest_neighbours(
    queries: DataFrame,
    table: DataFrame,
    neighbours: int = 20,
    trees: int = 40,
    share: float = 1.0,
    block_rows: int = 20_000,
    chunk_rows: int = 2_000,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``neighbours`` rows of ``table`` with the largest inner product found for each query.

    Rows are indexed in blocks of about ``block_rows`` and every chunk of
    queries searches every block, so a task's memory is bounded and no row is
    left out. ``share`` is how many candidates a query collects over all trees,
    as a part of the block: it sets the balance of recall and work. Vectors
    without any structure need about 1 for a recall of 0.97; vectors in clusters need
    far less.

    A query is never its own neighbour, nor is a row with its id. Vectors that
    are null, zero or hold null or non-finite components take no part, as
    queries or as rows; nor do rows without an id. Equal rows tie and the
    smaller id goes first. Vectors of another length than the query's aren't
    compared. Other columns are ignored; empty tables give no rows.
    """

    def taken(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        return frame.where(usable(vector) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), vector.cast("array<double>").alias("vector"))

    queries, table = taken(queries), taken(table)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_rows, longest = table.agg(F.count("*"), F.sqrt(F.max(squared))).first()
    n_queries = queries.count()
    blocks, chunks = max(1, -(-n_rows // block_rows)), max(1, -(-n_queries // chunk_rows))
    kind = dict(table.dtypes)["id"]

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int, query: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return frame.select("id", "vector", F.lit(query).alias("query"), place, every).select("block", "chunk", "query", "id", "vector")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in group.groupby(group["vector"].map(len)):
            rows, asked = same[~same["query"]].sort_values("id"), same[same["query"]].sort_values("id")
            if not len(rows) or not len(asked):
                continue
            ids, vectors, wanted = rows["id"].to_numpy(), np.stack(rows["vector"].to_list()), np.stack(asked["vector"].to_list())
            forest = PrefixForest(vectors, trees, longest, seed)
            # No tree holds a row twice, so this many entries are of enough different rows.
            enough = max(trees * min(len(ids), max(LEAST_CANDIDATES, neighbours + 1)), int(share * len(ids)))
            for own, query, near in zip(asked["id"], wanted, forest.candidates(wanted, enough)):
                best, scores = nearest(vectors[near], ids[near], query, own, neighbours)
                found.append(pd.DataFrame({"query_id": own, "id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    groups = dealt(table, "block", blocks, "chunk", chunks, False).union(dealt(queries, "chunk", chunks, "block", blocks, True))
    found = groups.groupBy("block", "chunk").applyInPandas(search, f"query_id {kind}, id {kind}, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")
