"""Near-duplicate embeddings: sign hashing, exact cosines and connected components.

Random hyperplanes give each vector a string of signs in several tables.
Vectors at a small angle agree on a whole string in some table with a
probability that is known, so the number of tables follows from the share of
close pairs that may be missed. Every pair that meets is checked by its exact
cosine. Pairs are counted where they meet and never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.graph import connected_components

#: Rows of one bucket that are compared in one piece; larger buckets are split into blocks.
BLOCK_ROWS = 1_000
#: Rows of many small buckets that a task compares at once.
PACKET_ROWS = 5_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: list) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = np.array([np.asarray(vector, np.float64) for vector in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def table_count(threshold: float, bits: int, missed: float) -> int:
    """Tables needed so that a pair right at the threshold is missed with this probability at most."""
    agree = (1 - math.acos(min(threshold, 1.0)) / math.pi) ** bits
    return 1 if agree >= 1 else math.ceil(math.log(missed) / math.log1p(-agree))


def sign_keys(rows: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """Each row's string of signs in each table, as numbers."""
    planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], tables * bits))
    signs = (rows @ planes > 0).reshape(len(rows), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def close_pairs(rows: np.ndarray, keys: np.ndarray, bucket: np.ndarray, part: np.ndarray, split: np.ndarray, table: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs in the same bucket with a cosine of at least ``threshold``, and whether this table is the first where they meet.

    Rows are in order of ``bucket``. Rows of a split bucket are only compared with the other part.
    """
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(bucket)))

    def checked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        earlier = np.arange(keys.shape[1])[None] < table[a][:, None]
        return a, b, ~((keys[a] == keys[b]) & earlier).any(axis=1)

    small = np.repeat(sizes <= 32, sizes)
    for shift in range(1, 32):
        a = np.flatnonzero((bucket[:-shift] == bucket[shift:]) & small[:-shift])
        a = a[~split[a] | (part[a] != part[a + shift])]
        if len(a):
            a = a[np.einsum("ij,ij->i", rows[a], rows[a + shift]) >= threshold]
            yield checked(a, a + shift)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        for first in range(start, start + size, 256):
            last = min(first + 256, start + size)
            a, b = np.nonzero(rows[first:last] @ rows[first : start + size].T >= threshold)
            a, b = a + first, b + first
            fit = (a < b) & (~split[a] | (part[a] != part[b]))
            yield checked(a[fit], b[fit])


def near_duplicate_vectors(
    table: DataFrame,
    threshold: float = 0.98,
    missed: float = 1e-6,
    bits: int = 16,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str = "label",
) -> DataFrame:
    """Each vector's number of direct links, its component's smallest id and whether it is that one.

    Vectors with equal, non-null ``group_column`` are linked if their cosine is
    at least ``threshold``; a pair right there is missed with probability
    ``missed``. Raise ``bits`` with the logarithm of the rows to keep buckets
    small. Vectors that are null, zero or hold null or non-finite components
    link with nothing, nor do rows without an id. Equal vectors are compared
    once for all, so repeated rows cost nothing; each counts as a link. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), F.col(vector_column).alias("vector"))
    distinct = rows.where(usable(F.col("vector")) & F.col("group").isNotNull() & F.col("id").isNotNull()).groupBy("group", "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    tables = table_count(threshold, bits, missed)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["vector"].map(len)):
                keys = sign_keys(unit_vectors(list(own["vector"])), tables, bits, seed)
                keys = (keys << 16) | min(length, 65_535)
                yield own.assign(keys=list(keys))[["node", "copies", "group", "vector", "keys"]]

    kinds = dict(distinct.dtypes)
    signed = distinct.mapInPandas(sign, f"node {kinds['node']}, copies long, group {kinds['group']}, vector {kinds['vector']}, keys array<long>").checkpoint()

    where = ["group", "table", "key"]
    entries = signed.select("node", "group", F.posexplode("keys").alias("table", "key"))
    shared = entries.groupBy(where).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    met = entries.join(shared, where).withColumn("parts", parts).withColumn("part", own)
    # A row of a split bucket meets every part once: as the first or the second of two parts.
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "table", "part", (F.col("part") != F.col("other")).alias("split"), F.xxhash64(*where, F.least("part", "other"), F.greatest("part", "other")).alias("bucket")
    )
    return _links(rows, signed, met.checkpoint(), threshold, id_column)


def _links(rows: DataFrame, signed: DataFrame, met: DataFrame, threshold: float, id_column: str) -> DataFrame:
    packets = max(1, met.count() // PACKET_ROWS)

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["bucket", "node"], ignore_index=True)
        nodes, place = np.unique(batch["node"].to_numpy(), return_inverse=True)
        counts, least = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        copies = batch["copies"].to_numpy()
        lengths = batch["vector"].map(len)
        for length in lengths.unique():
            same = np.flatnonzero(lengths == length)
            part = batch.iloc[same]
            pairs = close_pairs(
                unit_vectors(list(part["vector"])), np.stack(part["keys"].to_list()), part["bucket"].to_numpy(), part["part"].to_numpy(), part["split"].to_numpy(), part["table"].to_numpy(), threshold
            )
            for a, b, first in pairs:
                a, b = same[a], same[b]
                np.add.at(counts, place[a[first]], copies[b[first]])
                np.add.at(counts, place[b[first]], copies[a[first]])
                a, b = place[a], place[b]
                while (least[a] != least[b]).any():
                    low = np.minimum(least[a], least[b])
                    for side in (a, b):
                        np.minimum.at(least, least[side], low)
                        np.minimum.at(least, side, low)
                    least = least[least]
        while (least[least] != least).any():
            least = least[least]
        return pd.DataFrame({"node": nodes, "links": counts, "low": nodes[least]})

    kind = dict(signed.dtypes)["node"]
    found = (
        met.join(signed.select("node", "copies", "vector", "keys"), "node")
        .groupBy(F.pmod("bucket", F.lit(packets)).alias("packet"))
        .applyInPandas(compare, f"node {kind}, links long, low {kind}")
        .where("links > 0 or low != node")
        .checkpoint()
    )
    groups = connected_components(found.select("node", "low"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = signed.select("group", "vector", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    joined = rows.where("id is not null").join(classes, ["group", "vector"], "left").unionByName(rows.where("id is null"), allowMissingColumns=True)
    component = F.coalesce("component", "node", "id")
    return joined.select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
