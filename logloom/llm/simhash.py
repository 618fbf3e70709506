"""SimHash fingerprints of word shingles, and groups of documents with close ones.

Two fingerprints that differ in few bits agree in most of the blocks that
they are split into, so close pairs meet when fingerprints are grouped by
every choice of blocks (the pigeonhole principle). Pairs that meet are linked
if their Hamming distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.graph import connected_components

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Words are runs of bytes that aren't ASCII white space, with A-Z in lower
    case. Shorter texts are one shingle; texts without words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, seed)).view(np.int64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_535):
        part = hashes[i : i + 65_535]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``fingerprint``, a signed 64-bit number."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in batch[text_column]], np.int64)
            yield pd.DataFrame({id_column: batch[id_column], "fingerprint": prints})

    return docs.select(id_column, text_column).mapInPandas(run, f"`{id_column}` {id_type}, fingerprint long")


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Every choice of ``blocks - max_distance`` blocks of the fingerprint, as bit masks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [reduce(or_, chosen) for chosen in combinations(masks, blocks - max_distance)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_fingerprints(prints: DataFrame, max_distance: int = 2, blocks: int = 5, crowd: int = 1000) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_distance`` bits apart into groups.

    ``prints`` has distinct values in ``fingerprint``; the distance is an even
    number. Fingerprints that share the chosen blocks are paired and compared.
    Where more than ``crowd`` of them share blocks, pairs would grow with the
    square of the crowd. There, each one reaches out to every value that half
    the distance in flipped bits leads to: two are close exactly if they reach
    a common value, so a link to the smallest one at each value joins the same
    groups.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*[F.lit(_signed(mask)) for mask in block_masks(max_distance, blocks)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    )
    met = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(met, ["choice", "shared"])

    few = keyed.where(F.col("n") <= crowd).drop("n")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), ["choice", "shared"])
        .where("a < b")
        .select("a", "b")
    )

    flips = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    reached = (
        keyed.where(F.col("n") > crowd)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*[F.lit(_signed(flip)) for flip in flips])).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    )
    hubs = reached.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    bridges = reached.join(hubs, "value").where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))

    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.union(bridges).where(distance <= max_distance).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` and the smallest id, ``component_id``, that links of close fingerprints lead to.

    Null and blank texts have the fingerprint 0 and are linked like others.
    Rows with the same id are one document, so both their fingerprints belong
    to its group. Rows without an id get no ``component_id`` and link nothing.
    Other columns are ignored; an empty table gives no rows.
    """
    marked = fingerprints(docs, shingle_words, id_column, text_column).withColumnRenamed(id_column, "doc").checkpoint()
    known = marked.where("doc is not null")
    prints = known.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    firsts = prints.withColumnRenamed("fingerprint", "a").withColumnRenamed("first", "first_a")
    close = close_fingerprints(prints.select("fingerprint"), max_distance)
    links = close.join(firsts, "a").join(firsts.toDF("b", "first_b"), "b").select("first_a", "first_b")
    repeated = known.groupBy("doc").agg(F.count_distinct("fingerprint").alias("n")).where("n > 1").select("doc")
    own = known.join(repeated, "doc").join(prints, "fingerprint").select("doc", "first")
    groups = connected_components(links.union(own))
    roots = prints.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return (
        marked.join(roots, "fingerprint", "left")
        .select(F.col("doc").alias(id_column), "fingerprint", F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id") -> DataFrame:
    """The rows of the document with the smallest id of each group, once each, with all their columns.

    Rows without an id can't be grouped and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, id_column)
    kept = groups.where(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column]).union(docs.where(F.col(id_column).isNull()))
