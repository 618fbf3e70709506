"""Mix sources of documents to target weights.

Each source's words are laid out end to end and cut into blocks of fixed
length. The output shards have slots for so many blocks; how many slots a shard
gives to each source is a multinomial draw. A source's slots are numbered
through all shards, and a pseudorandom permutation of the source's own maps
each number to a block, with another permutation each time all blocks are
used up. Slots and blocks are then joined by index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.hashing import mix

WORD = r"[^\x20\x09-\x0D]+"

#: Rows of one source that a single task numbers in order.
BUCKET_ROWS = 10_000


def share_targets(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), most: float = 3) -> list[float]:
    """Share the sum of the sizes out by weight, but no more than ``most`` times its size to any source.

    The weights repeat over the sources in order. What a full source can't
    take is shared out anew among the others, until none is above its limit.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, filling = sum(sizes), list(range(len(sizes)))
    while filling:
        unit = left / sum(weight[i] for i in filling)
        full = [i for i in filling if unit * weight[i] > most * sizes[i]]
        if not full:
            for i in filling:
                targets[i] = unit * weight[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= most * sizes[i]
        filling = [i for i in filling if not targets[i] and sizes[i]]
    return targets


def count_slots(size: int, target: float, block: int) -> int:
    """The slots that bring a source of ``size`` words near its target; whole passes over it count in full."""
    if not size:
        return 0
    passes, rest = divmod(target, size)
    return int(passes) * -(-size // block) + round(rest / block)


def draw_slots(rng: np.random.Generator, left: np.ndarray, slots: int) -> np.ndarray:
    """How many of a shard's slots each source gets: a multinomial draw by what is left of the sources' slots.

    What a draw gives a source beyond its last slot is drawn again for the others.
    """
    drawn = np.zeros_like(left)
    while missing := slots - int(drawn.sum()):
        room = left - drawn
        drawn = np.minimum(left, drawn + rng.multinomial(missing, room / room.sum()))
    return drawn


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts each index; every key has a permutation of its own.

    A Feistel network permutes the next power of four; indexes that it puts
    outside the range go through it again.
    """
    half = ((np.frexp((np.maximum(size, 2) - 1).astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    at, key, limit = index.astype(np.uint64), key.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(at))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = at[todo] >> h, at[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(mix(key[todo] + np.uint64(turn)) + right) & m)
        at[todo] = left << h | right
        todo = todo[at[todo] >= limit[todo]]
    return at.astype(np.int64)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    shards: int = 16,
    block: int = 64,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The spans of words that the mix is made of.

    A row says that words ``start`` to ``start + length`` of a document lie at
    word ``offset`` of the block in slot ``slot`` of shard ``shard``. A span
    that is taken several times has as many rows; one that isn't taken has a
    single row without a shard. ``size`` is the document's number of words,
    ``source_size`` and ``target`` are its source's. Each source ends within
    about a block of its target, and no document is taken more than ``most``
    times, rounded up. The same table and seed give the same mix.

    Sources are ordered by code point with null last, and take the weights in
    turn. Null, empty and blank texts have no words: one row with a length of
    zero. Repeated rows and null ids are rows like any other, an empty table
    gives no rows, and other columns are ignored. The driver and every task
    hold one number for each source and shard.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(f"`{text_column}`"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").alias("source"), words.alias("size")).checkpoint()
    totals = sorted(sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_targets([r[1] for r in totals], weights, most)
    sources = spark.createDataFrame(
        [(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(totals, targets))], "number int, name string, source_size long, target double"
    )

    # A source's documents are numbered in buckets, so that none is put in order by a single task.
    buckets = 1 + sum(r[2] for r in totals) // BUCKET_ROWS
    # One row for each source, which the driver holds already.
    named = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = named.withColumn("bucket", F.pmod(F.xxhash64("id", "size"), F.lit(buckets)))
    held = rows.groupBy("number", "bucket").agg(F.sum("size").alias("held"))
    earlier = held.select("number", "bucket", (F.sum("held").over(Window.partitionBy("number").orderBy("bucket")) - F.col("held")).alias("earlier"))
    within = F.sum("size").over(Window.partitionBy("number", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("within", within - F.col("size")).join(earlier, ["number", "bucket"]).withColumn("first", F.col("earlier") + F.col("within"))

    # Documents without words get an index that no slot has, each another one, so that they don't meet in one task.
    wordless = F.array(-1 - F.pmod(F.xxhash64("id"), F.lit(2**40)))
    last = F.col("first") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence((F.col("first") / block).cast("long"), ((last - 1) / block).cast("long"))).otherwise(wordless)
    cut = placed.withColumn("index", F.explode(blocks))
    start = F.greatest(F.col("index") * block, F.col("first"))
    spans = cut.select(
        "id", "size", "source", "source_size", "target", "number", "index",
        F.when(F.col("size") > 0, start - F.col("first")).otherwise(0).alias("start"),
        F.when(F.col("size") > 0, F.least((F.col("index") + 1) * block, last) - start).otherwise(0).alias("length"),
        F.when(F.col("size") > 0, start - F.col("index") * block).otherwise(0).alias("offset"),
    )
    slots = _slots(docs, [r[1] for r in totals], targets, shards, block, seed)
    return spans.join(slots, ["number", "index"], "left").select(
        F.col("id").alias(id_column), "size", F.col("source").alias(source_column), "source_size", "target", "shard", "slot", "offset", "start", "length"
    )


def _slots(docs: DataFrame, sizes: list[int], targets: list[float], shards: int, block: int, seed: int) -> DataFrame:
    """Every slot of every shard with its source's ``number`` and the ``index`` of the block that it takes."""
    left = np.array([count_slots(size, target, block) for size, target in zip(sizes, targets)], np.int64)
    blocks = np.array([max(1, -(-size // block)) for size in sizes], np.int64)
    total = int(left.sum())
    shard_sizes = np.full(shards, total // shards, np.int64) + (np.arange(shards) < total % shards)
    rng = np.random.default_rng(seed)
    counts = np.zeros((shards, len(sizes)), np.int64)
    for shard, size in enumerate(shard_sizes):
        counts[shard] = draw_slots(rng, left - counts.sum(0), int(size))
    before = np.cumsum(counts, 0) - counts
    ends = np.cumsum(counts.ravel())
    shard_starts = np.cumsum(shard_sizes) - shard_sizes

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            cell = np.searchsorted(ends, place, "right")
            shard, number = np.divmod(cell, len(sizes))
            nth = before[shard, number] + place - (ends - counts.ravel())[cell]
            turn, nth = np.divmod(nth, blocks[number])
            index = permute(nth, blocks[number], mix((turn * len(sizes) + number + seed).astype(np.uint64)))
            slot = permute(place - shard_starts[shard], shard_sizes[shard], mix((-1 - shard - seed).astype(np.uint64)))
            columns = [number.astype(np.int32), index, shard.astype(np.int32), slot]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "index", "shard", "slot"])

    return docs.sparkSession.range(total).mapInArrow(fill, "number int, index long, shard int, slot long")
