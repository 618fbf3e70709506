"""Shuffle rows uniformly into shards of exactly planned sizes.

A uniform shuffle of all rows into shards sends from each partition a number
of rows to each shard that follows a multivariate hypergeometric law. Those
numbers form the communication matrix: its rows add up to the partitions'
sizes and its columns to the shards' sizes. Once it is drawn, each partition
permutes its own rows, the rows are exchanged, and each shard permutes what it
got. No row's place depends on its content.

The matrix is drawn by halving the range of partitions again and again, each
half with a seed of its own, so that every task finds its own matrix row in a
few draws and the whole matrix is never held anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Rows that one task puts in order within a shard.
BUCKET_ROWS = 200_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without return, are among the ``good`` ones.

    Inverts the distribution in a window of twelve standard deviations around
    its mode, which holds all of its mass in double precision, for populations
    of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    share = good / total
    spread = 40 + int(12 * np.sqrt(draws * share * (1 - share)))
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(weights - weights.max()))
    return int(k[0]) + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def draw_counts(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows go to each shard when ``room`` places are left in each."""
    counts, left = np.zeros(len(room), np.int64), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        left -= places
        counts[shard] = draw_hypergeometric(rng, places, left, draws)
        draws -= int(counts[shard])
    return counts


def matrix_row(sizes: np.ndarray, shard_sizes: np.ndarray, part: int, seed: int) -> np.ndarray:
    """The communication matrix's row for partition number ``part``."""
    until = np.concatenate([[0], np.cumsum(sizes)])
    low, high, room = 0, len(sizes), shard_sizes
    while high - low > 1:
        middle = (low + high) // 2
        first = draw_counts(np.random.default_rng([seed, low, high]), room, int(until[middle] - until[low]))
        low, high, room = (low, middle, first) if part < middle else (middle, high, room - first)
    return room


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42, shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Shard sizes differ by one row at most, and every assignment that keeps
    these sizes is equally likely. The rows are written to the checkpoint
    folder first, so that partitions hold the same rows when a task runs
    again; pass the columns that are needed and join wide ones back later.

    Repeated rows and nulls are rows like any other; texts aren't looked at. An
    empty table gives no rows. Columns named like the two added ones are
    replaced.
    """
    rows = rows.drop(shard_column, slot_column).checkpoint()
    own = rows.schema.fieldNames()
    names = [f"__{name}_{len(own)}" for name in ("part", "bucket", "order", "start")]
    part, bucket, order, start = names
    sizes_by_part = {r[0]: r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()}
    parts = sorted(sizes_by_part)
    sizes = np.array([sizes_by_part[p] for p in parts], np.int64)
    total = int(sizes.sum())
    shard_sizes = np.full(shards, total // shards, np.int64) + (np.arange(shards) < total % shards)
    buckets = max(1, -(-total // (shards * BUCKET_ROWS)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Permute the partition's rows onto the places that its matrix row gives them."""
        room = rng = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if room is None:
                number = parts.index(batch.column(len(own))[0].as_py())
                room = matrix_row(sizes, shard_sizes, number, seed)
                rng = np.random.default_rng([seed, number])
            counts = draw_counts(rng, room, batch.num_rows)
            room = room - counts
            shard = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
            place = rng.integers(0, 2**62, batch.num_rows)
            columns = [*batch.columns[: len(own)], pa.array(shard), pa.array((place % buckets).astype(np.int32)), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, names=[*own, shard_column, bucket, order])

    schema = StructType([*rows.schema.fields, StructField(shard_column, IntegerType()), StructField(bucket, IntegerType()), StructField(order, LongType())])
    dealt = rows.withColumn(part, F.spark_partition_id()).mapInArrow(deal, schema)
    # A shard is put in order in buckets, so that none is sorted by a single task.
    before = Window.partitionBy(shard_column).orderBy(bucket)
    held = dealt.groupBy(shard_column, bucket).agg(F.count("*").alias(start))
    starts = held.withColumn(start, F.sum(start).over(before) - F.col(start))
    ordered = dealt.withColumn(slot_column, F.row_number().over(Window.partitionBy(shard_column, bucket).orderBy(order)))
    return (
        ordered.join(starts, [shard_column, bucket])
        .select(*[F.col(f"`{name}`") for name in own], shard_column, (F.col(slot_column) - 1 + F.col(start)).alias(slot_column))
    )
