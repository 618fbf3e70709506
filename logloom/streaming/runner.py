"""Running Structured Streaming jobs over landed files.

Every job writes through ``foreachBatch`` into folders named by batch id and
overwritten on replay, so a batch re-run after a failure leaves the same
files (idempotent output), and each job keeps its progress and state in a
checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.tables import list_numbered, stored_bytes


@dataclass(frozen=True)
class StreamPaths:
    """Where one job keeps its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_output(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def slot_output(self, name: str, batch_id: int) -> str:
        """Where a batch keeps state that the next one replaces: two folders take turns, so the one before it stays whole."""
        return f"{self.root}/{name}/slot={batch_id % 2}"


def start_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                 paths: StreamPaths, trigger: dict | None = None,
                 name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``handler`` run on each micro-batch.

    ``trigger`` defaults to ``availableNow`` (process what has landed, then
    stop); pass ``{"processingTime": "20 seconds"}`` for a long-running job.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of all per-batch outputs below ``path`` (empty when none)."""
    if not list_batch_ids(spark, path):
        return spark.createDataFrame([], schema)
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch=N`` folders below ``path``."""
    return list_numbered(spark, path, "batch")


def read_latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The output of the most recent batch below ``path``."""
    ids = list_batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={ids[-1]}")


@contextmanager
def state_partitions(spark: SparkSession, source: str, bytes_each: int = 32 << 20):
    """Start streams with a shuffle (and state) partition per core, or more if much has landed in ``source``.

    A stateful stream fixes its state partitions from the session's shuffle
    partitions when it first starts.  One for every ``bytes_each`` of stored
    files keeps a task's part of the first batch bounded.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, source) // bytes_each))))
    try:
        yield
    finally:
        spark.conf.set(key, before)
