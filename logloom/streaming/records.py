"""Record-level streaming jobs: exactly-once delivery, topic reads, echo and
parse, agent event ingestion.

Outputs are written per micro-batch into ``<name>/batch=N`` folders that a
replayed batch overwrites, so the union of all batch folders never holds a
row twice even when the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.text import decode_utf8, parse_log_line
from logloom.sinks.text import echo_column
from logloom.sources.agents import AGENT_EVENT_SCHEMA, event_digest, typed_events, with_entries
from logloom.sources.broker import log_stream, select_topics
from logloom.streaming.counts import unique_records
from logloom.streaming.runner import StreamPaths, start_stream

RECORD_COLUMNS = ["topic", "part_id", "pos", "msg_key", "msg_value", "ts"]


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def dedup_stream(spark: SparkSession, source, paths: StreamPaths,
                 topics: str | list[str] | None = None, max_files_per_trigger: int | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Deliver each record once into ``records/batch=N``.

    The streaming ``dropDuplicates`` keeps every seen (topic, part_id, pos)
    in checkpointed state, so a replay that arrives many batches later, or
    after a restart, is dropped.  ``topics`` restricts the read to a
    comma-separated list of topics.
    """
    stream = log_stream(spark, source, max_files_per_trigger)
    if topics is not None:
        stream = select_topics(stream, topics)
    unique = unique_records(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch.select(*RECORD_COLUMNS), paths.batch_output("records", batch_id))

    return start_stream(unique, handle, paths, trigger)


def echo_parse_stream(spark: SparkSession, source, paths: StreamPaths,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Echo each record (key, three spaces, value) and parse its line.

    Writes text to ``echo/batch=N`` and parsed rows to ``parsed/batch=N``.
    """
    stream = unique_records(log_stream(spark, source, max_files_per_trigger))
    decoded = stream.select("topic", "part_id", "pos", decode_utf8("msg_key").alias("msg_key"),
                            decode_utf8("msg_value").alias("line"))
    parsed = parse_log_line(F.col("line"))
    rows = decoded.select(
        "topic", "part_id", "pos", echo_column(F.col("msg_key"), F.col("line")).alias("echo"),
        parsed["log_date"].alias("log_date"), parsed["log_time"].alias("log_time"),
        parsed["is_error"].alias("is_error"), parsed["content"].alias("content"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(F.col("echo").alias("value")).write.mode("overwrite").text(
                paths.batch_output("echo", batch_id))
            _write(batch, paths.batch_output("parsed", batch_id))
        finally:
            batch.unpersist()

    return start_stream(rows, handle, paths, trigger)


def agent_event_stream(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Typed agent events, one row per distinct delivery, into ``events/batch=N``.

    A delivery equal in every column to an earlier one is dropped through the
    checkpointed ``dropDuplicates`` state.  The state key is the receive time
    and a SHA-256 digest of an unambiguous encoding of the headers and body,
    so the state holds 40 bytes per event rather than whole bodies.
    """
    reader = spark.readStream.schema(AGENT_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = with_entries(reader.parquet(source))
    stream = (events.withColumn("_digest", event_digest())
              .dropDuplicates(["recv_time", "_digest"]).drop("_digest"))
    rows = typed_events(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch, paths.batch_output("events", batch_id))

    return start_stream(rows, handle, paths, trigger)
