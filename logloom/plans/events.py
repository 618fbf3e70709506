"""Jobs over events pushed by log-shipping agents (table ``agent_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import DEFAULT_TAG, is_blank, parse_log_line
from logloom.operators import incidents as I
from logloom.operators.sequences import missing_ranges, uncovered_ranges, with_predecessors
from logloom.session import run_folder
from logloom.sources.agents import (
    event_digest,
    read_agent_events,
    typed_events,
    unique_events,
    with_entries,
)
from logloom.sources.tables import list_numbered, read_table


def events(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated agent events."""
    return typed_events(unique_events(read_agent_events(spark, root)))


def distinct_event_fields(spark: SparkSession, root: str, *fields) -> DataFrame:
    """One row per distinct event holding only the given fields of it.

    Events are told apart by receive time and a digest of headers and body
    (``event_digest``), so the deduplication shuffles those and the fields,
    not whole bodies.  ``fields`` are columns over ``typed_events`` output.
    """
    raw = with_entries(read_agent_events(spark, root)).withColumn("_digest", event_digest())
    typed = typed_events(raw, keep=("_digest",))
    return typed.select("recv_time", "_digest", *fields).distinct().drop("recv_time", "_digest")


def event_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Header fields and the parsed log line of every distinct event."""
    p = parse_log_line(F.col("line"))
    return distinct_event_fields(spark, root, "host", "file", "seq",
                                 p["log_date"].alias("log_date"),
                                 p["log_time"].alias("log_time"),
                                 p["is_error"].alias("is_error"))


def event_header_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per host and file: events, empty bodies, events without a sequence
    number, the sequence range and the numbers missing from it."""
    ev = distinct_event_fields(spark, root, "host", "file", "seq",
                               is_blank("line").alias("blank"))
    seq = F.col("seq")
    agg = ev.groupBy("host", "file").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("blank"), 1)).alias("n_empty"),
        F.count(F.when(seq.isNull(), 1)).alias("n_no_seq"),
        F.min(seq).alias("min_seq"),
        F.max(seq).alias("max_seq"),
        F.count_distinct(seq).alias("_distinct"))
    missing = F.coalesce(F.col("max_seq") - F.col("min_seq") + 1 - F.col("_distinct"), F.lit(0))
    return agg.select("host", "file", "n_events", "n_empty", "n_no_seq", "min_seq", "max_seq",
                      missing.cast("bigint").alias("missing"))


def sequenced_lines(ev: DataFrame) -> DataFrame:
    """One line per (host, file, seq): the earliest received (ties by line)."""
    keyed = ev.where(F.col("host").isNotNull() & F.col("file").isNotNull()
                     & F.col("seq").isNotNull())
    return (keyed.groupBy("host", "file", "seq")
            .agg(F.min_by("line", F.struct("recv_time", "line")).alias("line")))


def event_incidents(spark: SparkSession, root: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Multi-line error incidents per host and file, in sequence order.

    Repeated deliveries need no separate deduplication here: they agree on
    every field, and one line per (host, file, seq) is chosen anyway.
    """
    lines = sequenced_lines(typed_events(with_entries(read_agent_events(spark, root))))
    inc = I.assemble_incidents(lines, keys=("host", "file"), order="seq", tag=tag)
    return inc.select("host", "file", F.col("start_pos").alias("start_seq"),
                      F.col("end_pos").alias("end_seq"), "n_lines", "closed", "content")


def file_repair_job(spark: SparkSession, root: str, chunk_bits: int = 16, job_folder: str | None = None) -> DataFrame:
    """Every agent's log files, rebuilt line by line, with the places where lines never arrived.

    One row per host, file and sequence number.  ``prev_seq`` is the number
    of the line before it, and ``gap_before`` tells that numbers are missing in
    between.  The job folder also gets two tables to act on: ``missing``, the
    ranges of numbers to be sent again, and ``set_aside``, the events without
    host, file or an integer sequence number.
    """
    folder = run_folder(spark, "file-repair", job_folder)
    deliveries = with_entries(read_agent_events(spark, root))
    typed = typed_events(deliveries, keep=("entries", "body"))
    usable = F.col("host").isNotNull() & F.col("file").isNotNull() & F.col("seq").isNotNull()
    typed.where(~usable).select("recv_time", "entries", "body").distinct().write.mode("overwrite").parquet(f"{folder}/set_aside")
    source = ["host", "file"]
    lines = with_predecessors(sequenced_lines(typed).checkpoint(), source, "seq", "prev_seq", chunk_bits)
    gap = F.coalesce(F.col("prev_seq") + 1 < F.col("seq"), F.lit(False))
    lines.select(*source, "seq", "line", "prev_seq", gap.alias("gap_before")).write.mode("overwrite").parquet(f"{folder}/lines")
    rebuilt = spark.read.parquet(f"{folder}/lines")
    missing_ranges(rebuilt, source, "seq", "prev_seq").write.mode("overwrite").parquet(f"{folder}/missing")
    return rebuilt


def resend_requests(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """One request per host and file to send its missing lines again.

    The ranges of numbers to send are stored under ``requested`` in the job
    folder.  A later run with the same folder asks only for what isn't there
    yet, so lines that never arrive are asked for once.  Files that a queued or
    running repair task is busy with are left to that task; what they still
    lack after it is asked for by the next run.
    """
    folder = run_folder(spark, "resend-requests", job_folder)
    file_repair_job(spark, root, job_folder=f"{folder}/files")
    missing = spark.read.parquet(f"{folder}/files/missing")
    busy = read_table(spark, root, "repair_tasks").where(F.lower(F.trim("status")).isin("queued", "running"))
    missing = missing.join(busy.select("host", F.col("file_path").alias("file")).distinct(), ["host", "file"], "left_anti")
    runs = list_numbered(spark, f"{folder}/requested", "run")
    if runs:
        asked = spark.read.schema(missing.schema).parquet(*[f"{folder}/requested/run={run}" for run in runs])
        missing = uncovered_ranges(missing, asked, ["host", "file"], "first_missing", "last_missing")
    at = f"{folder}/requested/run={max(runs, default=0) + 1}"
    missing.write.parquet(at)
    return spark.read.parquet(at).groupBy("host", "file").agg(
        F.min("first_missing").alias("first_missing"), F.max("last_missing").alias("last_missing"),
        F.count("*").alias("n_ranges"), F.sum("n_missing").cast("decimal(20,0)").alias("n_missing"))
