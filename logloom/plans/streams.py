"""Streaming jobs over a folder of tables.

Each job reads its table in place as a stream, runs until everything that is
there has been processed, and returns its final result.  State, progress and
outputs are kept in ``job_folder``; a job that runs again with the same folder
goes on where it stopped and reads only what has landed since.  Without one, a
job begins anew in a folder of its own under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import duck
from logloom.session import run_folder
from logloom.sources.tables import read_table, stream_path
from logloom.streaming import counts as SC
from logloom.streaming import floods as SF
from logloom.streaming import incidents as SI
from logloom.streaming import records as SR
from logloom.streaming.runner import (
    StreamPaths,
    read_batches,
    read_latest_batch,
    run_to_end,
    state_partitions,
)

RECORD_SCHEMA = ("topic string, part_id int, pos bigint, msg_key binary, msg_value binary, "
                 "ts timestamp")


def running_count_job(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "running-counts", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.running_counts(spark, stream_path(root, "log_records"), paths))
    return read_latest_batch(spark, paths.output("counts"), SC.COUNT_SCHEMA)


def seeded_running_counts(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "seeded-counts", job_folder))
    seeds = read_table(spark, root, "initial_counts")
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.running_counts(spark, stream_path(root, "log_records"), paths, seeds=seeds, echo=False))
    return read_latest_batch(spark, paths.output("counts"), SC.COUNT_SCHEMA)


def batch_counts(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "batch-counts", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.batch_counts(spark, stream_path(root, "log_records"), paths))
    return read_batches(spark, paths.output("batch_counts"), "batch_id bigint, line string, n bigint")


def offset_ranges(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "offset-ranges", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.offset_ranges(spark, stream_path(root, "log_records"), paths))
    return read_batches(spark, paths.output("offset_ranges"),
                        "batch_id bigint, topic string, part_id int, from_pos bigint, "
                        "until_pos bigint, n_records bigint")


def stream_offset_lag(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """Per batch, topic and partition, how many offsets the stream is behind."""
    paths = StreamPaths(run_folder(spark, "offset-lag", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.offset_lag(spark, stream_path(root, "log_records"), read_table(spark, root, "log_records"), paths))
    return read_batches(spark, paths.output("offset_lag"), SC.LAG_SCHEMA)


def stream_error_key_counts(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "error-key-counts", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SC.error_key_counts(spark, stream_path(root, "log_records"), paths))
    return read_latest_batch(spark, paths.output("error_key_counts"), "msg_key string, n bigint")


def stream_record_dedup(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "record-dedup", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SR.dedup_stream(spark, stream_path(root, "log_records"), paths))
    return read_batches(spark, paths.output("records"), RECORD_SCHEMA)


def topic_stream(spark: SparkSession, root: str, topics: str = "svc-log,edge-log", job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "topic-stream", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SR.dedup_stream(spark, stream_path(root, "log_records"), paths, topics=topics))
    return read_batches(spark, paths.output("records"), RECORD_SCHEMA)


def line_echo_parse_job(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "echo-parse", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SR.echo_parse_stream(spark, stream_path(root, "log_records"), paths))
    return read_batches(spark, paths.output("parsed"),
                        "topic string, part_id int, pos bigint, echo string, log_date string, "
                        "log_time string, is_error boolean, content string")


def agent_event_ingest_job(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    paths = StreamPaths(run_folder(spark, "agent-ingest", job_folder))
    with state_partitions(spark, stream_path(root, "agent_events")):
        run_to_end(SR.agent_event_stream(spark, stream_path(root, "agent_events"), paths))
    return read_batches(spark, paths.output("events"),
                        "recv_time timestamp, host string, file string, seq bigint, "
                        "sent_at timestamp, line string")


def _capture(spark: SparkSession, root: str, job_folder: str | None, publish_counts: bool, **options) -> StreamPaths:
    paths = StreamPaths(run_folder(spark, "error-capture", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SI.capture_incidents(spark, stream_path(root, "log_records"), paths,
                                        publish_counts=publish_counts, **options))
    return paths


def error_capture_job(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """One stored document per closed error incident of the log stream."""
    return SI.closed_documents(spark, _capture(spark, root, job_folder, publish_counts=False))


def stream_incident_counts(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """Closed error incidents and their lines per topic, kept while the log stream runs."""
    paths = _capture(spark, root, job_folder, publish_counts=True)
    return read_latest_batch(spark, paths.output("counts"), SI.COUNT_SCHEMA)


def stream_incident_bursts(spark: SparkSession, root: str, delay_s: int = 6 * 3600, job_folder: str | None = None) -> DataFrame:
    """Closed incidents and their lines per topic and 10 minutes in which they began.

    Incidents that close more than ``delay_s`` after their window's end, by
    the latest time in their source so far, change no window: they count in a
    row of their topic without a ``window_start``.
    """
    return SI.incident_bursts(spark, _capture(spark, root, job_folder, publish_counts=False), delay_s)


def incident_alert_job(spark: SparkSession, root: str, alert_after_s: int = SI.ALERT_AFTER_S, job_folder: str | None = None) -> DataFrame:
    """Incidents that stay open longer than ``alert_after_s``, closed by now or not.

    The alerts themselves are raised batch by batch, while the incidents are
    open (``alerts/batch=N`` in the job's folder).
    """
    return SI.lasting_incidents(spark, _capture(spark, root, job_folder, publish_counts=False, alert_after_s=alert_after_s), alert_after_s)


def message_flood_job(spark: SparkSession, root: str, share: float = 0.01, job_folder: str | None = None) -> DataFrame:
    """Messages that make up at least ``share`` of their topic's records of a day, with approximate counts."""
    paths = StreamPaths(run_folder(spark, "message-floods", job_folder))
    with state_partitions(spark, stream_path(root, "log_records")):
        run_to_end(SF.watch_messages(spark, stream_path(root, "log_records"), paths, share))
    return SF.frequent_messages(spark, paths, share)


# Reference SQL (DuckDB) for the final results of the streaming jobs.

RUNNING_COUNT_JOB_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT line, count(*) AS n FROM dec GROUP BY line"""

SEEDED_RUNNING_COUNTS_SQL = f"""WITH {duck.DECODED_RECORDS},
c AS (SELECT line, count(*) AS n FROM dec GROUP BY line),
s AS (SELECT line, CAST(sum(n) AS BIGINT) AS seed FROM initial_counts GROUP BY line)
SELECT coalesce(c.line, s.line) AS line, CAST(coalesce(c.n, 0) + coalesce(s.seed, 0) AS BIGINT) AS n
FROM c FULL JOIN s ON c.line = s.line"""

STREAM_ERROR_KEY_COUNTS_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT msg_key, count(*) AS n FROM dec WHERE contains(line, 'ERROR') GROUP BY msg_key"""

STREAM_RECORD_DEDUP_SQL = "SELECT DISTINCT topic, part_id, pos, msg_key, msg_value, ts FROM log_records"

TOPIC_STREAM_SQL = """SELECT DISTINCT topic, part_id, pos, msg_key, msg_value, ts FROM log_records
WHERE topic IN ('svc-log', 'edge-log')"""

LINE_ECHO_PARSE_JOB_SQL = f"""WITH {duck.DECODED_RECORDS},
p AS (SELECT *, NOT {duck.is_blank('line')} AND length(line) > 3 AS ok,
             string_split_regex(line, '{duck.ASCII_SPACE_RUN}') AS tok FROM dec)
SELECT topic, part_id, pos, coalesce(msg_key, 'null') || '   ' || coalesce(line, 'null') AS echo,
       CASE WHEN ok THEN tok[1] END AS log_date, CASE WHEN ok THEN nullif(tok[2], '') END AS log_time,
       CASE WHEN ok THEN contains(line, 'ERROR') END AS is_error, CASE WHEN ok THEN line END AS content
FROM p"""

ERROR_CAPTURE_JOB_SQL = f"""WITH {duck.INCIDENTS}
SELECT sha256(topic || ':' || CAST(part_id AS VARCHAR) || ':' || CAST(start_pos AS VARCHAR)) AS incident_id,
       topic, part_id, start_pos, end_pos, n_lines, content, brief, log_time FROM summ WHERE closed"""

STREAM_INCIDENT_COUNTS_SQL = f"""WITH {duck.INCIDENTS}
SELECT topic, count(*) AS n_closed, CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM summ WHERE closed GROUP BY topic"""

# What incidents last from and to, and how late they close, from all records at once.
_TIMED_INCIDENTS = f"""{duck.INCIDENTS},
times AS (SELECT DISTINCT topic, part_id, pos, ts FROM log_records),
marks AS (SELECT *, max(ts) OVER (PARTITION BY topic, part_id ORDER BY pos) AS watermark FROM times),
normal AS (SELECT topic, part_id, pos FROM nb WHERE c = 'N'),
closing AS (SELECT i.topic, i.part_id, i.start_pos, min(n.pos) AS close_pos FROM incidents i
            JOIN normal n ON n.topic = i.topic AND n.part_id = i.part_id AND n.pos > i.end_pos GROUP BY ALL),
timed AS (SELECT i.topic, i.part_id, i.start_pos, i.n_lines, o.ts AS opened_at, e.ts AS closed_at, e.watermark
          FROM incidents i JOIN times o ON o.topic = i.topic AND o.part_id = i.part_id AND o.pos = i.start_pos
          LEFT JOIN closing c ON c.topic = i.topic AND c.part_id = i.part_id AND c.start_pos = i.start_pos
          LEFT JOIN marks e ON e.topic = i.topic AND e.part_id = i.part_id AND e.pos = c.close_pos)"""

STREAM_INCIDENT_BURSTS_SQL = f"""WITH {_TIMED_INCIDENTS},
w AS (SELECT *, time_bucket(INTERVAL 10 MINUTES, opened_at) AS start FROM timed WHERE closed_at IS NOT NULL)
SELECT topic, CASE WHEN watermark <= start + INTERVAL 370 MINUTES THEN start END AS window_start,
       count(*) AS n_incidents, CAST(sum(n_lines) AS BIGINT) AS n_lines FROM w GROUP BY ALL"""

INCIDENT_ALERT_JOB_SQL = f"""WITH {_TIMED_INCIDENTS}
SELECT t.topic, t.part_id, t.start_pos, opened_at, closed_at, line AS first_line
FROM timed t JOIN dec d ON d.topic = t.topic AND d.part_id = t.part_id AND d.pos = t.start_pos
WHERE coalesce(closed_at, (SELECT max(ts) FROM log_records)) - opened_at > INTERVAL 1 HOUR"""
