"""Error incidents assembled from stored log records and the shared events table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import DEFAULT_TAG
from logloom.operators import incidents as I
from logloom.operators.incident_store import merge_incidents
from logloom.plans import duck
from logloom.session import run_folder
from logloom.sinks.spans import SpanStore
from logloom.sources.broker import classified_records, read_log_records
from logloom.sources.tables import read_table

DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def log_incidents(spark: SparkSession, root: str, tag: str = DEFAULT_TAG,
                  carry_key: bool = False, text: str = "full") -> DataFrame:
    """Incidents of all records (closed and open), with brief and log_time if text is kept."""
    recs = classified_records(read_log_records(spark, root), tag, with_key=carry_key)
    inc = I.assemble_incidents(recs, keys=("topic", "part_id"), order="pos", cls="cls",
                               carry=("msg_key",) if carry_key else (), text=text)
    return inc if text == "none" else I.summarize_incidents(inc)


def assemble_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per error incident per source partition, closed or open."""
    return log_incidents(spark, root).select(
        "topic", "part_id", "start_pos", "end_pos", "n_lines", "closed", "content",
        "brief", "log_time")


ASSEMBLE_INCIDENTS_SQL = f"""WITH {duck.INCIDENTS}
SELECT topic, part_id, start_pos, end_pos, n_lines, closed, content, brief, log_time FROM summ"""


def open_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents still open at the end of each source partition."""
    return I.open_incidents(log_incidents(spark, root, text="start")).select(
        "topic", "part_id", "start_pos", "end_pos", "n_lines", "chars")


OPEN_INCIDENTS_SQL = f"""WITH {duck.INCIDENTS}
SELECT topic, part_id, start_pos, end_pos, n_lines, CAST(length(content) AS BIGINT) AS chars
FROM summ WHERE NOT closed"""


def incident_stats_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Closed/open counts, line totals, lengths and missing times per topic."""
    return I.incident_stats(log_incidents(spark, root, text="start"), ("topic",))


INCIDENT_STATS_BY_TOPIC_SQL = f"""WITH {duck.INCIDENTS}
SELECT topic, count(*) FILTER (WHERE closed) AS n_closed,
       count(*) FILTER (WHERE NOT closed) AS n_open,
       CAST(coalesce(sum(n_lines) FILTER (WHERE closed), 0) AS BIGINT) AS lines,
       max(n_lines) FILTER (WHERE closed) AS max_lines,
       avg(length(content)) FILTER (WHERE closed) AS avg_chars,
       count(*) FILTER (WHERE closed AND log_time IS NULL) AS no_time
FROM summ GROUP BY topic"""


def incidents_by_log_date(spark: SparkSession, root: str) -> DataFrame:
    """Closed incidents and their lines per date written in the brief."""
    inc = log_incidents(spark, root, text="start").where("closed")
    log_date = F.regexp_extract(F.col("brief"), DATE_RE, 0)
    return (inc.select(F.when(log_date != "", log_date).alias("log_date"), "n_lines")
            .groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.sum("n_lines").cast("bigint").alias("n_lines")))


INCIDENTS_BY_LOG_DATE_SQL = f"""WITH {duck.INCIDENTS}
SELECT nullif(regexp_extract(brief, '{DATE_RE}'), '') AS log_date, count(*) AS n_incidents,
       CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM summ WHERE closed GROUP BY 1"""


def incidents_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Closed incidents per producer key of the record that opened them."""
    inc = log_incidents(spark, root, carry_key=True, text="none").where("closed")
    return (inc.groupBy(F.col("first_msg_key").alias("msg_key"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.sum("n_lines").cast("bigint").alias("n_lines")))


INCIDENTS_BY_KEY_SQL = f"""WITH {duck.INCIDENTS}
SELECT first_msg_key AS msg_key, count(*) AS n_incidents, CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM summ WHERE closed GROUP BY 1"""


def approx_incident_length_quantiles(spark: SparkSession, root: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of lines per closed incident, per topic.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``1/accuracy`` of the group size) and merges partial sketches.
    """
    inc = log_incidents(spark, root, text="none").where("closed")
    q = F.percentile_approx("n_lines", [0.5, 0.9, 0.99], accuracy)
    return (inc.groupBy("topic").agg(F.count(F.lit(1)).alias("m"), q.alias("_q"))
            .select("topic", "m", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def event_lines(events: DataFrame) -> DataFrame:
    """One log line per row of the shared ``events`` table.

    ``part_id`` is ``user_id % 4`` (sign of user_id), ``pos`` is event_id and
    the line is built from the event type and the time stamp.
    """
    stamp = F.substring(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), 1, 19)
    uid = F.col("user_id").cast("string")
    et = F.col("event_type")
    mod4 = F.col("event_id") % 4
    failed = F.lit(" ERROR kestrel @@ request failed for user ")
    line = (F.when(et == "error", F.concat(stamp, failed, uid))
            .when(et == "click", F.concat(stamp, F.lit(" INFO kestrel @@ click")))
            .when(et == "purchase", F.concat(stamp, F.lit(" WARN slow purchase")))
            .when(et == "view", F.concat(F.lit("\tat app.Handler.run(Handler.java:"), uid, F.lit(")")))
            .when(mod4 == 0, F.lit(None).cast("string"))
            .when(mod4 == 1, F.lit("  "))
            .when(mod4 == 2, F.lit("ok"))
            .otherwise(F.lit("retrying")))
    return events.select((F.col("user_id") % 4).cast("int").alias("part_id"),
                         F.col("event_id").alias("pos"), line.alias("line"))


def event_table_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of log lines built from the shared events table."""
    lines = event_lines(read_table(spark, root, "events"))
    inc = I.assemble_incidents(lines, keys=("part_id",), order="pos", tie="line",
                               null_keys=True, text="none")
    return inc.select("part_id", "start_pos", "end_pos", "n_lines", "closed")


EVENT_TABLE_INCIDENTS_SQL = f"""WITH
l AS (
  SELECT CAST(user_id % 4 AS INTEGER) AS part_id, event_id AS pos,
    CASE WHEN event_type = 'error' THEN substr(strftime(ts, '%Y-%m-%d %H:%M:%S'), 1, 19)
              || ' ERROR kestrel @@ request failed for user ' || CAST(user_id AS VARCHAR)
         WHEN event_type = 'click' THEN substr(strftime(ts, '%Y-%m-%d %H:%M:%S'), 1, 19) || ' INFO kestrel @@ click'
         WHEN event_type = 'purchase' THEN substr(strftime(ts, '%Y-%m-%d %H:%M:%S'), 1, 19) || ' WARN slow purchase'
         WHEN event_type = 'view' THEN chr(9) || 'at app.Handler.run(Handler.java:' || CAST(user_id AS VARCHAR) || ')'
         WHEN event_id % 4 = 0 THEN NULL WHEN event_id % 4 = 1 THEN '  '
         WHEN event_id % 4 = 2 THEN 'ok' ELSE 'retrying' END AS line
  FROM events),
cls AS (SELECT *, {duck.line_class('line')} AS c FROM l),
nb AS (SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY pos, line NULLS FIRST) AS rn
       FROM cls WHERE c <> 'B'),
seg AS (SELECT *, coalesce(count(*) FILTER (WHERE c = 'N') OVER (PARTITION BY part_id
          ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM nb),
st AS (SELECT *, min(rn) FILTER (WHERE c = 'E') OVER (PARTITION BY part_id, s) AS sr,
              bool_or(c = 'N') OVER (PARTITION BY part_id, s) AS has_n FROM seg)
SELECT part_id, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_lines,
       bool_or(has_n) AS closed
FROM st WHERE sr IS NOT NULL AND rn >= sr AND c <> 'N' GROUP BY part_id, s"""


DOCUMENT_SCHEMA = ("incident_id string, topic string, part_id int, start_pos bigint, end_pos bigint, "
                   "n_lines bigint, content string, brief string, log_time string")
CUT_TIME = datetime(2026, 3, 8, tzinfo=timezone.utc)


def closed_incident_documents(recs: DataFrame) -> DataFrame:
    """Closed incidents of classified records, with id, brief and log_time."""
    inc = I.summarize_incidents(I.assemble_incidents(recs, cls="cls")).where("closed")
    return I.with_incident_id(inc).select(
        "incident_id", "topic", "part_id", "start_pos", "end_pos", "n_lines", "content",
        "brief", "log_time")


def incident_store_merge(spark: SparkSession, root: str, cut: datetime = CUT_TIME) -> DataFrame:
    """Store the closed incidents of records before ``cut``, then merge in the
    closed incidents of all records; returns the store afterwards.

    The store lives in a fresh folder under the shared folder; the merge's
    report (inserted, updated, unchanged and deleted documents) is written
    beside it.
    """
    recs = classified_records(read_log_records(spark, root), with_ts=True)
    base = run_folder(spark, "incident-store")
    store = SpanStore(spark, f"{base}/incidents", DOCUMENT_SCHEMA)
    merge_incidents(store, closed_incident_documents(recs.where(F.col("ts") < F.lit(cut))), version=0)
    merge_incidents(store, closed_incident_documents(recs), version=1).write.parquet(f"{base}/report")
    return store.read_latest(store.parts(), 1)


INCIDENT_STORE_MERGE_SQL = f"""WITH {duck.INCIDENTS}
SELECT sha256(topic || ':' || CAST(part_id AS VARCHAR) || ':' || CAST(start_pos AS VARCHAR)) AS incident_id,
       topic, part_id, start_pos, end_pos, n_lines, content, brief, log_time FROM summ WHERE closed"""


def route_test_production(spark: SparkSession, root: str,
                          test_topics: tuple[str, ...] = ("job-log",)) -> DataFrame:
    """Send each closed incident to the test or the production store.

    Incidents of ``test_topics`` go to the test store, all others to
    production.  Each store is a folder ``<shared folder>/<run>/destination=<name>``;
    the result is what both hold afterwards, with a ``destination`` column.
    """
    docs = closed_incident_documents(classified_records(read_log_records(spark, root)))
    is_test = F.col("topic").isin(*test_topics)
    base = run_folder(spark, "incident-routes")
    (docs.withColumn("destination", F.when(is_test, "test").otherwise("production"))
     .write.partitionBy("destination").parquet(base))
    return spark.read.parquet(base).select(*docs.columns, "destination")


def incident_span_by_topic(spark: SparkSession, root: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """How long closed incidents last, per topic: broker time from the first
    to the last line of each incident (seconds; negative when the broker's
    times run against offset order).

    The first and last line times ride along the incident assembly itself,
    so no join back to the records is needed.
    """
    recs = classified_records(read_log_records(spark, root), tag, with_ts=True)
    inc = I.assemble_incidents(recs, keys=("topic", "part_id"), order="pos", cls="cls",
                               carry=("ts",), carry_last=("ts",), text="none").where("closed")
    span = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    return (inc.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_closed"),
                 (F.avg(span) / 1e6).alias("avg_span_s"),
                 (F.max(span) / 1e6).alias("max_span_s")))


INCIDENT_SPAN_BY_TOPIC_SQL = f"""WITH
rec AS (SELECT DISTINCT topic, part_id, pos, msg_value, ts FROM log_records),
dec AS (SELECT topic, part_id, pos, {duck.decode('msg_value')} AS line, ts FROM rec),
cls AS (SELECT *, {duck.line_class('line')} AS c FROM dec),
nb AS (SELECT * FROM cls WHERE c <> 'B'),
seg AS (SELECT *, coalesce(count(*) FILTER (WHERE c = 'N') OVER (PARTITION BY topic, part_id
          ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM nb),
st AS (SELECT *, min(pos) FILTER (WHERE c = 'E') OVER (PARTITION BY topic, part_id, s) AS sp,
              bool_or(c = 'N') OVER (PARTITION BY topic, part_id, s) AS has_n FROM seg),
inc AS (SELECT topic, bool_or(has_n) AS closed,
               epoch_us(arg_max(ts, pos)) - epoch_us(arg_min(ts, pos)) AS span
        FROM st WHERE sp IS NOT NULL AND pos >= sp AND c <> 'N' GROUP BY topic, part_id, sp)
SELECT topic, count(*) AS n_closed, avg(span) / 1e6 AS avg_span_s, max(span) / 1e6 AS max_span_s
FROM inc WHERE closed GROUP BY topic"""


def incident_bursts(spark: SparkSession, root: str, width: str = "10 minutes",
                    tag: str = DEFAULT_TAG) -> DataFrame:
    """Closed incidents and their lines per topic per tumbling window of the
    broker time of each incident's first line, to spot bursts of failures."""
    recs = classified_records(read_log_records(spark, root), tag, with_ts=True)
    inc = I.assemble_incidents(recs, keys=("topic", "part_id"), order="pos", cls="cls",
                               carry=("ts",), text="none").where("closed")
    w = F.window("first_ts", width)
    return (inc.groupBy("topic", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"))
            .select("topic", F.col("w.start").alias("window_start"), "n_incidents", "n_lines"))


INCIDENT_BURSTS_SQL = f"""WITH
rec AS (SELECT DISTINCT topic, part_id, pos, msg_value, ts FROM log_records),
dec AS (SELECT topic, part_id, pos, {duck.decode('msg_value')} AS line, ts FROM rec),
cls AS (SELECT *, {duck.line_class('line')} AS c FROM dec),
nb AS (SELECT * FROM cls WHERE c <> 'B'),
seg AS (SELECT *, coalesce(count(*) FILTER (WHERE c = 'N') OVER (PARTITION BY topic, part_id
          ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM nb),
st AS (SELECT *, min(pos) FILTER (WHERE c = 'E') OVER (PARTITION BY topic, part_id, s) AS sp,
              bool_or(c = 'N') OVER (PARTITION BY topic, part_id, s) AS has_n FROM seg),
inc AS (SELECT topic, bool_or(has_n) AS closed, count(*) AS n_lines, arg_min(ts, pos) AS first_ts
        FROM st WHERE sp IS NOT NULL AND pos >= sp AND c <> 'N' GROUP BY topic, part_id, sp)
SELECT topic, timezone('UTC', time_bucket(INTERVAL 10 MINUTES, first_ts)) AS window_start,
       count(*) AS n_incidents, CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM inc WHERE closed GROUP BY 1, 2"""
