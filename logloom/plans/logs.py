"""Jobs over stored broker log records (table ``log_records``).

Each job deduplicates deliveries first (see ``sources.broker``) and decodes
bytes as UTF-8 with U+FFFD for invalid sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import (
    DEFAULT_ERROR_MARKER,
    DEFAULT_TAG,
    classify_line,
    decode_utf8,
    is_blank,
    is_error_line,
    parse_log_line,
)
from logloom.operators import lines as L
from logloom.plans import duck
from logloom.session import run_folder
from logloom.sources.broker import (
    decoded_records,
    dedup_records,
    dropped_deliveries,
    flag_undecodable,
    read_log_records,
    unique_projection,
)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Key and value bytes as UTF-8 text, one row per record."""
    return decoded_records(read_log_records(spark, root), with_key=True)


DECODE_MESSAGES_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT topic, part_id, pos, msg_key, line FROM dec"""


def drop_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records whose decoded line has visible content."""
    return L.drop_blank_lines(decoded_records(read_log_records(spark, root), with_key=False))


DROP_BLANK_LINES_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT topic, part_id, pos, line FROM dec WHERE NOT {duck.is_blank('line')}"""


def error_lines(spark: SparkSession, root: str, marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Records whose line contains the error marker (case-sensitive)."""
    return L.error_lines(decoded_records(read_log_records(spark, root), with_key=False),
                         marker=marker)


ERROR_LINES_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT topic, part_id, pos, line FROM dec WHERE contains(line, 'ERROR')"""


def normal_lines(spark: SparkSession, root: str, tag: str = DEFAULT_TAG,
                 error_marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Ordinary application lines: the tag and '@@', without the error marker."""
    return L.normal_lines(decoded_records(read_log_records(spark, root), with_key=False),
                          tag=tag, error_marker=error_marker)


NORMAL_LINES_SQL = f"""WITH {duck.DECODED_RECORDS}
SELECT topic, part_id, pos, line FROM dec
WHERE contains(line, 'kestrel') AND contains(line, '@@') AND NOT contains(line, 'ERROR')"""


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Date token, time token, error flag and content of every record."""
    recs = decoded_records(read_log_records(spark, root), with_key=False)
    return L.parse_log_lines(recs).drop("line")


_PARSED = f"""
parsed AS (
  SELECT topic, part_id, pos,
         CASE WHEN ok THEN tok[1] END AS log_date,
         CASE WHEN ok THEN nullif(tok[2], '') END AS log_time,
         CASE WHEN ok THEN contains(line, 'ERROR') END AS is_error,
         CASE WHEN ok THEN line END AS content
  FROM (SELECT *, NOT {duck.is_blank('line')} AND length(line) > 3 AS ok,
               string_split_regex(line, '{duck.ASCII_SPACE_RUN}') AS tok FROM dec))"""

PARSE_LOG_LINES_SQL = f"""WITH {duck.DECODED_RECORDS}, {_PARSED}
SELECT * FROM parsed"""


def parsed_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per leading date token and error flag; unparsable apart.

    The date token and flag are computed before deduplication, so only they
    (not the messages) are shuffled.
    """
    parsed = parse_log_line(decode_utf8("msg_value"))
    recs = unique_projection(read_log_records(spark, root),
                             parsed["log_date"].alias("log_date"),
                             parsed["is_error"].alias("is_error"))
    return recs.groupBy("log_date", "is_error").agg(F.count(F.lit(1)).alias("n"))


PARSED_DATE_COUNTS_SQL = f"""WITH {duck.DECODED_RECORDS}, {_PARSED}
SELECT log_date, is_error, count(*) AS n FROM parsed GROUP BY log_date, is_error"""


def line_class_counts(spark: SparkSession, root: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Blank, error, normal and other lines per topic and partition."""
    recs = unique_projection(read_log_records(spark, root),
                             classify_line(decode_utf8("msg_value"), tag).alias("cls"))
    return L.class_counts(recs, ("topic", "part_id"))


LINE_CLASS_COUNTS_SQL = f"""WITH {duck.DECODED_RECORDS},
c AS (SELECT topic, part_id, {duck.line_class('line')} AS k FROM dec)
SELECT topic, part_id,
       count(*) FILTER (WHERE k = 'B') AS blank, count(*) FILTER (WHERE k = 'E') AS error,
       count(*) FILTER (WHERE k = 'N') AS normal, count(*) FILTER (WHERE k = 'O') AS other,
       count(*) AS total
FROM c GROUP BY topic, part_id"""


def key_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per producer key: records, error and blank lines, first and last time.

    A hot key is absorbed by the partial aggregate on each map task.
    """
    line = decode_utf8("msg_value")
    recs = unique_projection(read_log_records(spark, root),
                             decode_utf8("msg_key").alias("msg_key"), "ts",
                             is_error_line(line).alias("err"), is_blank(line).alias("blank"))
    return recs.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("err"), 1)).alias("n_error"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


KEY_LINE_COUNTS_SQL = f"""WITH
rec AS (SELECT DISTINCT topic, part_id, pos, msg_key, msg_value, ts FROM log_records),
dec AS (SELECT {duck.decode('msg_key')} AS msg_key, {duck.decode('msg_value')} AS line, ts FROM rec)
SELECT msg_key, count(*) AS n_records,
       count(*) FILTER (WHERE contains(line, 'ERROR')) AS n_error,
       count(*) FILTER (WHERE {duck.is_blank('line')}) AS n_blank,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM dec GROUP BY msg_key"""


def error_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per masked message signature, with distinct keys.

    Only error lines, reduced to their signature and key, are deduplicated
    and shuffled.
    """
    recs = (read_log_records(spark, root)
            .withColumn("line", decode_utf8("msg_value"))
            .where(is_error_line("line")))
    sigs = unique_projection(recs, L.error_signature("line").alias("signature"),
                             decode_utf8("msg_key").alias("msg_key"))
    return sigs.groupBy("signature").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_distinct("msg_key").alias("n_keys"))


_SIGNATURES = f"""
err AS (SELECT msg_key, substr(line, strpos(line, 'ERROR')) AS tail FROM dec
        WHERE contains(line, 'ERROR')),
cut AS (SELECT msg_key, regexp_extract(tail, '^[^\\r\\n]*') AS s FROM err),
sig AS (SELECT msg_key, array_to_string(list_transform(
          regexp_extract_all(s, '[A-Za-z0-9]+|[^A-Za-z0-9]+'),
          lambda t: CASE WHEN regexp_full_match(t, '[A-Za-z0-9]+') AND regexp_matches(t, '[0-9]')
                         THEN '#' ELSE t END), '') AS signature FROM cut),
counts AS (SELECT signature, count(*) AS n, count(DISTINCT msg_key) AS n_keys
           FROM sig GROUP BY signature)"""

ERROR_SIGNATURE_COUNTS_SQL = f"""WITH {duck.DECODED_RECORDS}, {_SIGNATURES}
SELECT * FROM counts"""


def top_error_messages(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent masked error signatures."""
    return L.top_signatures(error_signature_counts(spark, root), k)


TOP_ERROR_MESSAGES_SQL = f"""WITH {duck.DECODED_RECORDS}, {_SIGNATURES}
SELECT CAST(row_number() OVER (ORDER BY n DESC, signature) AS INTEGER) AS rank, signature, n
FROM counts ORDER BY n DESC, signature LIMIT 20"""


def record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (topic, part_id, pos), all columns as stored.

    The number of dropped deliveries per topic is written beside it
    (``dropped`` under a fresh shared folder).
    """
    records = read_log_records(spark, root)
    dropped_deliveries(records).write.parquet(f"{run_folder(spark, 'record-dedup')}/dropped")
    return dedup_records(records)


def record_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries dropped as copies, per topic."""
    return dropped_deliveries(read_log_records(spark, root))


RECORD_DEDUP_SQL = "SELECT DISTINCT topic, part_id, pos, msg_key, msg_value, ts FROM log_records"


def undecodable_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8.

    Writes the quarantined records to a side table and the clean records,
    passed on for text jobs, to another (``quarantined=true`` and
    ``quarantined=false`` under a fresh shared folder); returns the side table.
    """
    out = run_folder(spark, "quarantine")
    # One pass writes both tables: quarantined=true is the side table,
    # quarantined=false the clean records.
    flagged = flag_undecodable(read_log_records(spark, root))
    flagged.write.partitionBy("quarantined").parquet(out)
    return (spark.read.schema(flagged.schema).parquet(out).where("quarantined")
            .select("topic", "part_id", "pos", "bad_key", "bad_value", "msg_value"))


UNDECODABLE_QUARANTINE_SQL = """WITH rec AS (SELECT DISTINCT topic, part_id, pos, msg_key, msg_value
                                FROM log_records),
f AS (SELECT topic, part_id, pos,
             coalesce(msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL, false) AS bad_key,
             coalesce(msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL, false) AS bad_value,
             msg_value FROM rec)
SELECT * FROM f WHERE bad_key OR bad_value"""


def approx_distinct_messages(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct message values per topic (HyperLogLog++).

    Copies of a record do not change a sketch, so no deduplication shuffle
    is needed: each task builds partial sketches and only those move.
    """
    recs = read_log_records(spark, root).select("topic", decode_utf8("msg_value").alias("line"))
    return (recs.groupBy("topic")
            .agg(F.approx_count_distinct("line", rsd).alias("approx_distinct"),
                 F.count("line").alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def approx_frequent_messages(spark: SparkSession, root: str, share: float = 0.001,
                             error: float = 0.0005) -> DataFrame:
    """Message values making up at least ``share`` of all records.

    A frequent-items sketch of the messages' hashes, run at support ``error``
    with bounded counters per task, names at most about ``1/error``
    candidates, among them every value above the share.  A second pass counts
    the messages with these hashes exactly, so nothing has to be kept between
    the two.
    """
    recs = decoded_records(read_log_records(spark, root), with_key=False).select(
        "line", F.xxhash64("line").alias("h"))
    cands = recs.freqItems(["h"], support=error).select(F.explode("h_freqItems").alias("h")).distinct()
    hit = F.col("c.h").isNotNull()
    counts = (recs.alias("r").join(F.broadcast(cands).alias("c"), F.col("r.h") == F.col("c.h"), "left")
              .groupBy(hit.alias("hit"), F.when(hit, F.col("line")).alias("line"))
              .agg(F.count(F.lit(1)).alias("approx_n")))
    # One row per candidate and one for all other messages.
    total = F.sum("approx_n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("hit") & (F.col("approx_n") >= F.lit(share) * F.col("total")))
            .select("line", "approx_n"))


RECORD_DEDUP_REPORT_SQL = """SELECT topic, count(*) - count(DISTINCT (part_id, pos)) AS dropped
FROM log_records GROUP BY topic"""


def error_rate_by_hour(spark: SparkSession, root: str,
                       marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Per topic and hour of broker time: records, error lines and their share.

    Hours are tumbling one-hour windows of ``ts`` (UTC); each record counts
    once.  A grouped aggregate with map-side partial counts.
    """
    recs = unique_projection(read_log_records(spark, root),
                             F.date_trunc("hour", F.col("ts")).alias("hour"),
                             is_error_line(decode_utf8("msg_value"), marker).alias("err"))
    return (recs.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("err"), 1)).alias("n_error"))
            .withColumn("error_share", F.col("n_error") / F.col("n_records")))


ERROR_RATE_BY_HOUR_SQL = f"""WITH
rec AS (SELECT DISTINCT topic, part_id, pos, msg_value, ts FROM log_records),
dec AS (SELECT topic, {duck.decode('msg_value')} AS line, ts FROM rec)
SELECT topic, timezone('UTC', date_trunc('hour', ts)) AS hour, count(*) AS n_records,
       count(*) FILTER (WHERE contains(line, 'ERROR')) AS n_error,
       count(*) FILTER (WHERE contains(line, 'ERROR')) / count(*) AS error_share
FROM dec GROUP BY 1, 2"""
