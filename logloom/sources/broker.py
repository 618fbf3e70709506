"""Broker log records: one message per row, keyed by topic, partition and offset.

Records are landed from a message broker with the columns of
``LOG_RECORD_SCHEMA``.  A record may be delivered more than once; copies agree
in every column, so deduplication groups on whole rows and Spark combines
copies map-side before the shuffle (a record replayed many times never
reaches one reducer in bulk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import DEFAULT_TAG, classify_line, decode_utf8, is_valid_utf8
from logloom.sources.tables import read_table

LOG_RECORD_SCHEMA = ("topic string, part_id int, pos bigint, msg_key binary, "
                     "msg_value binary, ts timestamp")
RECORD_KEY = ("topic", "part_id", "pos")


def read_log_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored broker records table."""
    return read_table(spark, root, "log_records")


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Deliveries of one record are identical, so a whole-row ``distinct`` is
    exact and plans as a partial (map-side) plus final hash aggregate.
    Project the columns a job needs before calling this: the shuffle then
    carries only those.
    """
    return df.distinct()


def unique_projection(df: DataFrame, *columns) -> DataFrame:
    """One row per record of ``columns`` computed from each delivery.

    Deliveries of a record are identical, so anything computed from a row is
    identical across its copies: computing the narrow columns a job needs
    first, and deduplicating on the record key plus those columns, is exact
    - and the shuffle then moves a few small columns instead of the raw
    message bytes.
    """
    return df.select(*[F.col(c) for c in RECORD_KEY], *columns).distinct()


def decoded_records(df: DataFrame, with_key: bool = True, with_ts: bool = False) -> DataFrame:
    """Deduplicated records with ``msg_key`` and ``line`` decoded as UTF-8."""
    cols = [F.col(c) for c in RECORD_KEY]
    if with_key:
        cols.append(F.col("msg_key"))
    cols.append(F.col("msg_value"))
    if with_ts:
        cols.append(F.col("ts"))
    out = dedup_records(df.select(*cols))
    select = [F.col(c) for c in RECORD_KEY]
    if with_key:
        select.append(decode_utf8("msg_key").alias("msg_key"))
    select.append(decode_utf8("msg_value").alias("line"))
    if with_ts:
        select.append(F.col("ts"))
    return out.select(*select)


def classified_records(df: DataFrame, tag: str = DEFAULT_TAG, with_key: bool = False,
                       with_ts: bool = False) -> DataFrame:
    """Non-blank records with their line class (``cls``: E, N or O).

    ``line`` keeps the text of error and other lines only: normal lines
    matter to incident assembly by their class alone, so their text is
    dropped before the deduplication shuffle.
    """
    line = decode_utf8("msg_value")
    cls = classify_line(line, tag)
    cols = [cls.alias("cls"), F.when(cls.isin("E", "O"), line).alias("line")]
    if with_key:
        cols.append(decode_utf8("msg_key").alias("msg_key"))
    if with_ts:
        cols.append(F.col("ts"))
    return unique_projection(df, *cols).where(F.col("cls") != "B")


def decode_messages(df: DataFrame) -> DataFrame:
    """Key and value bytes to text, one row per record (``Message``)."""
    return decoded_records(df, with_key=True)


def parse_topics(topics: str | list[str]) -> list[str]:
    """A comma-separated topic list; spaces around names are ignored."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t.strip()]


def select_topics(df: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of the listed topics (exact, case-sensitive)."""
    return df.where(F.col("topic").isin(parse_topics(topics)))


def broker_options(bootstrap_servers: str, topics: str | list[str],
                   group_id: str | None = None) -> dict[str, str]:
    """Options for Spark's ``kafka`` source reading from the earliest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": "earliest",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def from_broker_frame(df: DataFrame) -> DataFrame:
    """Rename the ``kafka`` source's columns to the landed-record layout."""
    return df.select(
        F.col("topic"), F.col("partition").alias("part_id"), F.col("offset").alias("pos"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("ts"))


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    path_glob: str | None = None) -> DataFrame:
    """Landed records as a stream with an explicit schema."""
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(path)


def flag_undecodable(df: DataFrame) -> DataFrame:
    """Deduplicated records with ``bad_key``, ``bad_value`` and ``quarantined``.

    A byte string is bad when it is not well-formed UTF-8; null and empty
    are valid.
    """
    return (dedup_records(df)
            .withColumn("bad_key", F.coalesce(~is_valid_utf8("msg_key"), F.lit(False)))
            .withColumn("bad_value", F.coalesce(~is_valid_utf8("msg_value"), F.lit(False)))
            .withColumn("quarantined", F.col("bad_key") | F.col("bad_value")))


def read_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                       group_id: str | None = None,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of the listed topics from a broker (Spark's ``kafka`` source),
    from the earliest offset, in the landed-record layout."""
    reader = spark.readStream.format("kafka").options(
        **broker_options(bootstrap_servers, topics, group_id))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_broker_frame(reader.load())


def log_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` as a stream of records: a landing folder path, or a
    streaming DataFrame already in the landed-record layout (for example
    ``read_broker_stream``)."""
    if isinstance(source, DataFrame):
        return source.select(*[F.col(c) for c in ("topic", "part_id", "pos", "msg_key",
                                                 "msg_value", "ts")])
    return read_log_stream(spark, source, max_files_per_trigger)


def quarantine_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated records into (clean, quarantined) views.

    To store both, write ``flag_undecodable(df)`` once partitioned by
    ``quarantined`` rather than each view separately.
    """
    flagged = flag_undecodable(df)
    clean = flagged.where(~F.col("quarantined")).drop("bad_key", "bad_value", "quarantined")
    return clean, flagged.where(F.col("quarantined")).drop("quarantined")


def dropped_deliveries(df: DataFrame) -> DataFrame:
    """Per topic, how many deliveries were copies of an earlier one."""
    return (df.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("part_id", "pos").alias("records"))
            .select("topic", (F.col("deliveries") - F.col("records")).alias("dropped")))

