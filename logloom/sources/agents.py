"""Events pushed by log-shipping agents: a header map and a byte body.

Header names are matched case-insensitively and, when a name repeats, the
first occurrence in the map wins.  The map is read as its entry array, so
a map holding a repeated name (which Spark would refuse to build) is still
read as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import decode_utf8
from logloom.sources.tables import read_table

AGENT_EVENT_SCHEMA = "recv_time timestamp, headers map<string,string>, body binary"


def read_agent_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored agent events table."""
    return read_table(spark, root, "agent_events")


def header(name: str, entries: str = "entries") -> Column:
    """Value of the first header whose name equals ``name`` ignoring case.

    ``entries`` is the header map as an array of (key, value) structs.
    """
    hits = F.filter(F.col(entries), lambda e: F.lower(e["key"]) == name.lower())
    return F.get(hits, 0)["value"]


def as_long(text: Column) -> Column:
    """An integer header value as bigint; null when absent or not an integer."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("bigint"))


def body_line(body: str = "body") -> Column:
    """The body as UTF-8 text with one trailing LF or CRLF removed."""
    return F.regexp_replace(decode_utf8(body), "\\r?\\n\\z", "")


def with_entries(df: DataFrame) -> DataFrame:
    """Replace the header map by its entry array (order and repeats kept)."""
    return df.select("recv_time", F.map_entries("headers").alias("entries"), "body")


def unique_events(df: DataFrame) -> DataFrame:
    """One row per event: deliveries equal in every column collapse.

    Maps cannot be grouping keys, so rows are compared through the entry
    array; the partial aggregate combines copies before the shuffle.
    """
    return with_entries(df).distinct()


def event_digest(entries: str = "entries", body: str = "body") -> Column:
    """SHA-256 of an unambiguous encoding of the headers and body.

    With the receive time it identifies an event, so jobs that need only a
    few derived fields can deduplicate (receive time, digest, fields) and
    shuffle 40 bytes per event instead of its whole body.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(F.col(entries).alias("h"),
                                             F.base64(F.col(body)).alias("b"))), 256))


#: Milliseconds beyond this don't fit a timestamp, which counts microseconds.
MAX_MILLIS = (2**63 - 1) // 1000


def typed_events(df: DataFrame, keep=()) -> DataFrame:
    """recv_time, host, file, seq, sent_at (epoch-milliseconds header), line.

    ``df`` carries the header ``entries`` (see ``with_entries``); ``keep``
    names further columns to pass through.  A time header that no timestamp
    can hold gives null.
    """
    sent = as_long(header("timestamp"))
    return df.select(
        "recv_time", *keep,
        header("host").alias("host"),
        header("file").alias("file"),
        as_long(header("seq")).alias("seq"),
        F.when(sent.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(sent)).alias("sent_at"),
        body_line().alias("line"))
