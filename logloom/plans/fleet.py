"""Jobs over the log lines of single hosts (table ``fleet_log``): failures that spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import classify_line
from logloom.operators import incidents as I
from logloom.operators.coincidence import close_pairs, more_than_chance
from logloom.operators.graph import connected_components
from logloom.session import shared_dir
from logloom.sources.tables import read_table

#: Incidents that begin at most so many seconds apart are taken to happen together.
TOGETHER_S = 60


def unique_lines(spark: SparkSession, root: str, *columns: Column) -> DataFrame:
    """One row per line of a host: ``host``, ``line_no``, ``at`` (microseconds), ``cls`` and columns made of these and ``line``."""
    # Copies of a line are equal, so what is made of them is too.
    lines = read_table(spark, root, "fleet_log").select("host", "line_no", F.unix_micros("ts").alias("at"), "line", classify_line("line").alias("cls"))
    return lines.select("host", "line_no", "at", "cls", *columns).distinct()


def incidents_of(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The incidents of ``unique_lines``, closed or open, without their text."""
    return I.assemble_incidents(lines.withColumn("line", F.lit(None).cast("string")), keys=("host",), order="line_no", cls="cls", carry=carry, text="none")


def host_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each host's incidents: ``host``, ``line_no`` and ``at`` of their first lines."""
    found = incidents_of(unique_lines(spark, root), carry=("at",))
    return found.select("host", F.col("start_pos").alias("line_no"), F.col("first_at").alias("at"))


def _together(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Incidents, those pairs of them that begin together, and the pairs of hosts for which that is more than chance."""
    shared_dir(spark)
    incidents = host_incidents(spark, root).checkpoint()
    first, last = read_table(spark, root, "fleet_log").agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    pairs = close_pairs(incidents, "host", "at", TOGETHER_S * 1_000_000, "line_no")
    length = 0 if first is None else (last - first) / 1e6
    return incidents, pairs, more_than_chance(incidents, pairs, "host", length, TOGETHER_S)


def incident_hosts_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of hosts whose incidents begin within a minute of each other more often than chance explains."""
    return _together(spark, root)[2]


def outage_origin_job(spark: SparkSession, root: str) -> DataFrame:
    """Outages that spread between hosts, with the host and line where each began.

    Incidents of two hosts that fail together (``incident_hosts_together``)
    are linked if they begin within a minute of each other; an outage is all
    that hangs together by such links.  Incidents without a link belong to none.
    """
    incidents, _, hosts = _together(spark, root)
    # Numbers that stay the same when a task runs again, as they are stored.
    numbered = incidents.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    pairs = close_pairs(numbered, "host", "at", TOGETHER_S * 1_000_000, "node")
    links = pairs.join(hosts.select("host_a", "host_b"), ["host_a", "host_b"], "left_semi").select("node_a", "node_b")
    first = F.min(F.struct("at", "host", "line_no"))
    return (numbered.join(connected_components(links), "node").groupBy("component")
            .agg(first.alias("first"), F.max("at").alias("last"), F.sort_array(F.collect_set("host")).alias("hosts"), F.count("*").alias("n_incidents"))
            .select(F.col("first.host").alias("first_host"), F.col("first.line_no").alias("first_line_no"), F.timestamp_micros("first.at").alias("start_ts"),
                    F.timestamp_micros("last").alias("last_ts"), "hosts", "n_incidents"))
