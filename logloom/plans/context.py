"""What led to an incident: the lines a host sent before it, and ordinary messages that announce one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import classify_line, decode_utf8
from logloom.operators import incidents as I
from logloom.operators.sequences import running
from logloom.plans import duck
from logloom.plans.fleet import incidents_of, unique_lines
from logloom.session import shared_dir
from logloom.sources.broker import RECORD_KEY, read_log_records, unique_projection

CONTEXT_LINES = 20
WARNING_S = 600


def incident_context_job(spark: SparkSession, root: str, lines: int = CONTEXT_LINES, chunk_s: int = 60) -> DataFrame:
    """Every incident with the last lines that its host sent before it, whatever the topic.

    A host is a producer key; its records are ordered by time, and those of
    equal time by topic, partition and position.  They are numbered in this
    order, ``chunk_s`` seconds at a time, so that no task gets a whole host.  An
    incident then asks for the numbers before that of its first line.
    """
    shared_dir(spark)
    line = decode_utf8("msg_value")
    records = unique_projection(read_log_records(spark, root), "ts", decode_utf8("msg_key").alias("msg_key"), line.alias("line"),
                                classify_line(line).alias("cls")).where("cls <> 'B'")
    found = I.assemble_incidents(records.select(*RECORD_KEY, "msg_key", "cls", F.lit(None).cast("string").alias("line")), cls="cls", carry=("msg_key",), text="none")
    found = found.select("topic", "part_id", "start_pos", F.col("first_msg_key").alias("msg_key")).checkpoint()

    sent = records.where("msg_key is not null").withColumn("chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_s * 1_000_000)))
    chunks = running(sent.groupBy("msg_key", "chunk").agg(F.count("*").alias("n")), ["msg_key"], "chunk", "n", "before")
    place = F.row_number().over(Window.partitionBy("msg_key", "chunk").orderBy("ts", *RECORD_KEY))
    numbered = sent.withColumn("place", place).join(chunks.select("msg_key", "chunk", "before"), ["msg_key", "chunk"]).withColumn(
        "place", F.col("place") + F.coalesce("before", F.lit(0)))

    starts = numbered.select("topic", "part_id", F.col("pos").alias("start_pos"), "msg_key", "place").join(found, ["topic", "part_id", "start_pos", "msg_key"], "left_semi")
    asked = starts.where("place > 1").select(*[c for c in starts.columns if c != "place"], F.explode(F.sequence(F.greatest(F.col("place") - lines, F.lit(1)), F.col("place") - 1)).alias("place"))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("place", "line"))), lambda x: x["line"])
    context = asked.join(numbered.select("msg_key", "place", "line"), ["msg_key", "place"]).groupBy("topic", "part_id", "start_pos").agg(texts.alias("context"))
    return found.join(context, ["topic", "part_id", "start_pos"], "left").withColumn("context", F.coalesce("context", F.array().cast("array<string>")))


def word_signature(line: str) -> Column:
    """The line's words without those that hold a digit, joined by single spaces."""
    return F.array_join(F.filter(F.split(line, "[ \\t\\r\\n]+"), lambda word: (word != "") & ~word.rlike("[0-9]")), " ")


def incident_warning_signs(spark: SparkSession, root: str, within_s: int = WARNING_S) -> DataFrame:
    """For each kind of ordinary line, how often an incident of its host begins soon after it, compared with all ordinary lines.

    Ordinary lines belong to no incident.  A line counts once if an incident
    begins later than the line and at most ``within_s`` seconds later.
    """
    shared_dir(spark)
    lines = unique_lines(spark, root, F.when(F.col("cls") != "B", word_signature("line")).alias("signature")).where("cls <> 'B'")
    incidents = incidents_of(lines, carry=("at",)).checkpoint()

    # Incidents of a host don't overlap, so a line is in one if any that began by then ends there or later.
    ends = incidents.select("host", F.col("start_pos").alias("line_no"), "end_pos")
    marked = running(lines.join(ends, ["host", "line_no"], "left"), ["host"], "line_no", "end_pos", "earlier", F.max)
    inside = F.coalesce(F.greatest("earlier", "end_pos") >= F.col("line_no"), F.lit(False))
    ordinary = marked.where(~inside).select("host", "at", "signature")

    # The next incident is either in the line's own stretch of time or the first one of the next stretch.
    stretch = F.floor(F.col("at") / F.lit(within_s * 1_000_000)).alias("stretch")
    begins = incidents.select("host", F.col("first_at").alias("at")).withColumn("begin", F.col("at"))
    first = begins.groupBy("host", stretch).agg(F.min("begin").alias("following")).withColumn("stretch", F.col("stretch") - 1)
    # Of equal times incidents come first, so that they aren't taken for later ones.
    later = Window.partitionBy("host", "stretch").orderBy("at", F.col("begin").isNull()).rowsBetween(1, Window.unboundedFollowing)
    timed = ordinary.withColumn("ordinary", F.lit(True)).unionByName(begins, allowMissingColumns=True).select("*", stretch).withColumn("next", F.min("begin").over(later))
    before = F.least("next", "following") <= F.col("at") + within_s * 1_000_000
    counts = (timed.where("ordinary").join(first, ["host", "stretch"], "left").groupBy("signature")
              .agg(F.count("*").alias("n_lines"), F.count(F.when(before, 1)).alias("n_before")).checkpoint())
    n_lines, n_before = counts.agg(F.sum("n_lines"), F.sum("n_before")).first()
    share = F.col("n_before") / F.col("n_lines")
    usual = n_before / n_lines if n_before else None
    return counts.select("signature", "n_lines", "n_before", share.alias("share"), (share / F.lit(usual).cast("double")).alias("lift"))


INCIDENT_CONTEXT_JOB_SQL = f"""WITH {duck.INCIDENTS},
sent AS (SELECT nb.topic, nb.part_id, nb.pos, list(line) OVER (PARTITION BY msg_key ORDER BY t.ts, nb.topic, nb.part_id, nb.pos
                ROWS BETWEEN {CONTEXT_LINES} PRECEDING AND 1 PRECEDING) AS context
         FROM nb JOIN (SELECT DISTINCT topic, part_id, pos, ts FROM log_records) t
           ON t.topic = nb.topic AND t.part_id = nb.part_id AND t.pos = nb.pos WHERE msg_key IS NOT NULL)
SELECT i.topic, i.part_id, start_pos, first_msg_key AS msg_key, coalesce(context, []) AS context
FROM incidents i LEFT JOIN sent s ON s.topic = i.topic AND s.part_id = i.part_id AND s.pos = i.start_pos"""

INCIDENT_WARNING_SIGNS_SQL = f"""WITH
l AS (SELECT DISTINCT host, line_no, ts, line, {duck.line_class('line')} AS c FROM fleet_log),
nb AS (SELECT * FROM l WHERE c <> 'B'),
seg AS (SELECT *, coalesce(count(*) FILTER (WHERE c = 'N') OVER (PARTITION BY host ORDER BY line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM nb),
st AS (SELECT *, min(line_no) FILTER (WHERE c = 'E') OVER (PARTITION BY host, s) AS start FROM seg),
b AS (SELECT host, ts FROM st WHERE line_no = start),
o AS (SELECT host, ts, array_to_string(list_filter(string_split_regex(line, '[ \\t\\r\\n]+'),
        lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]')), ' ') AS signature FROM st WHERE c = 'N' OR start IS NULL OR line_no < start),
m AS (SELECT o.host, o.ts, signature, EXISTS (SELECT 1 FROM b WHERE b.host = o.host AND b.ts > o.ts
        AND b.ts <= o.ts + INTERVAL 10 MINUTES) AS hit FROM o)
SELECT signature, count(*) AS n_lines, count(*) FILTER (WHERE hit) AS n_before, count(*) FILTER (WHERE hit) / count(*) AS share,
       count(*) FILTER (WHERE hit) / count(*) / nullif((SELECT avg(CAST(hit AS INT)) FROM m), 0) AS lift FROM m GROUP BY signature"""
