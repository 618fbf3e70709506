"""Error incidents from a live stream of broker records, exact under any
batch cuts, late records and replays.

Records of one source may arrive in any order across micro-batches, so an
incident is only final once every line up to its closing normal line has
arrived.  The job therefore keeps two stores, both laid out by a hash of the
source (``bucket``) and by ranges of positions (``span``):

* ``records`` - the non-blank lines with their class, and the text of those
  that incidents can hold;
* ``incidents`` - the incident documents that follow from them, closed and
  open.

Right after a normal line no incident is open.  What a micro-batch can change
hence lies between the last normal line before its lines and the first one
after them.  An index with one row per source and span (``spans``) knows each
span's first and last normal line, so these two are found without a search.
The lines between them are assembled anew, and only the spans are rewritten
that hold an incident between them, before or after.

Nothing is overwritten that a batch reads or a reader sees.  A span's
documents have two versions, 0 and 1, of which the index names the current one;
a batch writes the other.  The index itself alternates in the same way, and a
batch is published last, by the name of an empty folder.  So a batch that is
repeated after a stop at any moment starts from the same state and writes the
same result, and the store never takes more than twice the room of its
documents.  A reader that outlasts a whole batch must start again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.text import DEFAULT_TAG, classify_line, decode_utf8
from logloom.operators import incidents as I
from logloom.sinks.spans import SpanStore, bucket_of
from logloom.sources.broker import log_stream
from logloom.sources.relational import read_mark, write_mark
from logloom.sources.tables import list_numbered
from logloom.streaming.counts import unique_records
from logloom.streaming.runner import StreamPaths, read_batches, start_stream

KEYS = ("topic", "part_id")
LINE_SCHEMA = "topic string, part_id int, pos bigint, ts timestamp, line string, cls string"
DOCUMENT_SCHEMA = ("incident_id string, topic string, part_id int, start_pos bigint, end_pos bigint, n_lines bigint, closed boolean, "
                   "content string, brief string, log_time string, opened_at timestamp, first_line string, close_pos bigint, closed_at timestamp")
COUNT_SCHEMA = "topic string, n_closed bigint, n_lines bigint"
#: One row per source and span: its normal lines at both ends, its latest record, and the current version of the bucket's documents there.
SPAN_SCHEMA = ("bucket int, topic string, part_id int, span long, first_normal long, last_normal long, latest timestamp, version int")
#: Incidents that are open, of which a source has one at most.
OPEN_SCHEMA = "topic string, part_id int, start_pos bigint, opened_at timestamp, first_line string, closed_at timestamp"
ALERT_SCHEMA = f"{OPEN_SCHEMA}, raised boolean"
STEP_SCHEMA = "topic string, part_id int, step long, first_pos long"

#: Length of a step of broker time, in seconds.
STEP_S = 600
ALERT_AFTER_S = 3600
#: Steps that one task writes, about: a small batch leaves one file, a large one is written by many tasks.
STEPS_PER_FILE = 1 << 18


@dataclass(frozen=True)
class CaptureState:
    """What a published batch left behind."""

    spans: DataFrame
    open: DataFrame

    @staticmethod
    def read(spark: SparkSession, paths: StreamPaths, batch_id: int | None) -> CaptureState:
        """The state after ``batch_id``, or an empty one."""
        tables = []
        for name, schema in (("spans", SPAN_SCHEMA), ("open", OPEN_SCHEMA)):
            empty = spark.createDataFrame([], schema)
            tables.append(empty if batch_id is None else spark.read.schema(schema).parquet(paths.slot_output(name, batch_id)))
        return CaptureState(*tables)


def _stores(spark: SparkSession, paths: StreamPaths) -> tuple[SpanStore, SpanStore]:
    return (SpanStore(spark, paths.output("records"), LINE_SCHEMA),
            SpanStore(spark, paths.output("incidents"), DOCUMENT_SCHEMA))


def _affected(records: SpanStore, touched: DataFrame, spans: DataFrame, span_bits: int) -> DataFrame:
    """What a batch can change: for each source and span concerned, the normal lines ``after`` and ``until`` around it.

    A bound is null where there is no such line.  ``touched`` has the first and
    the last line ``lo`` and ``hi`` that the batch brought to a source's span.
    """
    along = Window.partitionBy(*KEYS).orderBy("span")
    ranked = spans.withColumn("rank", F.row_number().over(along))
    before = F.max(F.when(F.col("last_normal").isNotNull(), F.struct("last_normal", "rank"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    beyond = F.min(F.when(F.col("first_normal").isNotNull(), F.struct("first_normal", "rank"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    n_spans = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    ranked = ranked.select(*KEYS, "bucket", "span", "rank", before.alias("before"), beyond.alias("beyond"), n_spans.alias("n_spans")).checkpoint()

    own = [(r[0], r[1]) for r in touched.select("bucket", "span").distinct().collect()]
    normal = _with_span(records.read_all_batches(own), "pos", span_bits).where("cls = 'N'").select(*KEYS, "span", F.col("pos").alias("n"))
    near = touched.join(normal, [*KEYS, "span"], "left").groupBy(*KEYS, "span").agg(
        F.max(F.when(F.col("n") < F.col("lo"), F.col("n"))).alias("low"), F.min(F.when(F.col("n") > F.col("hi"), F.col("n"))).alias("high"))
    windows = near.join(ranked, [*KEYS, "span"]).select(
        *KEYS, F.coalesce("low", "before.last_normal").alias("after"), F.coalesce("high", "beyond.first_normal").alias("until"),
        F.when(F.col("low").isNotNull(), F.col("rank")).otherwise(F.coalesce("before.rank", F.lit(1))).alias("first"),
        F.when(F.col("high").isNotNull(), F.col("rank")).otherwise(F.coalesce("beyond.rank", "n_spans")).alias("last")).distinct()
    # Spans are counted by rank, so that gaps between positions cost nothing.
    each = windows.select(*KEYS, "after", "until", F.explode(F.sequence("first", "last")).alias("rank"))
    return each.join(ranked.select(*KEYS, "rank", "bucket", "span"), [*KEYS, "rank"]).drop("rank").checkpoint()


def _inside(position: str) -> Column:
    """Whether a row ``r`` lies between the normal lines of an affected span ``w``; the one after it belongs to it."""
    at = F.col(f"r.{position}")
    low = F.col("w.after").isNull() | (at > F.col("w.after"))
    high = F.col("w.until").isNull() | (at <= F.col("w.until"))
    same = [F.col(f"w.{name}") == F.col(f"r.{name}") for name in (*KEYS, "span")]
    return same[0] & same[1] & same[2] & low & high


def lasts_longer(latest: Column, after_s: int) -> Column:
    """Whether an incident lasts longer than ``after_s``; an open one lasts until ``latest``."""
    return F.unix_micros(F.coalesce("closed_at", latest)) - F.unix_micros("opened_at") > after_s * 1_000_000


def _latest(spans: DataFrame) -> Column:
    return F.lit(spans.agg(F.max("latest")).first()[0]).cast("timestamp")


def capture_incidents(spark: SparkSession, source, paths: StreamPaths,
                      tag: str = DEFAULT_TAG, chunk_bits: int = 16, span_bits: int = 20,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None, publish_counts: bool = True,
                      alert_after_s: int = ALERT_AFTER_S) -> StreamingQuery:
    """Start the incident capture stream over landed broker records.

    A span holds ``2**span_bits`` positions.  With ``publish_counts`` every
    batch also writes the current closed incidents per topic to
    ``counts/batch=N``: the counts before it, less those of the spans it
    rewrites, plus what these hold afterwards.

    Each batch writes to ``alerts/batch=N`` the incidents that by now last
    longer than ``alert_after_s`` and did not before (``raised``), and those
    of which later records showed that they did not (not ``raised``).  An open
    incident lasts until the latest record of any source, so an alert doesn't
    wait for its own source.
    """
    decoded = decode_utf8("msg_value")
    cls = classify_line(decoded, tag)
    # The text of blank and normal lines is dropped before replays are looked for.
    lines = (log_stream(spark, source, max_files_per_trigger)
             .select("topic", "part_id", "pos", "ts", cls.alias("cls"),
                     F.when(cls.isin("E", "O"), decoded).alias("line")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records, documents = _stores(session, paths)
        state = CaptureState.read(session, paths, batch_id - 1 if batch_id else None)
        batch.persist()
        try:
            placed = batch.withColumn("bucket", bucket_of(KEYS)).withColumn("span", F.shiftright("pos", span_bits))
            visible, normal = F.when(F.col("cls") != "B", F.col("pos")), F.when(F.col("cls") == "N", F.col("pos"))
            touched = (placed.groupBy("bucket", *KEYS, "span")
                       .agg(F.min(visible).alias("lo"), F.max(visible).alias("hi"), F.min(normal).alias("first_normal"),
                            F.max(normal).alias("last_normal"), F.max("ts").alias("latest")).checkpoint())
            step = F.ceil(F.unix_micros("ts") / F.lit(STEP_S * 1_000_000)).alias("step")
            steps = batch.groupBy(*KEYS, step).agg(F.min("pos").alias("first_pos")).checkpoint()
            (steps.coalesce(1 + steps.count() // STEPS_PER_FILE)
             .write.mode("overwrite").parquet(paths.batch_output("steps", batch_id)))
            # A busy source is written by as many tasks as it has chunks of positions, and a bucket by as many as it has sources.
            records.write(placed.where("cls <> 'B'").repartition(*KEYS, "span", F.shiftright("pos", chunk_bits)), batch_id)
        finally:
            batch.unpersist()

        spans = (state.spans.unionByName(touched.drop("lo", "hi"), allowMissingColumns=True).groupBy("bucket", *KEYS, "span")
                 .agg(F.min("first_normal").alias("first_normal"), F.max("last_normal").alias("last_normal"),
                      F.max("latest").alias("latest"), F.max("version").alias("version")).checkpoint())
        # One row per source and span goes to every task, so that lines and documents needn't meet by span.
        affected = F.broadcast(_affected(records, touched.where("lo is not null"), spans, span_bits))
        current = {(r[0], r[1]): r[2] for r in spans.join(affected, ["bucket", "span"], "left_semi")
                   .groupBy("bucket", "span").agg(F.max("version")).collect()}
        between = _with_span(records.read_all_batches(list(current)), "pos", span_bits).alias("r").join(affected.alias("w"), _inside("pos"), "left_semi")
        opening = F.when(F.col("cls") == "E", F.col("line"))
        found = I.assemble_incidents(between.withColumn("opening", opening), keys=KEYS, order="pos", cls="cls", chunk_bits=chunk_bits,
                                     carry=("ts", "opening"), carry_close=("pos", "ts"))
        fresh = _with_span(I.with_incident_id(I.summarize_incidents(found)).withColumnsRenamed(
            {"first_ts": "opened_at", "first_opening": "first_line", "close_ts": "closed_at"}), "start_pos", span_bits).persist()
        try:
            held = _with_span(documents.read_versions([(*part, version) for part, version in current.items() if version is not None]), "start_pos", span_bits)
            stale = held.alias("r").join(affected.alias("w"), _inside("start_pos"), "left_semi")
            places = ["bucket", "span"]
            changed = [(r[0], r[1]) for r in fresh.withColumn("bucket", bucket_of(KEYS)).select(*places)
                       .union(stale.withColumn("bucket", bucket_of(KEYS)).select(*places)).distinct().collect()]
            before = documents.read_versions([(*part, current[part]) for part in changed if current[part] is not None])
            written = [(*part, 1 - (current[part] or 0)) for part in changed]
            if changed:
                kept = _with_span(before, "start_pos", span_bits).alias("r").join(affected.alias("w"), _inside("start_pos"), "left_anti")
                documents.replace(kept.unionByName(fresh).withColumn("bucket", bucket_of(KEYS)), written, chunk_bits)

            open_columns = state.open.columns
            still_open = _with_span(state.open, "start_pos", span_bits).alias("r").join(affected.alias("w"), _inside("start_pos"), "left_anti")
            now = still_open.select(*open_columns).union(fresh.select(*open_columns))
            earlier = still_open.select(*open_columns).union(stale.select(*open_columns))
            lasting = now.where(lasts_longer(_latest(spans), alert_after_s))
            lasted = earlier.where(lasts_longer(_latest(state.spans), alert_after_s))
            key = [*KEYS, "start_pos"]
            (lasting.join(lasted, key, "left_anti").withColumn("raised", F.lit(True))
             .union(lasted.join(lasting, key, "left_anti").withColumn("raised", F.lit(False)))
             .write.mode("overwrite").parquet(paths.batch_output("alerts", batch_id)))
            unclosed = still_open.select(*open_columns).union(fresh.where(~F.col("closed")).select(*open_columns))
            # Only open incidents, one per source at most, meet in one task; all others stay where they are.
            unclosed.repartition(1).write.mode("overwrite").parquet(paths.slot_output("open", batch_id))
        finally:
            fresh.unpersist()

        if publish_counts:
            after = documents.read_versions(written)
            past = [b for b in list_numbered(session, paths.output("counts"), "batch") if b < batch_id]
            total = closed_counts(after).unionByName(
                closed_counts(before).select("topic", (-F.col("n_closed")).alias("n_closed"), (-F.col("n_lines")).alias("n_lines")))
            if past:
                total = total.unionByName(session.read.schema(COUNT_SCHEMA).parquet(paths.batch_output("counts", past[-1])))
            (total.groupBy("topic").agg(F.sum("n_closed").alias("n_closed"), F.sum("n_lines").alias("n_lines"))
             .where("n_closed > 0").write.mode("overwrite").parquet(paths.batch_output("counts", batch_id)))
        versions = session.createDataFrame(written, "bucket int, span long, written int")
        (spans.join(versions, ["bucket", "span"], "left").withColumn("version", F.coalesce("written", "version"))
         .select(*state.spans.columns).coalesce(1).write.mode("overwrite").parquet(paths.slot_output("spans", batch_id)))
        write_mark(session, paths.output("published"), batch_id)

    return start_stream(unique_records(lines), handle, paths, trigger)


def _with_span(rows: DataFrame, position: str, span_bits: int) -> DataFrame:
    return rows.withColumn("span", F.shiftright(position, span_bits))


def current_state(spark: SparkSession, paths: StreamPaths) -> CaptureState:
    """The state after the last published batch."""
    return CaptureState.read(spark, paths, read_mark(spark, paths.output("published")))


def current_documents(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The incident documents, closed and open, as of the last published batch."""
    _, documents = _stores(spark, paths)
    parts = current_state(spark, paths).spans.where("version is not null").select("bucket", "span", "version").distinct()
    return documents.read_versions([tuple(r) for r in parts.collect()])


def closed_documents(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Closed incidents as stored: id, source, place, text, brief and time."""
    return current_documents(spark, paths).where("closed").select(
        "incident_id", *KEYS, "start_pos", "end_pos", "n_lines", "content", "brief", "log_time")


def closed_counts(documents: DataFrame) -> DataFrame:
    """Closed incidents and their lines per topic."""
    return (documents.where("closed").groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_closed"), F.sum("n_lines").cast("bigint").alias("n_lines")))


def lasting_incidents(spark: SparkSession, paths: StreamPaths, alert_after_s: int = ALERT_AFTER_S) -> DataFrame:
    """One row per incident that lasts longer than ``alert_after_s`` by all records so far."""
    latest = _latest(current_state(spark, paths).spans)
    return current_documents(spark, paths).where(lasts_longer(latest, alert_after_s)).select(
        *KEYS, "start_pos", "opened_at", "closed_at", "first_line")


def incident_bursts(spark: SparkSession, paths: StreamPaths, delay_s: int = 6 * 3600) -> DataFrame:
    """Closed incidents and their lines per topic and step of time in which they began.

    The watermark of a source advances in the order of its positions: at a
    line it is the latest time of any record up to there.  An incident whose
    step had ended more than ``delay_s`` before the watermark at its closing line
    is late; it counts in its topic's row without a ``window_start``.  Since this
    depends on positions only, batches and landing order don't matter.

    For every source and step the job keeps the first position at which that
    step was reached, which is all that tells late incidents from others.
    """
    if delay_s % STEP_S:
        raise ValueError(f"the delay must be a multiple of {STEP_S} seconds")
    steps = (read_batches(spark, paths.output("steps"), STEP_SCHEMA).groupBy(*KEYS, "step").agg(F.min("first_pos").alias("first_pos")))
    # A later step may be reached before an earlier one.
    reached = steps.withColumn("late_from", F.min("first_pos").over(Window.partitionBy(*KEYS).orderBy(F.desc("step"))))
    closed = current_documents(spark, paths).where("closed").select(
        *KEYS, "close_pos", "n_lines", F.floor(F.unix_micros("opened_at") / F.lit(STEP_S * 1_000_000)).alias("window"))
    # The first step after the window's end and the delay; if no record fell into it, the next that was reached.
    after = F.col("window") + 2 + delay_s // STEP_S
    asked = closed.select(*KEYS, after.alias("step")).distinct().withColumn("late_from", F.lit(None).cast("long"))
    order = Window.partitionBy(*KEYS).orderBy(F.desc("step"), F.col("late_from").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = (reached.select(*KEYS, "step", "late_from").withColumn("asked", F.lit(False)).union(asked.withColumn("asked", F.lit(True)))
             .withColumn("late_from", F.min("late_from").over(order)).where("asked").drop("asked"))
    late = F.coalesce(F.col("close_pos") >= F.col("late_from"), F.lit(False))
    start = F.when(~late, F.timestamp_micros(F.col("window") * STEP_S * 1_000_000))
    return (closed.withColumn("step", after).join(known, [*KEYS, "step"]).groupBy("topic", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_incidents"), F.sum("n_lines").alias("n_lines")))
