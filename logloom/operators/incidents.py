"""Multi-line error incidents.

An *incident* starts at an error line (E) when none is open, takes every
following error or other line (E, O), and closes just before the next normal
line (N).  Blank lines (B) are ignored.  Lines are ordered within one source
(``keys``, e.g. topic and broker partition) by an integer ``order`` column.
Regular-expression form: ``E [EOB]* N``.

The scan is stateful, but its state right after an N line is always "idle".
That makes it splittable:

* Rows are grouped into *chunks* of ``2**chunk_bits`` consecutive order
  values (a chunk of a deduplicated source holds at most that many rows, so
  no window partition grows with the data, even for a source holding most
  of it).  A window per chunk gives each row ``ln``, the last N line before
  it in the chunk, and ``le``, the last E line at or before it.
* Rows after the chunk's first N line are settled inside the chunk: a non-N
  row is in an incident exactly when ``le > ln``, and the incident is
  identified by ``ln`` (the last N before it).
* Rows up to the chunk's first N line (the *head*) continue whatever was open
  when the chunk began.  Their partial incident is kept in two forms - all
  head lines (an incident was open) and the lines from the head's first E
  (none was open) - and the right one is chosen once the last N and E lines
  of all earlier chunks are known.  Those come from a window over a table
  with one row per chunk.

Every group's lines are concatenated into a partial string inside its chunk;
only the partial pieces are shuffled to build an incident, so a long
incident is assembled from pre-aggregated pieces.  Callers that need only the
start of the text, or none, say so, and the rest is dropped before any shuffle.

Plan: one shuffle on (keys, chunk) for the chunk window and the piece
aggregate; the pieces are checkpointed (they feed two branches, and the
checkpoint keeps the large input from being read twice), then a small window
over one row per chunk, a join of one head piece per chunk, and a shuffle of
the pieces by incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import (
    DEFAULT_ERROR_MARKER,
    DEFAULT_NORMAL_MARKER,
    DEFAULT_TAG,
    classify_line,
    trim_control,
)
from logloom.session import shared_dir

BRIEF_CHARS = 100
TEXT_FORMS = ("full", "start", "none")


def _joined(parts, separator: str):
    """Concatenate the ``v`` fields of structs sorted by their ``k``."""
    return F.array_join(F.transform(F.array_sort(parts), lambda x: x["v"]), separator)


def assemble_incidents(df: DataFrame, keys: Sequence[str] = ("topic", "part_id"),
                       order: str = "pos", line: str = "line", tie: str | None = None,
                       tag: str = DEFAULT_TAG, error_marker: str = DEFAULT_ERROR_MARKER,
                       normal_marker: str = DEFAULT_NORMAL_MARKER, separator: str = "",
                       carry: Sequence[str] = (), chunk_bits: int = 16,
                       null_keys: bool = False, cls: str | None = None,
                       carry_last: Sequence[str] = (), carry_close: Sequence[str] = (),
                       text: str = "full") -> DataFrame:
    """One row per incident per source, closed or still open.

    ``df`` holds ``keys``, the integer ``order`` column and ``line``; rows
    are expected to be unique per (keys, order) unless ``tie`` names a column
    that orders rows sharing an order value (nulls first).  ``carry`` columns
    are taken from the line that opened the incident, as ``first_<name>``,
    and ``carry_last`` columns from its last line, as ``last_<name>``;
    ``carry_close`` columns come from the normal line that closed it, as
    ``close_<name>``, and are null while it is open.
    Set ``null_keys`` when a key column may be null (null is then a source
    of its own).  ``cls`` names a column already holding each line's class
    (B, E, N, O); the text of N lines is then not needed and may be null.

    Output: keys, start_pos, end_pos, n_lines, closed, text columns and carried
    columns.  ``start_pos``/``end_pos`` are order values of the first and
    last line of the incident.  ``text`` says what is kept of its lines,
    joined with ``separator`` in order: ``full`` gives ``content``, ``start``
    gives its first characters as ``brief`` and its length as ``chars``, and
    ``none`` reads no text at all once lines are classified.
    """
    if text not in TEXT_FORMS:
        raise ValueError(f"text must be one of {TEXT_FORMS}")
    keys = list(keys)
    okey = F.struct(F.col(order).alias("o"), F.col(tie).alias("t")) if tie else F.col(order)
    given = [cls] if cls else []
    classes = (F.col(cls) if cls else classify_line(F.col(line), tag, error_marker, normal_marker))
    carried = [c for c in dict.fromkeys([*carry, *carry_last, *carry_close]) if c != order]
    part = {"full": F.col(line), "start": F.substring(F.col(line), 1, BRIEF_CHARS)}.get(text)
    texts = [part.alias("_part")] if part is not None else []
    if text == "start":
        texts.append(F.length(line).alias("_chars"))
    lines = (df.select(*keys, order, line, *([tie] if tie and tie != line else []), *carried,
                       *given)
             .withColumn("_cls", classes)
             .where(F.col("_cls") != "B")
             .select(*keys, order, *carried, "_cls", okey.alias("_ok"),
                     F.shiftright(F.col(order), chunk_bits).alias("_chunk"), *texts)
             .repartition(*keys, "_chunk"))

    is_n = F.col("_cls") == "N"
    is_e = F.col("_cls") == "E"
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_ok")
    whole = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = lines.select(
        "*",
        F.max(F.when(is_n, F.col("_ok"))).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_ln"),
        F.max(F.when(is_e, F.col("_ok"))).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_le"),
        F.max(F.when(is_n, F.col("_ok"))).over(whole).alias("_cn"),
        F.max(F.when(is_e, F.col("_ok"))).over(whole).alias("_ce"))

    head = F.col("_ln").isNull()
    settled = F.col("_le").isNotNull() & (F.col("_le") > F.col("_ln"))
    # Head rows are all kept (their fate depends on earlier chunks); other
    # rows only when they belong to an incident or close one.
    kept = scanned.where(head | settled)
    member = ~is_n
    from_e = member & F.col("_le").isNotNull()
    aggs = [
        F.min(F.when(member, F.col(order))).alias("_a_start"),
        F.max(F.when(member, F.col(order))).alias("_end"),
        F.count(F.when(member, 1)).alias("_a_n"),
        F.min(F.when(from_e, F.col(order))).alias("_e_start"),
        F.count(F.when(from_e, 1)).alias("_e_n"),
        F.max(is_n).alias("_closed"),
        F.max("_cn").alias("_cn"),
        F.max("_ce").alias("_ce"),
    ]
    for c in carry:
        aggs.append(F.min_by(F.col(c), F.when(member, F.col("_ok"))).alias(f"_a_{c}"))
        aggs.append(F.min_by(F.col(c), F.when(from_e, F.col("_ok"))).alias(f"_e_{c}"))
    for c in carry_last:
        # The last member line is the same whichever head variant is chosen.
        aggs.append(F.max_by(F.col(c), F.when(member, F.col("_ok"))).alias(f"_z_{c}"))
    for c in carry_close:
        aggs.append(F.max(F.when(is_n, F.col(c))).alias(f"_x_{c}"))
    if text != "none":
        part = F.struct(F.col("_ok").alias("k"), F.col("_part").alias("v"), from_e.alias("e"))
        aggs.append(F.sort_array(F.collect_list(F.when(member, part))).alias("_parts"))
    if text == "start":
        aggs.append(F.sum(F.when(member, F.col("_chars") + len(separator))).alias("_a_chars"))
        aggs.append(F.sum(F.when(from_e, F.col("_chars") + len(separator))).alias("_e_chars"))
    # Grouping by (keys, chunk, ln) is satisfied by the (keys, chunk)
    # partitioning, so the pieces are built without another shuffle.
    pieces = kept.groupBy(*keys, "_chunk", F.col("_ln").alias("_seg")).agg(*aggs)
    if text != "none":
        # The lines from the first E line on end the text, so it is kept once with their place in it.
        before = F.filter("_parts", lambda x: ~x["e"])
        gap = F.when(F.size(before) > 0, len(separator)).otherwise(0)
        from_first = F.length(_joined(before, separator)) + gap + 1
        pieces = (pieces.withColumn("_text", _joined(F.col("_parts"), separator))
                  .withColumn("_e_at", from_first).drop("_parts"))
    shared_dir(df.sparkSession)  # the checkpoint lives in the shared folder
    pieces = pieces.checkpoint(eager=True)

    # One head piece per chunk carries the chunk's last N and E lines.
    heads = pieces.where(F.col("_seg").isNull())
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = heads.select(*keys, "_chunk",
                         F.max("_cn").over(earlier).alias("_pn"),
                         F.max("_ce").over(earlier).alias("_pe"))
    cond = [(heads[k].eqNullSafe(prior[k]) if null_keys else heads[k] == prior[k]) for k in keys]
    cond.append(heads["_chunk"] == prior["_chunk"])
    h = heads.join(prior, cond, "inner").select(heads["*"], prior["_pn"], prior["_pe"])
    was_open = F.col("_pe").isNotNull() & (F.col("_pn").isNull() | (F.col("_pe") > F.col("_pn")))
    # The head's N line closes an incident only if one is open by then.
    closes = F.col("_closed") & (was_open | (F.col("_e_n") > 0))
    head_pieces = h.select(
        *keys, "_chunk", F.col("_pn").alias("_seg"),
        F.when(was_open, F.col("_a_start")).otherwise(F.col("_e_start")).alias("_start"),
        "_end",
        F.when(was_open, F.col("_a_n")).otherwise(F.col("_e_n")).alias("_n"),
        closes.alias("_closed"),
        *([F.when(was_open, F.col("_text"))
           .otherwise(F.expr("substring(_text, _e_at)")).alias("_text")] if text != "none" else []),
        *([F.when(was_open, F.col("_a_chars")).otherwise(F.col("_e_chars")).alias("_chars")]
          if text == "start" else []),
        *[F.when(was_open, F.col(f"_a_{c}")).otherwise(F.col(f"_e_{c}")).alias(f"_c_{c}")
          for c in carry],
        *[F.col(f"_z_{c}") for c in carry_last],
        *[F.when(closes, F.col(f"_x_{c}")).alias(f"_x_{c}") for c in carry_close],
    )
    local_pieces = pieces.where(F.col("_seg").isNotNull()).select(
        *keys, "_chunk", "_seg", F.col("_a_start").alias("_start"), "_end",
        F.col("_a_n").alias("_n"), "_closed", *(["_text"] if text != "none" else []),
        *([F.col("_a_chars").alias("_chars")] if text == "start" else []),
        *[F.col(f"_a_{c}").alias(f"_c_{c}") for c in carry],
        *[F.col(f"_z_{c}") for c in carry_last], *[F.col(f"_x_{c}") for c in carry_close])
    # A piece without lines matters only when it closes an incident.
    all_pieces = head_pieces.unionByName(local_pieces).where((F.col("_n") > 0) | F.col("_closed"))

    has_lines = F.col("_n") > 0
    final = [
        F.min("_start").alias("start_pos"),
        F.max("_end").alias("end_pos"),
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.max("_closed").alias("closed"),
    ]
    if text != "none":
        first_chars = F.col("_text") if text == "full" else F.substring("_text", 1, BRIEF_CHARS)
        content = _joined(F.collect_list(F.when(has_lines, F.struct(
            F.col("_chunk").alias("k"), first_chars.alias("v")))), separator)
        final.append(content.alias("content") if text == "full"
                     else F.substring(content, 1, BRIEF_CHARS).alias("brief"))
    if text == "start":
        final.append((F.sum("_chars") - len(separator)).cast("bigint").alias("chars"))
    for c in carry:
        final.append(F.min_by(F.col(f"_c_{c}"), F.when(has_lines, F.col("_chunk")))
                     .alias(f"first_{c}"))
    for c in carry_last:
        final.append(F.max_by(F.col(f"_z_{c}"), F.when(has_lines, F.col("_chunk")))
                     .alias(f"last_{c}"))
    for c in carry_close:
        final.append(F.max(f"_x_{c}").alias(f"close_{c}"))
    return all_pieces.groupBy(*keys, "_seg").agg(*final).drop("_seg")


def summarize_incidents(df: DataFrame, brief_chars: int = BRIEF_CHARS) -> DataFrame:
    """Add ``brief`` (first characters of content), unless it is there, and ``log_time``.

    ``log_time`` is the second token of the brief, trimmed of characters up
    to U+0020 and split on single spaces (two spaces give ''); null when the
    brief has a single token.
    """
    if "brief" not in df.columns:
        df = df.withColumn("brief", F.substring(F.col("content"), 1, brief_chars))
    return (df.withColumn("log_time", F.get(F.split(trim_control(F.col("brief")), " "), 1)))


def with_incident_id(df: DataFrame, keys: Sequence[str] = ("topic", "part_id"),
                     start: str = "start_pos") -> DataFrame:
    """A stable id per incident key: SHA-256 of ``topic:part_id:start_pos``."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys] + [
        F.col(start).cast("string")]
    return df.withColumn("incident_id", F.sha2(F.concat_ws(":", *parts), 256))


def open_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents still waiting for a closing line."""
    return incidents.where(~F.col("closed"))


def incident_stats(incidents: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Closed/open counts, line totals, length and missing-time counts per group."""
    closed = F.col("closed")
    return (incidents.groupBy(*by).agg(
        F.count(F.when(closed, F.lit(1))).alias("n_closed"),
        F.count(F.when(~closed, F.lit(1))).alias("n_open"),
        F.coalesce(F.sum(F.when(closed, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.max(F.when(closed, F.col("n_lines"))).alias("max_lines"),
        F.avg(F.when(closed, F.col("chars"))).alias("avg_chars"),
        F.count(F.when(closed & F.col("log_time").isNull(), F.lit(1))).alias("no_time")))
