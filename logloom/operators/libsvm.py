"""LIBSVM text lines: ``label index:value index:value ...``.

Lines are trimmed of characters up to U+0020 and split on runs of spaces or
tabs.  Every line gets a parse outcome, tested in this order:

``empty``, ``comment`` (starts with '#'), ``bad_label`` (first token not a
decimal number), ``bad_pair`` (a later token not ``integer:number``),
``bad_index`` (an index below 1), ``unsorted`` (indices not strictly
ascending), ``bad_value`` (a negative, NaN or infinite value), ``ok``.

Indices stay 1-based here; ``libsvm_rows`` shifts them to 0-based as Spark's
``libsvm`` reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import DECIMAL_RE
from logloom.functions.text import trim_control

SPACE_OR_TAB_RUN = "[ \\t]+"
# 'integer:number', where the number may also be NaN or (signed) Infinity.
PAIR_RE = "^[+-]?[0-9]+:([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\z"

REASONS = ("empty", "comment", "bad_label", "bad_pair", "bad_index", "unsorted", "bad_value", "ok")


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def parse_svm_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason``, ``label``, ``indices`` (1-based, bigint), ``values``.

    Also ``finite`` (every value finite, negatives allowed), used by readers
    that accept negative values.  Label and arrays are set whenever all
    tokens follow the grammar (reasons ``bad_index`` onwards).

    Each intermediate array is its own column, so the optimizer computes
    every split and regular expression once per line.
    """
    cols = df.columns
    n = F.size("_idx")
    head = F.greatest(n - 1, F.lit(0))
    staged = (df
              .withColumn("_t", trim_control(F.col(line)))
              .withColumn("_tok", F.split("_t", SPACE_OR_TAB_RUN))
              .withColumn("_pairs", F.slice("_tok", 2, F.greatest(F.size("_tok") - 1, F.lit(0))))
              .withColumn("_label_ok", F.get("_tok", 0).rlike(DECIMAL_RE))
              .withColumn("_pairs_ok", F.forall("_pairs", lambda p: p.rlike(PAIR_RE)))
              .withColumn("_idx", F.transform(
                  "_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("bigint")))
              .withColumn("_vals", F.transform(
                  "_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double"))))
    ascending = F.forall(F.zip_with(F.slice("_idx", 2, head), F.slice("_idx", 1, head),
                                    lambda a, b: a > b), lambda x: x)
    t = F.col("_t")
    reason = (F.when(t.isNull() | (t == ""), "empty")
              .when(t.startswith("#"), "comment")
              .when(~F.col("_label_ok"), "bad_label")
              .when(~F.col("_pairs_ok"), "bad_pair")
              .when(F.exists("_idx", lambda i: i.isNull() | (i < 1)), "bad_index")
              .when(~ascending, "unsorted")
              .when(F.exists("_vals", lambda v: (v < 0) | ~_finite(v)), "bad_value")
              .otherwise("ok"))
    staged = staged.withColumn("reason", reason)
    g = F.col("reason").isin("bad_index", "unsorted", "bad_value", "ok")
    return staged.select(
        *cols, "reason",
        F.when(g, F.get("_tok", 0).try_cast("double")).alias("label"),
        F.when(g, F.col("_idx")).alias("indices"),
        F.when(g, F.col("_vals")).alias("values"),
        F.when(g, F.forall("_vals", _finite)).alias("finite"))


def reason_counts(parsed: DataFrame) -> DataFrame:
    """Lines per parse outcome."""
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Lines a multinomial model accepts: grammar ok, values finite and >= 0."""
    return parsed.where(F.col("reason") == "ok")


def libsvm_rows(parsed: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Rows of a LIBSVM reader: label, size, 0-based indices, values, ok.

    Empty and comment lines give no row.  A line is ok when its tokens follow
    the grammar, indices are >= 1 and strictly ascending, and values finite
    (negative values allowed).  ``size`` is the largest index over ok lines,
    computed once as a scalar.
    """
    rows = parsed.where(~F.col("reason").isin("empty", "comment"))
    ok = F.coalesce(F.col("reason").isin("ok", "bad_value") & F.col("finite"), F.lit(False))
    rows = rows.withColumn("ok", ok)
    size = rows.where("ok").select(F.max(F.array_max("indices"))).first()[0]
    size = int(size) if size is not None else 0
    return rows.select(
        id_col,
        F.when(F.col("ok"), F.col("label")).alias("label"),
        F.lit(size).cast("int").alias("size"),
        F.when(F.col("ok"), F.transform("indices", lambda i: (i - 1).cast("int"))).alias(
            "feature_indices"),
        F.when(F.col("ok"), F.col("values")).alias("feature_values"),
        F.col("ok"))
