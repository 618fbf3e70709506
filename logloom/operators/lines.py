"""Per-line filters, parsing and health counts over decoded log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import (
    DEFAULT_ERROR_MARKER,
    DEFAULT_TAG,
    classify_line,
    is_blank,
    is_error_line,
    is_normal_line,
    parse_log_line,
)

# A maximal run of ASCII letters and digits holding at least one digit.  The
# look-behind anchors the match at the start of a run and the possessive
# quantifiers keep the scan linear on long runs.
ID_RUN = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def drop_blank_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line has visible content."""
    return df.where(~is_blank(line))


def error_lines(df: DataFrame, line: str = "line",
                marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Rows whose line contains the error marker (case-sensitive)."""
    return df.where(is_error_line(line, marker))


def normal_lines(df: DataFrame, line: str = "line", tag: str = DEFAULT_TAG,
                 error_marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Rows whose line carries the tag and '@@' but no error marker."""
    return df.where(is_normal_line(line, tag, error_marker))


def parse_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``log_date``, ``log_time``, ``is_error`` and ``content``."""
    parsed = parse_log_line(line)
    return df.select("*", parsed.alias("_p")).select(
        *[c for c in df.columns], "_p.log_date", "_p.log_time", "_p.is_error", "_p.content")


def line_class_counts(df: DataFrame, by=("topic", "part_id"), line: str = "line",
                      tag: str = DEFAULT_TAG) -> DataFrame:
    """Blank, error, normal and other lines per group, with the total."""
    return class_counts(df.select(*by, classify_line(line, tag).alias("cls")), by)


def class_counts(df: DataFrame, by=("topic", "part_id"), cls: str = "cls") -> DataFrame:
    """Counts per group of the line classes in column ``cls`` (B, E, N, O)."""
    return (df.select(*by, F.col(cls).alias("_c")).groupBy(*by).agg(
        F.count(F.when(F.col("_c") == "B", 1)).alias("blank"),
        F.count(F.when(F.col("_c") == "E", 1)).alias("error"),
        F.count(F.when(F.col("_c") == "N", 1)).alias("normal"),
        F.count(F.when(F.col("_c") == "O", 1)).alias("other"),
        F.count(F.lit(1)).alias("total")))


def error_signature(line: str = "line", marker: str = DEFAULT_ERROR_MARKER):
    """The line from its first error marker, cut at the first line break,
    with every letter-and-digit run that holds a digit replaced by '#'."""
    col = F.col(line)
    tail = F.substr(col, F.instr(col, marker))
    first_line = F.regexp_extract(tail, "^[^\\r\\n]*", 0)
    return F.regexp_replace(first_line, ID_RUN, "#")


def error_signature_counts(df: DataFrame, line: str = "line", key: str = "msg_key",
                           marker: str = DEFAULT_ERROR_MARKER) -> DataFrame:
    """Error lines per masked signature, with the distinct producer keys."""
    return (df.where(is_error_line(line, marker))
            .select(error_signature(line, marker).alias("signature"), key)
            .groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("n_keys")))


def top_signatures(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent signatures, ties by signature, ranked 1..k.

    ``orderBy`` + ``limit`` plans as a per-partition top-k and a merge of k
    rows per partition, so no partition is sorted in full.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("signature").asc()).limit(k)
    return top.select(
        F.row_number().over(
            Window.orderBy(F.col("n").desc(), F.col("signature").asc())).cast("int").alias("rank"),
        "signature", "n")
