"""Delimited numeric text to feature vectors.

A line is split on commas (no quoting rules), each cell trimmed of
characters up to U+0020, empty cells dropped so later cells shift left, and
each remaining cell read as a number (``functions.numbers``).  All of it is
higher-order array expressions, evaluated in the JVM per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import is_finite, read_number
from logloom.functions.text import CONTROL_AND_SPACE, trim_control

HEADER_MARKER = "Channel"


def is_header(line: str = "line", marker: str = HEADER_MARKER) -> Column:
    """A header line contains the marker anywhere (case-sensitive)."""
    return F.coalesce(F.col(line).contains(marker), F.lit(False))


def drop_header_lines(df: DataFrame, line: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line containing the marker, wherever it is in a file."""
    return df.where(~is_header(line, marker))


def vector_cells(line: Column) -> Column:
    """Comma-separated cells, trimmed, empty ones dropped."""
    cells = F.transform(F.split(line, ","), lambda c: F.btrim(c, F.lit(CONTROL_AND_SPACE)))
    return F.filter(cells, lambda c: c != "")


def parse_vector(line: Column) -> Column:
    """array<double>; a cell that is not a number gives null."""
    return F.transform(vector_cells(line), lambda c: read_number(c))


def vector_valid(features: Column, width: int) -> Column:
    """Exactly ``width`` values, all finite."""
    return F.coalesce(
        (F.size(features) == width) & F.forall(features, lambda x: is_finite(x)),
        F.lit(False))


def parse_vectors(df: DataFrame, line: str = "line", width: int = 8,
                  keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``keep`` columns plus ``features`` and ``valid``."""
    feats = parse_vector(F.col(line))
    return (df.select(*keep, feats.alias("features"))
            .withColumn("valid", vector_valid(F.col("features"), width)))


def parse_report(df: DataFrame, line: str = "line", width: int = 8, by: str = "file_name",
                 marker: str = HEADER_MARKER) -> DataFrame:
    """Per file: header, blank, valid and invalid lines, tested in that order."""
    kind = (F.when(is_header(line, marker), "header")
            .when(trim_control(F.col(line)) == "", "blank")
            .when(vector_valid(parse_vector(F.col(line)), width), "valid")
            .otherwise("invalid"))
    k = F.col("_k")
    return (df.select(by, kind.alias("_k")).groupBy(by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(k == "header", 1)).alias("header"),
        F.count(F.when(k == "blank", 1)).alias("blank"),
        F.count(F.when(k == "valid", 1)).alias("valid"),
        F.count(F.when(k == "invalid", 1)).alias("invalid")))
