"""Text files as rows: one row per line, and LIBSVM files.

``read_lines`` keeps the file each line came from (from the scan's
``_metadata`` column), so per-file reports need no extra join.
``read_libsvm`` is Spark's ``libsvm`` reader with ``numFeatures`` fixed,
which skips the pass that would otherwise infer the vector size; for text
that may hold malformed lines use ``operators.libsvm.parse_svm_lines`` on
``read_lines`` instead, which reports a reason per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) for every line of the text files under ``path``."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label, features) from well-formed LIBSVM files; indices become 0-based."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
