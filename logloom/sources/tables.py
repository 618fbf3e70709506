"""Locating the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Table ``name`` under ``root`` for a file stream, whether it is one file or a folder of files.

    A stream takes a single file only as the match of a pattern.
    """
    return table_path(root, name)[:-1] + "[t]"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, which may be a pattern."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in fs.globStatus(jpath) or [])


def list_numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the ``<name>=N`` folders directly below ``path``, in order."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    folders = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(int(f.split("=", 1)[1]) for f in folders if f.startswith(f"{name}="))
