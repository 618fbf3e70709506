"""Writing a dataset as documents into a named database and collection.

Where a document-store connector is installed (``format="mongodb"``), the
database and collection are passed as options and each executor writes its
own partition.  Otherwise the collection is a folder
``<base>/<database>/<collection>`` of JSON (or Parquet) documents, appended
to by every write; JSON keeps timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def collection_path(base: str, database: str, collection: str) -> str:
    """Folder of a collection when documents are files."""
    return f"{base.rstrip('/')}/{database}/{collection}"


def write_documents(df: DataFrame, database: str, collection: str, base: str | None = None,
                    fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """Append ``df`` as documents (one per row, field names kept)."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP).option("ignoreNullFields", "true")
    if fmt in ("json", "parquet"):
        if base is None:
            raise ValueError("a base folder is needed for file documents")
        writer.save(collection_path(base, database, collection))
    else:
        writer.option("database", database).option("collection", collection).save()


def read_documents(spark: SparkSession, database: str, collection: str, schema: StructType,
                   base: str | None = None, fmt: str = "json",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read a collection back with an explicit schema (absent fields are null)."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP)
    if fmt in ("json", "parquet"):
        return reader.load(collection_path(base, database, collection))
    return reader.option("database", database).option("collection", collection).load()
