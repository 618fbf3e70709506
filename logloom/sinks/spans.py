"""A Parquet table whose small ranges are replaced one by one, as versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import list_numbered

BUCKETS = 16


def bucket_of(keys: Sequence[str]) -> Column:
    """The bucket of a row's source."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class SpanStore:
    """A table in folders ``bucket=B/span=S/batch=N``.

    ``bucket`` is a hash of a row's source and ``span`` its range of positions,
    so a change of few sources or positions touches few folders. Versions are
    written beside each other and never overwritten by another one.
    """

    spark: SparkSession
    path: str
    schema: str

    def spans(self, bucket: int) -> list[int]:
        return list_numbered(self.spark, f"{self.path}/bucket={bucket}", "span")

    def parts(self) -> list[tuple[int, int]]:
        """All buckets and spans there are."""
        return [(b, s) for b in list_numbered(self.spark, self.path, "bucket") for s in self.spans(b)]

    def write(self, rows: DataFrame, batch_id: int, parts: Sequence[tuple[int, int]] = ()) -> None:
        """Write the spans that ``rows`` has, as versions of this batch.

        Spans in ``parts`` get a version even if no row is left in them.
        """
        if parts:
            marks = self.spark.createDataFrame(parts, "bucket int, span long")
            rows = rows.unionByName(marks, allowMissingColumns=True)
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "span", "batch").parquet(self.path))

    def replace(self, rows: DataFrame, versions: Sequence[tuple[int, int, int]], chunk_bits: int = 16) -> None:
        """Write the spans in ``versions``, each under the version given with it: exactly ``rows``, which has nothing else."""
        marks = self.spark.createDataFrame(versions, "bucket int, span long, batch int")
        # Neither step gathers a span, which can hold any number of sources, in one task.
        (rows.join(F.broadcast(marks), ["bucket", "span"]).unionByName(marks, allowMissingColumns=True)
         .repartition("bucket", "span", "topic", "part_id", F.shiftright("start_pos", chunk_bits))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "span", "batch").parquet(self.path))

    def read_versions(self, versions: Sequence[tuple[int, int, int]]) -> DataFrame:
        """The spans under the versions given with them."""
        return self._read([f"{self.path}/bucket={b}/span={s}/batch={v}" for b, s, v in versions]).where(F.col("topic").isNotNull())

    def _read(self, folders: list[str]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not folders:
            return empty
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(*empty.columns)

    def read_all_batches(self, parts: list[tuple[int, int]]) -> DataFrame:
        return self._read([f"{self.path}/bucket={b}/span={s}" for b, s in parts])

    def read_latest(self, parts: list[tuple[int, int]], last: int) -> DataFrame:
        """Each span's newest version among the batches up to ``last``."""
        folders = []
        for b, s in parts:
            folder = f"{self.path}/bucket={b}/span={s}"
            versions = [v for v in list_numbered(self.spark, folder, "batch") if v <= last]
            if versions:
                folders.append(f"{folder}/batch={versions[-1]}")
        return self._read(folders).where(F.col("topic").isNotNull())
