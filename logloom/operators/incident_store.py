"""Keeping a store of incident documents equal to the incidents of all records seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sinks.spans import SpanStore, bucket_of

SOURCE = ("topic", "part_id")
STATUS = ("inserted", "updated", "unchanged", "deleted")


def merge_incidents(store: SpanStore, fresh: DataFrame, version: int, source: Sequence[str] = SOURCE,
                    span_bits: int = 20) -> DataFrame:
    """Merge the documents of all current incidents into the store, by ``incident_id``.

    Documents only in ``fresh`` are inserted, those that differ are replaced
    and those no longer in it are deleted.  Only ranges of positions with such
    a change are written, as version ``version``; merging the same documents
    again writes nothing.  Returns the number of documents per status, zeros
    included.
    """
    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", bucket_of(source)).withColumn("span", F.shiftright("start_pos", span_bits))

    values = [c for c in fresh.columns if c != "incident_id"]
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    place = ["incident_id", "bucket", "span"]
    old = placed(store.read_latest(store.parts(), version - 1)).select(*place, digest.alias("before"))
    new = placed(fresh)
    status = (F.when(F.col("before").isNull(), "inserted").when(F.col("now").isNull(), "deleted")
              .when(F.col("before") == F.col("now"), "unchanged").otherwise("updated"))
    compared = (old.join(new.select(*place, digest.alias("now")), place, "full")
                .groupBy("bucket", "span", status.alias("status")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    changed = [(r[0], r[1]) for r in compared.where("status <> 'unchanged'").select("bucket", "span").distinct().collect()]
    if changed:
        spans = store.spark.createDataFrame(changed, "bucket int, span long")
        store.write(new.join(spans, ["bucket", "span"], "left_semi"), version, changed)
    every = store.spark.createDataFrame([(name,) for name in STATUS], "status string")
    counts = compared.groupBy("status").agg(F.sum("n").alias("n"))
    return every.join(counts, "status", "left").select("status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
