"""Naive Bayes for models too wide to be written into an expression.

The model and its predictions are those of ``logloom.operators.bayes``.  The
sums per label and feature stay a distributed table, and lines are scored by a
join with it.  A feature that a label never had adds ``x ln(a)``, which is the
same for all features, so the table only needs the sums there are::

    raw[c] = pi[c] + sum_j x_j (ln a - ln(S_c + D a)) + sum_j x_j ln(1 + s_cj / a)
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.bayes import with_prediction

#: Copies of the model that lines are dealt to, so that a feature of most lines is no burden for one task.
COPIES = 16


@dataclass
class TableModel:
    """``sums`` (label, j, s) of the features there are, and (label, lines, sum of all values) in order of the labels."""

    sums: DataFrame
    labels: list[tuple[float, int, float]]
    width: int
    smoothing: float

    def priors(self) -> list[float]:
        lines = sum(n for _, n, _ in self.labels)
        return [math.log((n + self.smoothing) / (lines + len(self.labels) * self.smoothing)) for _, n, _ in self.labels]


def _entries(rows: DataFrame, *columns) -> DataFrame:
    return rows.select(*columns, F.inline(F.arrays_zip(F.col("indices").cast("array<long>").alias("j"), F.col("values").cast("array<double>").alias("x"))))


def fit(rows: DataFrame, train: str, smoothing: float = 1.0) -> TableModel:
    """Fit on the rows with ``train`` set; the others only count towards the number of features, their largest index.

    Rows have a ``label`` and sparse features (1-based ``indices``,
    ``values``).  Only one row per label comes to the driver.
    """
    width = rows.agg(F.max(F.array_max("indices"))).first()[0] or 0
    learned = rows.where(F.col(train)).withColumn("label", F.col("label").cast("double"))
    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    labels = learned.groupBy("label").agg(F.count("*"), F.sum(total)).collect()
    sums = _entries(learned, "label").groupBy("label", "j").agg(F.sum("x").alias("s"))
    return TableModel(sums, sorted(map(tuple, labels)), int(width), smoothing)


def predict(rows: DataFrame, model: TableModel, id_column: str) -> DataFrame:
    """Add ``raw``, ``probability`` and ``prediction`` (ties to the smaller label).

    ``id_column`` has no value twice.  Raw scores are rounded to nine decimals,
    so that labels with equal scores tie in whatever order these were added up.
    The model must have learned at least one row.
    """
    a, spark = model.smoothing, rows.sparkSession
    terms = [(c, label, pi, math.log(a) - math.log(total + model.width * a) if model.width else 0.0)
             for c, ((label, _, total), pi) in enumerate(zip(model.labels, model.priors()))]
    labels = F.broadcast(spark.createDataFrame(terms, "c int, label double, pi double, absent double"))  # one row per label
    weight = F.aggregate(F.col("values").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x)
    every = F.inline(F.array(*[F.struct(F.lit(c).alias("c"), (F.lit(pi) + F.col("weight") * F.lit(absent)).alias("raw")) for c, _, pi, absent in terms]))

    copy = F.pmod(F.xxhash64(id_column), F.lit(COPIES)).cast("int").alias("copy")
    gains = model.sums.join(labels, "label").select("j", "c", F.log1p(F.col("s") / F.lit(a)).alias("gain"))
    gains = gains.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    hits = _entries(rows, id_column, copy).join(gains, ["j", "copy"]).select(id_column, "c", (F.col("x") * F.col("gain")).alias("raw"))
    scores = rows.select(id_column, weight.alias("weight")).select(id_column, every).union(hits).groupBy(id_column, "c").agg(F.round(F.sum("raw"), 9).alias("raw"))
    ordered = scores.groupBy(id_column).agg(F.array_sort(F.collect_list(F.struct("c", "raw"))).alias("_scores"))
    return with_prediction(rows.join(ordered, id_column).withColumn("raw", F.col("_scores.raw")).drop("_scores"), [label for label, *_ in model.labels])


def model_table(model: TableModel) -> DataFrame:
    """The model as a table (label, n_c, pi, theta), one row per label."""
    a, spark = model.smoothing, model.sums.sparkSession
    rows = [(label, n, pi, total + model.width * a) for (label, n, total), pi in zip(model.labels, model.priors())]
    labels = spark.createDataFrame(rows, "label double, n_c long, pi double, whole double")
    features = spark.range(1, model.width + 1).withColumnRenamed("id", "j")
    every = features.withColumn("label", F.explode(F.array(*[F.lit(label) for label, *_ in rows])))
    theta = F.log(F.coalesce("s", F.lit(0.0)) + F.lit(a)) - F.log("whole")
    full = every.join(model.sums, ["label", "j"], "left").join(F.broadcast(labels), "label")
    listed = full.groupBy("label", "n_c", "pi").agg(F.array_sort(F.collect_list(F.struct("j", theta.alias("theta")))).alias("listed"))
    return listed.select("label", "n_c", "pi", F.col("listed.theta").alias("theta"))
