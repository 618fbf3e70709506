"""Multinomial Naive Bayes with additive smoothing, in closed form.

With ``N`` training rows, ``C`` labels, ``D`` features, ``n_c`` rows of
label ``c`` and ``s_cj`` the sum of feature ``j`` over them
(``S_c = sum_j s_cj``)::

    pi[c]       = ln((n_c + a) / (N + C a))
    theta[c][j] = ln((s_cj + a) / (S_c + D a))
    raw[c]      = pi[c] + sum_j x_j theta[c][j]

These are the parameters ``pyspark.ml.classification.NaiveBayes`` fits for
``modelType="multinomial"``; computing them as aggregates keeps sparse rows
sparse (no dense vectors of width D per row) and keeps labels as labels.

Fitting is two partial aggregates (per label, and per label and feature).
The model is C x D numbers, independent of the row count; prediction inlines
it as literal arrays, so scoring is one projection with no join or shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import double_array

MODEL_SCHEMA = "label double, n_c bigint, pi double, theta array<double>"
# Largest model (labels x features) inlined into the scoring expression;
# ``logloom.operators.bayes_table`` fits and applies wider ones.
MAX_INLINE_MODEL_VALUES = 2_000_000


class ModelTooWide(ValueError):
    """The model has too many values to be written into an expression."""


Params = list[tuple[float, int, float, list[float]]]  # (label, n_c, pi, theta) by label


def fit_params(rows: DataFrame, num_features: int | None = None, smoothing: float = 1.0,
               train: str | None = None, label: str = "label", indices: str = "indices",
               values: str = "values") -> tuple[Params, int]:
    """Fit on rows with 1-based sparse features, in one aggregation job.

    ``train`` names a boolean column selecting the training rows; the other
    rows only count towards the feature dimension D when ``num_features`` is
    not given (D = largest index over all rows).  The aggregate - sums per
    (label, feature) - has at most C x D rows, independent of the data size,
    and is combined map-side before the shuffle; the model is then formed
    from it on the driver, as ``pyspark.ml`` does.
    Returns (params in ascending label order, D).
    """
    flag = F.col(train) if train else F.lit(True)
    exploded = rows.select(
        flag.alias("_train"), F.col(label).cast("double").alias("_label"),
        F.posexplode_outer(F.arrays_zip(F.col(indices).alias("j"), F.col(values).alias("v"))))
    agg = (exploded.groupBy("_train", "_label", F.col("col.j").alias("j"))
           .agg(F.sum("col.v").alias("s"),
                F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("rows"))
           .limit(2 * MAX_INLINE_MODEL_VALUES + 1).collect())
    if len(agg) > 2 * MAX_INLINE_MODEL_VALUES:
        raise ModelTooWide(f"a model of more than {MAX_INLINE_MODEL_VALUES} values is too large")
    d = num_features
    if d is None:
        d = max((r["j"] for r in agg if r["j"] is not None), default=0)
    d = int(d)
    counts: dict[float, int] = {}
    sums: dict[float, dict[int, float]] = {}
    for r in agg:
        if not r["_train"]:
            continue
        counts[r["_label"]] = counts.get(r["_label"], 0) + r["rows"]
        if r["j"] is not None:
            sums.setdefault(r["_label"], {})[int(r["j"])] = r["s"]
    n_labels = len(counts)
    if n_labels * d > MAX_INLINE_MODEL_VALUES:
        raise ModelTooWide(f"model of {n_labels} x {d} values is too large")
    n_total = sum(counts.values())
    a = float(smoothing)
    params: Params = []
    for lbl in sorted(counts):
        s = sums.get(lbl, {})
        total = sum(s.values())
        denom = math.log(total + d * a)
        theta = [math.log(s.get(j, 0.0) + a) - denom for j in range(1, d + 1)]
        pi = math.log(counts[lbl] + a) - math.log(n_total + n_labels * a)
        params.append((float(lbl), counts[lbl], pi, theta))
    return params, d


def model_table(spark: SparkSession, params: Params) -> DataFrame:
    """The model as a table (label, n_c, pi, theta)."""
    return spark.createDataFrame(params, MODEL_SCHEMA)


def fit(train: DataFrame, num_features: int, smoothing: float = 1.0, label: str = "label",
        indices: str = "indices", values: str = "values") -> DataFrame:
    """Model table (label, n_c, pi, theta) fitted on all rows of ``train``."""
    params, _ = fit_params(train, num_features, smoothing, None, label, indices, values)
    return model_table(train.sparkSession, params)


def load_model(model: DataFrame) -> Params:
    """Model table to parameters, after a size check."""
    n, width = model.select(F.count(F.lit(1)), F.max(F.size("theta"))).first()
    if n and n * (width or 0) > MAX_INLINE_MODEL_VALUES:
        raise ModelTooWide("model too large to inline")
    return [(r["label"], r["n_c"], r["pi"], list(r["theta"]))
            for r in model.orderBy("label").collect()]


def raw_scores(params: Params, indices: Column, values: Column) -> Column:
    """array<double> of pi[c] + sum_j x_j theta[c][j], in ascending label order."""
    pairs = F.arrays_zip(indices.alias("j"), values.alias("v"))

    def add_term(theta: Column):
        return lambda acc, e: acc + e["v"] * F.element_at(theta, e["j"].cast("int"))

    scores = [F.aggregate(pairs, F.lit(float(pi)),
                          add_term(double_array(theta)))
              for _, _, pi, theta in params]
    return F.array(*scores)


def predict(df: DataFrame, model: DataFrame | Params, indices: str = "indices",
            values: str = "values") -> DataFrame:
    """Add ``raw``, ``probability`` and ``prediction`` (ties to the smaller label).

    The model (C x D numbers) is inlined as constant arrays, so scoring is a
    projection: no join, no shuffle.
    """
    params = load_model(model) if isinstance(model, DataFrame) else model
    raw = raw_scores(params, F.col(indices), F.col(values))
    return with_prediction(df.withColumn("raw", raw), [p[0] for p in params])


def with_prediction(scored: DataFrame, labels: list[float]) -> DataFrame:
    """Add ``probability`` and ``prediction`` to rows with the ``raw`` score of each label."""
    top = F.array_max(F.col("raw"))
    shifted = F.transform(F.col("raw"), lambda r: F.exp(r - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return (scored.withColumn("probability", F.transform(shifted, lambda x: x / total))
            .withColumn("prediction",
                        F.element_at(double_array(labels), F.array_position(F.col("raw"), top).cast("int"))))


def confusion(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair."""
    return pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy_row(spark: SparkSession, n_train: int, pred: DataFrame, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """One row: n_train, n_test, n_correct, accuracy."""
    agg = pred.agg(F.count(F.lit(1)).alias("n_test"),
                   F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("n_correct"))
    return agg.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_correct",
                      (F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def class_metrics(conf: DataFrame) -> DataFrame:
    """Per label: support, precision, recall and F1 from a confusion table.

    Each confusion cell counts once as truth for its label and once as a
    prediction for its predicted label; one aggregate over those two views
    gives support, predicted and true-positive counts per label.
    """
    views = F.explode(F.array(
        F.struct(F.col("label").alias("c"), F.col("n").alias("truth"),
                 F.lit(0).cast("long").alias("pred"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(0).alias("tp")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("truth"),
                 F.col("n").alias("pred"), F.lit(0).cast("long").alias("tp"))))
    per = (conf.select(views.alias("v"))
           .groupBy(F.col("v.c").alias("label"))
           .agg(F.sum("v.truth").alias("support"), F.sum("v.pred").alias("predicted"),
                F.sum("v.tp").alias("tp")))
    support = F.col("support").cast("bigint")
    tp = F.col("tp")
    prec = F.when(F.col("predicted") > 0, tp / F.col("predicted"))
    recall = F.when(support > 0, tp / support)
    f1 = F.when(prec.isNotNull() & recall.isNotNull() & ((prec + recall) > 0),
                2 * prec * recall / (prec + recall))
    return per.select("label", support.alias("support"), prec.alias("prec"),
                      recall.alias("recall"), f1.alias("f1"))

