"""Naive Bayes that goes on learning: each block of lines is predicted first, and then learned.

The model is that of ``logloom.operators.bayes`` with smoothing 1, fitted on
all earlier blocks.  All it needs are sums, which only grow, so nothing is ever
fitted again: a block's model is the running total of the sums before it.
With smoothing 1 a feature that a label never had adds ``ln(0 + 1) = 0`` to

    raw[c] = ln((n_c + 1) / (N + C)) + sum_j x_j ln(s_cj + 1) - sum_j x_j ln(S_c + D)

so the model stays a sparse table of the sums there are, and lines are scored by a
join with it.  The number of lines ``n_c`` and the sum of all values ``S_c``
are kept as two more features that every line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.sequences import running

SUM_SCHEMA = "label double, j bigint, s double"

#: Features that every line has: itself, and the sum of its values.
LINE, TOTAL = 0, -1


def block_sums(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each line's features as rows (``entries``), and their sums per block and label."""
    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    own = F.array(F.struct(F.lit(LINE).cast("long").alias("j"), F.lit(1.0).alias("x")), F.struct(F.lit(TOTAL).cast("long").alias("j"), total.alias("x")))
    given = F.arrays_zip(F.col("indices").cast("array<long>").alias("j"), F.col("values").cast("array<double>").alias("x"))
    entries = lines.select("block", "line_id", F.col("label").cast("double").alias("label"), F.inline(F.concat(own, given)))
    return entries, entries.groupBy("block", "label", "j").agg(F.sum("x").alias("s"))


def predict_then_learn(lines: DataFrame, learned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions for all lines, each from the blocks before its own, and the sums per block to learn from them.

    ``lines`` has block, line_id, label and sparse features (1-based
    ``indices``, ``values``); ``learned`` the sums of all blocks before them.
    The prediction is null for lines without any earlier block.  Ties go to
    the smaller label.
    """
    entries, sums = block_sums(lines)
    sums = sums.checkpoint()
    past = learned.select(F.lit(-1).cast("long").alias("block"), "label", "j", "s")  # blocks are numbered from 0
    every = sums.unionByName(past)

    # A block asks for each of its features, for every label that had it before.
    since = every.groupBy("label", "j").agg(F.min("block").alias("since"))
    asked = sums.select("block", "j").distinct().join(since, "j").where("block > since").select("block", "label", "j", F.lit(0.0).alias("s"))
    steps = every.unionByName(asked).groupBy("label", "j", "block").agg(F.sum("s").alias("s"))
    model = running(steps, ["label", "j"], "block", "s", "seen").where("seen is not null and block >= 0").select("block", "j", F.col("label").alias("c"), "seen").checkpoint()

    widths = running(every.groupBy("block").agg(F.max("j").alias("width")), [], "block", "width", "d", F.max).select("block", "d")
    labels = model.where(F.col("j") == LINE).select("block", "c", F.col("seen").alias("n")).join(
        model.where(F.col("j") == TOTAL).select("block", "c", F.col("seen").alias("total")), ["block", "c"])
    overall = labels.groupBy("block").agg((F.sum("n") + F.count("*")).alias("prior"))
    labels = labels.join(overall, "block").join(widths, "block").select(
        "block", "c", F.log((F.col("n") + 1) / F.col("prior")).alias("pi"), F.log(F.col("total") + F.col("d")).alias("denominator"))

    known = entries.where("j > 0").join(widths, "block").where("j <= d")
    weight = known.groupBy("line_id").agg(F.sum("x").alias("weight"))
    hits = known.join(model, ["block", "j"]).groupBy("line_id", "c").agg(F.sum(F.col("x") * F.log1p("seen")).alias("hit"))
    found = lines.select("block", "line_id").join(labels, "block").join(weight, "line_id", "left").join(hits, ["line_id", "c"], "left")
    # A width of 0 with empty lines gives no weight, and then the denominator doesn't count.
    drawn = F.when(F.col("weight") > 0, F.col("weight") * F.col("denominator")).otherwise(0)
    # Rounded, so that labels with equal sums tie in whatever order these were added up.
    raw = F.round(F.col("pi") + F.coalesce("hit", F.lit(0.0)) - drawn, 9)
    best = found.groupBy("line_id").agg(F.max_by("c", F.struct(raw, -F.col("c"))).alias("prediction"))
    return lines.select("block", "line_id", "label").join(best, "line_id", "left"), sums


def add_sums(learned: DataFrame, sums: DataFrame) -> DataFrame:
    """The learned sums with those of further blocks."""
    return learned.unionByName(sums.select("label", "j", "s")).groupBy("label", "j").agg(F.sum("s").alias("s"))


def block_accuracy(predictions: DataFrame) -> DataFrame:
    """Lines per block, and how many of them were predicted right; null for the block that nothing came before."""
    right = F.when(F.max("prediction").isNotNull(), F.count(F.when(F.col("prediction") == F.col("label"), 1)))
    counts = predictions.groupBy("block").agg(F.count("*").alias("n_lines"), right.alias("n_correct"))
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_lines"))
