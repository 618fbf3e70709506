"""A classifier that learns block by block, against one that is fitted anew for every block."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logloom.operators.sequences import running
from logloom.plans.classify import classifier_upkeep_job


def refitted(lines, block_lines):
    """(lines, right ones) per block, each from a fit on all smaller blocks."""
    out = {}
    for block in sorted({i // block_lines for i, *_ in lines}):
        past = [line for line in lines if line[0] // block_lines < block]
        own = [line for line in lines if line[0] // block_lines == block]
        labels = sorted({label for _, label, _ in past})
        width = max((j for *_, features in past for j in features), default=0)
        n = Counter(label for _, label, _ in past)
        sums = {c: Counter() for c in labels}
        for _, label, features in past:
            sums[label].update(features)

        def raw(c, features):
            total = sum(sums[c].values()) + width
            return round(math.log((n[c] + 1) / (len(past) + len(labels))) + sum(x * math.log((sums[c][j] + 1) / total) for j, x in features.items() if j <= width), 9)

        right = sum(max(labels, key=lambda c: (raw(c, features), -c)) == label for _, label, features in own) if past else None
        out[block] = (len(own), right)
    return out


@pytest.fixture(scope="module")
def lines():
    # Made up for the test: labels that lean to some features, a label and features that come late.
    draw = random.Random(4)
    found = []
    for i in range(0, 300, 2):
        label = draw.choice([0, 0, 0, 1, 2] if i < 200 else [0, 1, 2, 7])
        features = {draw.randrange(1 + 3 * (label % 4), 12 + i // 20): draw.randrange(1, 5) for _ in range(draw.randrange(6))}
        found.append((i, label, dict(sorted(features.items()))))
    return found


def land(spark, root, lines):
    text = [(i, " ".join([str(label), *(f"{j}:{x}" for j, x in features.items())])) for i, label, features in lines]
    rows = text + [(1, "# note"), (3, ""), (5, "0 0:1"), (7, "x 1:1")]
    spark.createDataFrame(rows, "line_id long, line string").repartition(3).write.mode("overwrite").parquet(f"{root}/svm_lines.parquet")


def test_each_block_is_predicted_by_a_fit_on_the_earlier_ones(spark, tmp_path, lines):
    land(spark, tmp_path, lines)
    found = {r.block: (r.n_lines, r.n_correct) for r in classifier_upkeep_job(spark, str(tmp_path), 20).collect()}
    assert found == refitted(lines, 20)
    assert found[0][1] is None


def test_a_later_run_learns_only_what_is_new(spark, tmp_path, lines):
    folder = str(tmp_path / "job")
    for until in (95, 95, 133, 150):  # runs without new lines, and with a block that has grown
        land(spark, tmp_path, lines[:until])
        found = {r.block: (r.n_lines, r.n_correct) for r in classifier_upkeep_job(spark, str(tmp_path), 20, folder).collect()}
        assert found == refitted(lines[:until], 20)


@pytest.mark.parametrize("chunk_bits", [1, 16])
def test_running_values_of_earlier_rows(spark, chunk_bits):
    rows = spark.createDataFrame([("a", i, i * 7 % 5) for i in range(0, 30, 3)] + [("b", 4, 1)], "k string, at long, v long")
    got = {(r.k, r.at): (r.total, r.top) for r in running(running(rows, ["k"], "at", "v", "total", F.sum, chunk_bits), ["k"], "at", "v", "top", F.max, chunk_bits).collect()}
    values = {i: i * 7 % 5 for i in range(0, 30, 3)}
    expected = {("a", i): (sum(v for j, v in values.items() if j < i), max(v for j, v in values.items() if j < i)) if i else (None, None) for i in values}
    assert got == {**expected, ("b", 4): (None, None)}
