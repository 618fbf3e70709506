"""Classifiers whose model stays a table, against the one whose model is written into an expression."""

import random

import pytest

from logloom.operators import bayes, bayes_table
from logloom.plans.classify import log_classifier_job, naive_bayes_fit, naive_bayes_predict

SCHEMA = "line_id long, label double, indices array<long>, values array<double>, is_train boolean"


@pytest.fixture(scope="module")
def lines():
    # Made up for the test: labels that lean to some features, a feature that most lines have, and lines without any.
    draw = random.Random(11)
    found = []
    for i in range(300):
        label = draw.choice([0.0, 0.0, 2.0, 5.0])
        features = {draw.randrange(1, 20 + int(label)): draw.randrange(4) for _ in range(draw.randrange(6))} | ({3: 1} if i % 3 else {})
        found.append((i, label, sorted(features), [float(features[j]) for j in sorted(features)], i % 4 > 0))
    return [*found, (300, 5.0, [40], [2.0], False)]


@pytest.mark.parametrize("smoothing", [1.0, 0.3])
def test_both_forms_of_the_model_agree(spark, lines, smoothing):
    rows = spark.createDataFrame(lines, SCHEMA)
    params, width = bayes.fit_params(rows, train="is_train", smoothing=smoothing)
    wide = bayes_table.fit(rows, "is_train", smoothing)
    assert wide.width == width == 40
    table = {r.label: r for r in bayes_table.model_table(wide).collect()}
    for label, n, pi, theta in params:
        assert (table[label].n_c, table[label].pi) == (n, pytest.approx(pi))
        assert table[label].theta == pytest.approx(theta)
    found = {r.line_id: r for r in bayes_table.predict(rows, wide, "line_id").collect()}
    expected = bayes.predict(rows, params).collect()
    assert len(found) == len(expected) == 301
    for row in expected:
        assert found[row.line_id].prediction == row.prediction
        assert found[row.line_id].raw == pytest.approx(row.raw, abs=1e-8)
        assert found[row.line_id].probability == pytest.approx(row.probability, abs=1e-8)


def test_equal_labels_tie_to_the_smaller(spark):
    rows = spark.createDataFrame([(1, 4.0, [1, 2], [1.0, 2.0], True), (2, 2.0, [1, 2], [1.0, 2.0], True)], SCHEMA)
    assert {r.prediction for r in bayes_table.predict(rows, bayes_table.fit(rows, "is_train"), "line_id").collect()} == {2.0}


def test_jobs_take_a_model_above_the_inlined_size(spark, tmp_path):
    # Made up for the test: even lines are about one feature, odd ones about another far behind the limit.
    far = bayes.MAX_INLINE_MODEL_VALUES
    text = [(i, f"{i % 2} {far if i % 2 else 7}:3") for i in range(60)]
    spark.createDataFrame(text, "line_id long, line string").write.parquet(str(tmp_path / "svm_lines.parquet"))
    row = log_classifier_job(spark, str(tmp_path)).first()
    assert row.n_train + row.n_test == 60 and row.n_correct == row.n_test > 0
    assert naive_bayes_predict(spark, str(tmp_path)).where("prediction = label").count() == row.n_test
    assert [r.n for r in naive_bayes_fit(spark, str(tmp_path)).selectExpr("size(theta) AS n").collect()] == [far, far]
