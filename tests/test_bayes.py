import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from logloom.operators import bayes as NB


def rows(spark, data):
    return spark.createDataFrame(
        [(i, float(lbl), [j for j, _ in feats], [float(v) for _, v in feats])
         for i, (lbl, feats) in enumerate(data)],
        "id long, label double, indices array<long>, values array<double>")


def test_closed_form_three_rows(spark):
    df = rows(spark, [(0, [(1, 2), (2, 1)]), (0, [(1, 3)]), (1, [(2, 1), (3, 4)])])
    params, d = NB.fit_params(df)
    assert d == 3
    (l0, n0, pi0, th0), (l1, n1, pi1, th1) = params
    assert (l0, n0, l1, n1) == (0.0, 2, 1.0, 1)
    assert math.isclose(math.exp(pi0), 3 / 5) and math.isclose(math.exp(pi1), 2 / 5)
    assert all(math.isclose(math.exp(a), b) for a, b in zip(th0, [6 / 9, 2 / 9, 1 / 9]))
    assert all(math.isclose(math.exp(a), b) for a, b in zip(th1, [1 / 8, 2 / 8, 5 / 8]))
    pred = NB.predict(df, params).collect()
    assert all(r.prediction == r.label for r in pred)
    assert all(math.isclose(sum(r.probability), 1.0) for r in pred)


def test_matches_spark_ml_and_keeps_labels(spark):
    data = [(1, [(1, 3), (4, 1)]), (7, [(2, 2)]), (7, [(2, 1), (3, 1)]), (1, [(1, 1)]),
            (3, [(4, 5)]), (7, []), (1, [(3, 2), (4, 1)])]
    df = rows(spark, data)
    params, d = NB.fit_params(df)
    ml_df = spark.createDataFrame(
        [(float(lbl), Vectors.sparse(d, [j - 1 for j, _ in f], [float(v) for _, v in f]))
         for lbl, f in data], ["label", "features"])
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(ml_df)
    assert [p[0] for p in params] == [1.0, 3.0, 7.0]
    for k, (_, _, pi, theta) in enumerate(params):
        assert math.isclose(pi, float(model.pi[k]), rel_tol=1e-12)
        assert all(math.isclose(a, float(b), rel_tol=1e-12)
                   for a, b in zip(theta, model.theta.toArray()[k]))
    ours = NB.predict(df, params).orderBy("id").select("prediction").collect()
    theirs = model.transform(ml_df).select("prediction").collect()
    labels = [p[0] for p in params]
    assert [r.prediction for r in ours] == [labels[int(r.prediction)] for r in theirs]


def test_ties_go_to_the_smaller_label(spark):
    df = rows(spark, [(2, [(1, 1)]), (5, [(1, 1)])])
    params, _ = NB.fit_params(df)
    pred = NB.predict(df, params).select("prediction").collect()
    assert {r.prediction for r in pred} == {2.0}


def test_class_metrics(spark):
    conf = spark.createDataFrame([(0.0, 0.0, 3), (0.0, 1.0, 1), (1.0, 0.0, 2), (2.0, 1.0, 1)],
                                 "label double, prediction double, n long")
    got = {r.label: r for r in NB.class_metrics(conf).collect()}
    assert got[0.0].support == 4 and math.isclose(got[0.0].prec, 3 / 5)
    assert math.isclose(got[0.0].recall, 3 / 4)
    assert (got[1.0].support, got[1.0].prec, got[1.0].recall, got[1.0].f1) == (2, 0.0, 0.0, None)
    assert got[2.0].prec is None and got[2.0].recall == 0.0 and got[2.0].f1 is None
