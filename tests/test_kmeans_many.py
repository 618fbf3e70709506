"""Models that are fitted side by side keep the laws of single fits."""

import numpy as np
import pytest

from logloom.operators import kmeans as KM
from logloom.operators.kmeans_many import fit_many
from logloom.plans import clustering


@pytest.fixture(scope="module")
def prepared(spark):
    # Made up for the test: five groups, one of them with half of the points, many equal points.
    rng = np.random.default_rng(6)
    data = np.concatenate([rng.normal(c, 1.0, (n, 3)) for c, n in ((0, 500), (9, 120), (18, 120), (27, 120), (40, 60))]).round(2)
    points = KM.prepare(spark.createDataFrame([(row.tolist(),) for row in [*data, *data[:200]]], "features array<double>"), rows_per_task=300)
    yield points
    points.unpersist()


def test_models_keep_their_laws(prepared):
    sizes = [1, 2, 5, 8]
    for k, model in zip(sizes, fit_many(prepared, sizes)):
        assert len(model.centres) == k
        assert model.cost == pytest.approx(KM.training_cost(prepared, model.centres.tolist()))
        scored = KM.silhouette(prepared, model.centres.tolist())
        assert model.silhouette == (None if scored is None else pytest.approx(scored))
        for row in KM.cluster_profile(prepared.select("features"), model.centres.tolist()).collect():
            assert row["size"] > 0
        if k > 1:  # a single cluster is no case for the other fit
            assert model.cost <= 1.2 * min(cost for _, cost in KM.best_of_runs(prepared, runs=5, seed=70, k=k)[0])


def test_fewer_points_than_clusters(spark):
    points = KM.prepare(spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), ([5.0, 2.0],)], "features array<double>"))
    for k, model in zip((1, 2, 9), fit_many(points, [1, 2, 9])):
        assert len(model.centres) == min(k, 2)
    assert model.cost == 0 and model.silhouette == pytest.approx(2 / 3)  # the point without a twin counts 0
    assert [len(m.centres) for m in fit_many(KM.prepare(points.select("features").where("false")), [2, 3])] == [0, 0]
    points.unpersist()


def test_the_number_with_the_best_silhouette_is_chosen(spark, sf0001):
    rows = clustering.kmeans_choose_k(spark, sf0001).collect()
    assert [r.k for r in rows] == list(range(2, 13))
    assert [r.k for r in rows if r.chosen] == [max(rows, key=lambda r: (r.silhouette, -r.k)).k]
    assert all(a.cost >= b.cost for a, b in zip(rows, rows[3:]))
