import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators import kmeans as KM
from logloom.operators import kmeans_groups as KG


def test_separable_fit(spark):
    pts = spark.createDataFrame([([0.0, 0.0],), ([0.0, 2.0],), ([10.0, 10.0],), ([10.0, 12.0],)],
                                "features array<double>")
    pts = KM.prepare(pts)
    costs, chosen, centres = KM.best_of_runs(pts, runs=2, seed=3, k=2, max_iter=20)
    assert sorted(map(tuple, centres)) == [(0.0, 1.0), (10.0, 11.0)]
    summary = KM.cluster_summary(pts, centres).collect()
    assert sorted(r.size for r in summary) == [2, 2]
    assert {r.cost for r in summary} == {4.0}


def test_assign_ties_and_invalid_rows(spark):
    centres = [[0.0, 0.0], [2.0, 0.0], [1.0, 0.0]]
    df = spark.createDataFrame([(1, [1.0, 0.0], True), (2, [0.5, 0.0], True), (3, None, False),
                                (4, [3.0, 4.0], True)],
                               "id int, features array<double>, valid boolean")
    got = {r.id: (r.cluster, r.distance) for r in KM.assign(df, centres).collect()}
    assert got[1] == (2, 0.0)
    assert got[2] == (0, 0.5)  # equidistant from 0 and 2: the lower cluster wins
    assert got[3] == (None, None)
    assert got[4] == (1, (1 + 16) ** 0.5)


def test_profile_counts_empty_clusters(spark):
    pts = spark.createDataFrame([([0.0],), ([1.0],), ([9.0],)], "features array<double>")
    got = {r.cluster: r for r in KM.cluster_profile(pts, [[0.0], [10.0], [100.0]]).collect()}
    assert (got[0].size, got[0].sse, got[0].mean) == (2, 1.0, [0.5])
    assert (got[1].size, got[1].sse, got[1].mean) == (1, 1.0, [9.0])
    assert (got[2].size, got[2].mean) == (0, None)


def test_per_group_models(spark):
    rows = [("a", [0.0, 0.0]), ("a", [0.0, 2.0]), ("a", [10.0, 10.0]), ("a", [10.0, 12.0]),
            ("b", [5.0, 5.0]), ("b", [5.0, 5.0]), ("b", [7.0, 5.0])]
    pts = spark.createDataFrame(rows, "g string, features array<double>")
    out = KG.fit_per_group(pts, "g", k=2, max_iter=20, seed=1, width=2).collect()
    a = sorted(tuple(r.center) for r in out if r.g == "a")
    assert a == [(0.0, 1.0), (10.0, 11.0)]
    assert {r.cost for r in out if r.g == "a"} == {4.0}
    b = sorted((tuple(r.center), r.size) for r in out if r.g == "b")
    assert b == [((5.0, 5.0), 2), ((7.0, 5.0), 1)]


def test_initial_centres_are_the_smallest_hashes(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = [("big", [float(i), float(i % 7)]) for i in range(3000)]
    rows += [("small", [1.0, 1.0]), ("small", [2.0, 2.0]), ("small", [1.0, 1.0])]
    pts = spark.createDataFrame(rows, "g string, features array<double>")
    got = {r.g: dict(enumerate(r.centres)) for r in KG.initial_centres(pts, "g", 4, 5).collect()}
    ranked = (pts.distinct().withColumn("h", F.xxhash64("features", F.lit(5)))
              .withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("h", "features")))
              .where("r <= 4").collect())
    want = {}
    for r in ranked:
        want.setdefault(r.g, {})[r.r - 1] = list(r.features)
    assert got == want
    assert len(got["small"]) == 2


def test_fit_obeys_its_laws_and_no_core_count(spark):
    """Cost recomputed, centres at the means of their members, and close to the best of many fits."""
    rng = np.random.default_rng(4)
    data = np.concatenate([rng.normal(c, 1.0, (150, 3)) for c in (0, 8, 16, 24)]).round(3)
    rows = [(row.tolist(),) for row in [*data, *data[:40]]]
    found = []
    for parts in (1, 7):
        prepared = KM.prepare(spark.createDataFrame(rows, "features array<double>").repartition(parts))
        costs, _, centres = KM.best_of_runs(prepared, runs=3, seed=1, k=4)
        found.append((costs, centres))
        points = np.array([row[0] for row in rows])
        distances = ((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        summary = {r.cluster: r for r in KM.cluster_summary(prepared, centres).collect()}
        assert summary[0].cost == pytest.approx(distances.min(axis=1).sum())
        assert [summary[i].size for i in range(4)] == np.bincount(own, minlength=4).tolist()
        for i in range(4):
            assert np.allclose(points[own == i].mean(axis=0), centres[i], atol=0.01 * np.ptp(points, axis=0).max())
        best = min(c for _, c in KM.best_of_runs(prepared, runs=10, seed=50, k=4)[0])
        assert summary[0].cost <= 1.2 * best
        prepared.unpersist()
    assert found[0] == found[1]


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(8)
    data = np.concatenate([rng.normal(c, 1.0, (20, 2)) for c in (0, 6)] + [[[40.0, 40.0]]]).round(2)
    rows = np.concatenate([data, data[:5]])
    centres = [[0.0, 0.0], [6.0, 6.0], [40.0, 40.0], [900.0, 900.0]]
    own = ((rows[:, None] - np.array(centres)[None]) ** 2).sum(axis=2).argmin(axis=1)
    far = ((rows[:, None] - rows[None]) ** 2).sum(axis=2)
    values = []
    for i, c in enumerate(own):
        if (own == c).sum() == 1:
            values.append(0.0)
            continue
        a = far[i, own == c].sum() / ((own == c).sum() - 1)
        b = min(far[i, own == o].mean() for o in set(own) - {c})
        values.append((b - a) / max(a, b))
    prepared = KM.prepare(spark.createDataFrame([(r.tolist(),) for r in rows], "features array<double>"))
    assert KM.silhouette(prepared, centres) == pytest.approx(np.mean(values))
    assert KM.silhouette(prepared, centres[3:]) is None
    prepared.unpersist()


def test_grouped_points_stay_in_place_when_they_meet_their_centres(spark):
    points = spark.range(2000).select((F.col("id") % 7).alias("g"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))
    dealt = KG._dealt(points, "g", rows_per_share=100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        centres = dealt.select("g", "share").distinct().checkpoint()
        plan = dealt.join(centres, ["g", "share"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        dealt.unpersist()
    above = plan.split("InMemoryTableScan")[0]
    assert "SortMergeJoin" in above and "Exchange" not in above
