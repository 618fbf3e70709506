"""Customer segments follow a planted shift; the steps are recomputed by hand."""

import numpy as np
import pytest

from logloom.plans.clustering import segment_drift_job


def land(spark, root, files):
    """Files of made-up spending lines, with a header, a blank and an invalid line each."""
    rows = []
    for name, data in files.items():
        lines = ["Channel,Region,a,b,c,d,e,f", "", "1,2,3", *(",".join(map(str, row)) for row in data)]
        rows += [(name, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.mode("overwrite").parquet(f"{root}/spend_lines.parquet")


def spread(rng, shift):
    """Nine places far apart, of which the first moves by ``shift``."""
    places = np.arange(9)[:, None] * 1_000 + np.zeros(8)
    places[0] += shift
    return (places[rng.integers(0, 9, 120)] + rng.integers(0, 20, (120, 8))).astype(int)


def test_centres_follow_a_shift_and_a_restart_changes_nothing(spark, tmp_path):
    rng = np.random.default_rng(3)
    files = {f"f{i}": spread(rng, -30 * i) for i in range(4)} | {"f1b": np.empty((0, 8), int), "f4": spread(rng, -120)[:1]}
    folder = str(tmp_path / "job")
    for until in ("f1", "f1b", "f9"):
        land(spark, tmp_path, {name: data for name, data in files.items() if name <= until})
        found = segment_drift_job(spark, str(tmp_path), job_folder=folder).collect()
    by_file = {}
    for r in sorted(found, key=lambda r: (r.file_name, r.cluster)):
        by_file.setdefault(r.file_name, []).append(r)
    assert list(by_file) == ["f0", "f1", "f2", "f3", "f4"]  # a file without valid rows is skipped

    first = by_file.pop("f0")
    assert len(first) == 8 and sum(r.n_rows for r in first) == 120 and all(r.weight == r.n_rows and r.moved is None for r in first)
    centres, weights = np.array([r.center for r in first]), np.array([r.weight for r in first])
    for name, rows in by_file.items():
        data = files[name]
        own = ((data[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        n = np.bincount(own, minlength=8)
        sums = np.array([data[own == i].sum(axis=0) for i in range(8)])
        moved = np.where(n[:, None] > 0, (0.9 * weights[:, None] * centres + sums) / (0.9 * weights + n)[:, None], centres)
        assert [r.n_rows for r in rows] == n.tolist()
        assert np.allclose([r.center for r in rows], moved) and np.allclose([r.weight for r in rows], 0.9 * weights + n)
        assert [r.moved for r in rows] == pytest.approx(np.sqrt(((moved - centres) ** 2).sum(axis=1)).tolist())
        centres, weights = moved, 0.9 * weights + n
    lowest = lambda rows: min(r.center[0] for r in rows)
    assert lowest(by_file["f3"]) < lowest(first) - 20


def test_no_files_give_no_segments(spark, tmp_path):
    land(spark, tmp_path, {"f": []})
    assert segment_drift_job(spark, str(tmp_path)).count() == 0


def test_many_files_take_few_jobs(spark, tmp_path):
    rng = np.random.default_rng(4)
    land(spark, tmp_path, {f"f{i:03d}": spread(rng, -i) for i in range(60)})
    spark.sparkContext.setJobGroup("drift", "")
    try:
        found = segment_drift_job(spark, str(tmp_path))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("drift"))
        # The first file's fit takes most jobs; it is the same for one file as for many.
        spark.sparkContext.setJobGroup("alone", "")
        land(spark, tmp_path / "one", {"f000": spread(rng, 0)})
        segment_drift_job(spark, str(tmp_path / "one"))
        alone = len(spark.sparkContext.statusTracker().getJobIdsForGroup("alone"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.count() == 60 * 8 and jobs - alone < 60
