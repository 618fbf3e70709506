"""Clustering jobs: spending CSV lines, the shared orders and embeddings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import kmeans as KM
from logloom.operators import kmeans_drift as KD
from logloom.operators import kmeans_groups as KG
from logloom.operators import vectors as V
from logloom.operators.kmeans_many import fit_many
from logloom.plans import duck
from logloom.session import run_folder
from logloom.sources.relational import read_mark, write_mark
from logloom.sources.tables import list_numbered, read_table

K = 8
MAX_ITER = 30
SEED = 1
RUNS = 3
WIDTH = 8


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def parse_vectors(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Every spending line parsed to a vector, with a validity flag."""
    return V.parse_vectors(_lines(spark, root, "spend_lines"), width=width)


def drop_header_lines(spark: SparkSession, root: str, marker: str = V.HEADER_MARKER) -> DataFrame:
    """Spending lines without the lines that contain the header marker."""
    return V.drop_header_lines(_lines(spark, root, "spend_lines"), marker=marker)


DROP_HEADER_LINES_SQL = """SELECT file_name, line_no, line FROM spend_lines
WHERE NOT coalesce(contains(line, 'Channel'), false)"""


def spend_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per training file: header, blank, valid and invalid line counts."""
    return V.parse_report(_lines(spark, root, "spend_lines"), width=WIDTH)


def training_points(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Valid, non-header spending vectors (repeats kept)."""
    lines = V.drop_header_lines(_lines(spark, root, "spend_lines"))
    return V.parse_vectors(lines, width=width).where("valid")


def fit_and_summarise(points: DataFrame, runs: int = RUNS, seed: int = SEED, k: int = K,
                      max_iter: int = MAX_ITER) -> DataFrame:
    """Best of ``runs`` seeded fits, as (cluster, center, size, cost)."""
    prepared = KM.prepare(points)
    try:
        _, _, centres = KM.best_of_runs(prepared, runs=runs, seed=seed, k=k, max_iter=max_iter)
        # The summary is tiny (k rows); materialise it before releasing the cache.
        rows = KM.cluster_summary(prepared, centres).collect()
    finally:
        prepared.unpersist()
    return points.sparkSession.createDataFrame(
        rows, "cluster int, center array<double>, size bigint, cost double")


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """8-cluster K-means on valid spending vectors: centres, sizes and cost.

    The header, blank, valid and invalid line counts of the training files
    are written beside it (``report`` under a fresh shared folder).
    """
    V.parse_report(_lines(spark, root, "spend_lines"), width=WIDTH) \
        .write.parquet(f"{run_folder(spark, 'kmeans-fit')}/report")
    return fit_and_summarise(training_points(spark, root))


def kmeans_best_of_runs(spark: SparkSession, root: str, runs: int = RUNS,
                        seed: int = SEED) -> DataFrame:
    """Cost of each seeded run and the chosen (lowest-cost) run.

    The chosen centres are written as a table under the shared folder.
    """
    prepared = KM.prepare(training_points(spark, root))
    try:
        costs, chosen, centres = KM.best_of_runs(prepared, runs=runs, seed=seed, k=K, max_iter=MAX_ITER)
    finally:
        prepared.unpersist()
    KM.centre_table(spark, centres).write.parquet(f"{run_folder(spark, 'kmeans-centres')}")
    return spark.createDataFrame([(r, c, r == chosen) for r, c in costs],
                                 "run int, cost double, chosen boolean")


def kmeans_choose_k(spark: SparkSession, root: str, least: int = 2, most: int = 12) -> DataFrame:
    """Centres, cost and silhouette of the spending clusters for each number of them.

    ``chosen`` marks the highest silhouette, on a tie that of fewer clusters.
    """
    prepared = KM.prepare(training_points(spark, root))
    try:
        sizes = range(least, most + 1)
        fits = [(k, m.centres.tolist(), m.cost, m.silhouette) for k, m in zip(sizes, fit_many(prepared, sizes, RUNS, SEED, MAX_ITER))]
    finally:
        prepared.unpersist()
    best = max((f for f in fits if f[3] is not None), key=lambda f: (f[3], -f[0]), default=None)
    return spark.createDataFrame([(*f, f is best) for f in fits],
                                 "k int, centers array<array<double>>, cost double, silhouette double, chosen boolean")


def first_valid_centres(spark: SparkSession, root: str, k: int = K) -> list[list[float]]:
    """The first ``k`` valid spending vectors in (file_name, line_no) order.

    A top-k (``orderBy`` + ``limit``) keeps k rows per partition; only k rows
    reach the driver.
    """
    pts = training_points(spark, root).orderBy("file_name", "line_no").limit(k)
    return [list(r["features"]) for r in pts.collect()]


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring line with its nearest given centre and the distance to it."""
    centres = first_valid_centres(spark, root)
    probes = V.parse_vectors(_lines(spark, root, "probe_lines"), width=WIDTH)
    return KM.assign(probes, centres)


def kmeans_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Members, squared error and member mean per given centre."""
    centres = first_valid_centres(spark, root)
    return KM.cluster_profile(training_points(spark, root), centres)


def order_spend_lines(orders: DataFrame) -> DataFrame:
    """One text line 'channel,orders,total,largest' per customer, plus a header."""
    price = F.floor(F.col("o_totalprice")).cast("bigint")
    per = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("t"), F.max(price).alias("m"))
    line = F.concat_ws(",", ((F.col("o_custkey") % 2) + 1).cast("string"),
                       F.col("n").cast("string"), F.col("t").cast("string"),
                       F.col("m").cast("string"))
    body = per.select(F.col("o_custkey").alias("id"), line.alias("line"))
    header = orders.sparkSession.createDataFrame(
        [(None, "Channel,Orders,Total,Largest")], "id bigint, line string")
    return body.unionByName(header)


def order_spend_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """K-means over customers' order spending profiles from the orders table."""
    lines = V.drop_header_lines(order_spend_lines(read_table(spark, root, "orders")))
    points = V.parse_vectors(lines, width=4, keep=("id",)).where("valid")
    return fit_and_summarise(points)


def embedding_kmeans(spark: SparkSession, root: str, dims: int = 64) -> DataFrame:
    """K-means over the shared embedding vectors (finite, ``dims`` wide)."""
    emb = KM.finite_vectors(read_table(spark, root, "embeddings"), "embedding", dims)
    return fit_and_summarise(emb.select("features"))


PARSE_VECTORS_SQL = f"""WITH p AS (SELECT file_name, line_no, {duck.vector('line')} AS features
                                   FROM spend_lines)
SELECT file_name, line_no, features, {duck.vector_valid('features', 8)} AS valid FROM p"""

SPEND_PARSE_REPORT_SQL = f"""WITH p AS (
  SELECT file_name, CASE WHEN contains(line, 'Channel') THEN 'header'
                         WHEN {duck.trim_control('line')} = '' THEN 'blank'
                         WHEN {duck.vector_valid(duck.vector('line'), 8)} THEN 'valid'
                         ELSE 'invalid' END AS k FROM spend_lines)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE k = 'header') AS header,
       count(*) FILTER (WHERE k = 'blank') AS blank, count(*) FILTER (WHERE k = 'valid') AS valid,
       count(*) FILTER (WHERE k = 'invalid') AS invalid FROM p GROUP BY file_name"""


def kmeans_per_partition(spark: SparkSession, root: str, k: int = K, max_iter: int = MAX_ITER,
                         seed: int = SEED) -> DataFrame:
    """A separate 8-cluster K-means model per training file.

    Output: (file_name, cluster, center, size, cost) with cost the file's
    total squared distance to its own centres.
    """
    points = training_points(spark, root).select("file_name", "features")
    return KG.fit_per_group(points, "file_name", k=k, max_iter=max_iter, seed=seed)


SEGMENT_SCHEMA = "file_name string, cluster int, center array<double>, weight double, n_rows bigint, moved double"


def segment_drift_job(spark: SparkSession, root: str, keep: float = 0.9, job_folder: str | None = None,
                      files_at_once: int = 5_000) -> DataFrame:
    """How the customer segments move from one training file to the next.

    Files come in order of name.  The first one's rows are fitted; each later
    file moves the centres once, and what they stood for before counts ``keep``
    times as much.  Files without valid rows are skipped.  Centres are stored
    after every ``files_at_once`` files, so a run with the same job folder starts
    from the last ones and reads only files with a later name.
    """
    folder = run_folder(spark, "segment-drift", job_folder)
    done = read_mark(spark, f"{folder}/done")
    points = training_points(spark, root).select("file_name", "features")
    segments: list[KD.Segment] = []
    if done is not None:
        # Segments are stored under the first of the steps that were worked on together.
        stored = [s for s in list_numbered(spark, f"{folder}/segments", "step") if s <= done][-1]
        rows = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments/step={stored}")
        name = rows.agg(F.max("file_name")).first()[0]
        segments = [KD.Segment(list(r["center"]), r["weight"], r["n_rows"]) for r in rows.where(F.col("file_name") == name).orderBy("cluster").collect()]
        points = points.where(F.col("file_name") > name)
    first = 0 if done is None else done + 1
    # Lines are parsed once.
    parsed = f"{folder}/parsed/from={first}"
    points.write.mode("overwrite").parquet(parsed)
    points = spark.read.schema("file_name string, features array<double>").parquet(parsed)
    names = [r[0] for r in points.select("file_name").distinct().orderBy("file_name").collect()]
    if not names:
        return (spark.createDataFrame([], SEGMENT_SCHEMA) if done is None
                else spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments").drop("step"))
    # Rows are put in order of their steps, so that each pass reads its own only; a long file is shared by several tasks.
    steps = spark.createDataFrame(list(enumerate(names, first)), "step int, file_name string")
    arranged = f"{folder}/points/from={first}"
    (points.join(F.broadcast(steps), "file_name").select("step", "features").repartitionByRange("step", F.xxhash64("features"))
     .write.mode("overwrite").parquet(arranged))
    points = spark.read.schema("step int, features array<double>").parquet(arranged)
    end = first + len(names)
    while first < end:
        if segments:
            group = range(first, min(first + files_at_once, end))
            found = KD.follow_steps(segments, points.where(F.col("step").between(group[0], group[-1])), group, keep)
        else:
            group = range(first, first + 1)
            found = [KD.first_segments(points.where(F.col("step") == first), K, RUNS, SEED, MAX_ITER)]
        rows = [(names[step - end], i, s.center, s.weight, s.n_rows, s.moved) for step, after in zip(group, found) for i, s in enumerate(after)]
        spark.createDataFrame(rows, SEGMENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/segments/step={first}")
        write_mark(spark, f"{folder}/done", group[-1])
        segments, first = found[-1], group[-1] + 1
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments").drop("step")


def spend_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit K-means on the training files, store the centres, score the probes.

    Writes under a fresh folder in the shared folder: ``report`` (header,
    valid and invalid training lines per file) and ``centres`` (cluster,
    center, size, cost).  Returns every probe line with its nearest stored
    centre; scoring is one projection with the centres inlined, run on the
    executors.
    """
    out = run_folder(spark, "spend-clustering")
    V.parse_report(_lines(spark, root, "spend_lines"), width=WIDTH).write.parquet(f"{out}/report")
    fit_and_summarise(training_points(spark, root)).write.parquet(f"{out}/centres")
    centres = KM.load_centres(spark.read.parquet(f"{out}/centres").select("cluster", "center"))
    probes = V.parse_vectors(_lines(spark, root, "probe_lines"), width=WIDTH)
    return KM.assign(probes, centres)
