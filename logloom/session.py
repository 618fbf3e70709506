"""Session construction and the shared working folder.

Jobs that cut lineage, keep streaming state or write intermediate tables use
the folder the cluster names in ``spark.checkpoint.dir``.  It must be a
shared file system on a cluster.  Only a session that runs in one process gets
a temporary folder of its own when none is named.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Incremental, spillable state for the streaming jobs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "logloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session with a ``local`` or ``local[...]`` master
    (one process, as in tests) gets a fresh temporary folder; any other session
    raises, so a cluster job never writes to machine-local disk by accident.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            value = jdir.get()
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
        value = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running this job")
    return value.rstrip("/")


def run_folder(spark: SparkSession, name: str, chosen: str | None = None) -> str:
    """The folder ``chosen`` for a job, or a fresh one under the shared folder for a single run.

    Either way the session has a folder for checkpoints afterwards.
    """
    fresh = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    return chosen.rstrip("/") if chosen else fresh


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is configured."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)
