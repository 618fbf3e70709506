"""Jobs over the polled repair-task table (``repair_tasks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.session import run_folder
from logloom.sinks.documents import read_documents, write_documents
from logloom.sources.relational import poll
from logloom.sources.tables import read_table


def repair_task_poll_job(spark: SparkSession, root: str, mark: int | None = None, job_folder: str | None = None) -> DataFrame:
    """Rows above the mark, appended to a target table; the mark advances.

    The target table and the stored marks live in ``job_folder``, where the
    next poll finds them, or else in a fresh folder under the shared folder.
    """
    base = run_folder(spark, "repair-poll", job_folder)
    tasks = read_table(spark, root, "repair_tasks")
    rows, _ = poll(spark, tasks, "task_id", f"{base}/tasks", f"{base}/marks", mark=mark)
    return rows.select(*tasks.columns)


REPAIR_TASK_POLL_JOB_SQL = "SELECT * FROM repair_tasks"


def document_write(spark: SparkSession, root: str, database: str = "logloom",
                   collection: str = "repair_tasks") -> DataFrame:
    """Write the task rows as documents into an empty collection; read them back."""
    base = run_folder(spark, "documents")
    tasks = read_table(spark, root, "repair_tasks")
    write_documents(tasks, database, collection, base=base)
    return read_documents(spark, database, collection, tasks.schema, base=base)


DOCUMENT_WRITE_SQL = "SELECT * FROM repair_tasks"
