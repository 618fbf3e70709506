"""Jobs that run twice with one folder on a growing table end where a single run does."""

import datetime as dt
from collections import Counter

import pytest

from logloom import __main__ as cli
from logloom.plans import streams, tasks
from logloom.sources.agents import AGENT_EVENT_SCHEMA
from logloom.sources.broker import LOG_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1)
JOBS = ["running_count_job", "seeded_running_counts", "stream_error_key_counts", "stream_record_dedup", "line_echo_parse_job", "agent_event_ingest_job",
        "error_capture_job", "stream_incident_counts", "stream_incident_bursts", "incident_alert_job"]


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of tables, and a function that lets some more rows land there; the rows are made up."""
    lines = ["ERROR kestrel @@ bad", "\tat f", "INFO kestrel @@ ok", "", "ERROR x"]
    records = [("svc-log", i % 2, i, f"h{i % 3}".encode(), lines[i % 5].encode(), T0 + dt.timedelta(minutes=20 * i)) for i in range(40)]
    events = [(T0, {"host": "h", "file": "f", "seq": str(i)}, b"line\n") for i in range(40)]
    spark.createDataFrame([("ERROR x", 3)], "line string, n long").write.parquet(str(tmp_path / "initial_counts.parquet"))

    def grow(first, last):
        # Some rows land again each time.
        for name, rows, schema in (("log_records", records, LOG_RECORD_SCHEMA), ("agent_events", events, AGENT_EVENT_SCHEMA)):
            spark.createDataFrame(rows[max(0, first - 3) : last], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    return str(tmp_path), grow


def result(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("name", JOBS)
def test_streaming_jobs_go_on_where_they_stopped(spark, tables, name):
    root, grow = tables
    job = getattr(streams, name)
    grow(0, 22)
    first = result(job(spark, root, job_folder=f"{root}/job"))
    grow(22, 40)
    second = result(job(spark, root, job_folder=f"{root}/job"))
    assert second == result(job(spark, root)) != first


def test_polling_from_the_command_line_resumes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def poll(n, out):
        spark.range(1, n + 1).withColumnRenamed("id", "task_id").write.mode("overwrite").parquet(str(tmp_path / "repair_tasks.parquet"))
        cli.main(["tasks.repair_task_poll_job", str(tmp_path), str(tmp_path / out), "--job-folder", str(tmp_path / "job")])
        return sorted(r.task_id for r in spark.read.parquet(str(tmp_path / out)).collect())

    assert poll(5, "a") == [1, 2, 3, 4, 5]
    assert poll(8, "b") == [6, 7, 8]
    assert tasks.repair_task_poll_job(spark, str(tmp_path), job_folder=str(tmp_path / "job")).count() == 0
