"""Merging into the incident store, polling after a stop, and routing."""

import datetime as dt

from logloom.operators.incident_store import merge_incidents
from logloom.plans import classify, incidents, logs, tasks
from logloom.plans.incidents import DOCUMENT_SCHEMA
from logloom.sinks.spans import SpanStore
from logloom.sources.agents import AGENT_EVENT_SCHEMA, typed_events, with_entries
from logloom.sources.broker import LOG_RECORD_SCHEMA


def documents(spark, rows):
    """Documents from (id, position, text)."""
    return spark.createDataFrame([(i, "t", 0, pos, pos, 1, text, text, None) for i, pos, text in rows], DOCUMENT_SCHEMA)


def test_merge_counts_changes_and_writes_only_their_ranges(spark, tmp_path):
    store = SpanStore(spark, str(tmp_path / "store"), DOCUMENT_SCHEMA)
    first = [("a", 1, "x"), ("b", 2, "x"), ("c", 300, "x"), ("d", 900, "x")]
    second = [("a", 1, "x"), ("b", 2, "changed"), ("e", 3, "new"), ("c", 300, "x")]

    def merge(rows, version):
        report = {r.status: r.n for r in merge_incidents(store, documents(spark, rows), version, span_bits=8).collect()}
        held = store.read_latest(store.parts(), version)
        assert sorted((r.incident_id, r.start_pos, r.content) for r in held.collect()) == sorted(rows)
        return report

    def versions():
        return sorted((p.parent.name, p.name) for p in (tmp_path / "store").glob("bucket=*/span=*/batch=*"))

    assert merge(first, 0) == {"inserted": 4, "updated": 0, "unchanged": 0, "deleted": 0}
    assert merge(second, 1) == {"inserted": 1, "updated": 1, "unchanged": 2, "deleted": 1}
    written = versions()
    assert ("span=0", "batch=1") in written and ("span=3", "batch=1") in written and ("span=1", "batch=1") not in written
    assert merge(second, 2) == {"inserted": 0, "updated": 0, "unchanged": 4, "deleted": 0}
    assert versions() == written


def test_incidents_are_routed_to_both_stores(spark, sf0001):
    routed = incidents.route_test_production(spark, sf0001, test_topics=("svc-log",)).collect()
    assert {(r.topic == "svc-log", r.destination) for r in routed} == {(True, "test"), (False, "production")}


def test_times_that_no_timestamp_holds_are_null(spark):
    rows = [(dt.datetime(2026, 3, 1), {"timestamp": text}, None) for text in ("9223372036854775807", "-9223372036854775808", "0", "x")]
    found = typed_events(with_entries(spark.createDataFrame(rows, AGENT_EVENT_SCHEMA)))
    assert [r[0] for r in found.selectExpr("unix_millis(sent_at)").collect()] == [None, None, 0, None]


def test_only_malformed_lines_are_set_aside(spark, tmp_path, monkeypatch):
    # Made-up classifier lines, two of them malformed.
    lines = ["0 1:2 3:1", "1 2:1", "0 1:1", "1 2:3 4:1", "# note", "", "  ", "x 1:1", "0 3:1 2:1"] * 3
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(str(tmp_path / "svm_lines.parquet"))
    monkeypatch.setattr(classify, "run_folder", lambda *_: str(tmp_path / "run"))
    assert classify.log_classifier_job(spark, str(tmp_path)).count() == 1
    aside = spark.read.parquet(str(tmp_path / "run/quarantine"))
    assert sorted({r.line for r in aside.collect()}) == ["0 3:1 2:1", "x 1:1"]


def test_frequent_messages_keep_their_error_bounds(spark, tmp_path):
    counts = {"often": 400, None: 120, "at the share": 20, "below": 9, **{f"rare {i}": 1 for i in range(19_451)}}
    values = [value for value, n in counts.items() for _ in range(n)]
    rows = [("t", 0, i, None, value and value.encode(), None) for i, value in enumerate(values)]
    spark.createDataFrame(rows, LOG_RECORD_SCHEMA).repartition(5).write.parquet(str(tmp_path / "log_records.parquet"))
    found = {r.line: r.approx_n for r in logs.approx_frequent_messages(spark, str(tmp_path)).collect()}
    total = len(values)
    assert {value for value, n in counts.items() if n >= 0.001 * total} <= set(found)
    assert all(counts[value] >= 0.0005 * total and abs(n - counts[value]) <= 0.0005 * total for value, n in found.items())


def test_incident_length_quantiles_of_known_incidents(spark, tmp_path):
    rows, pos = [], 0
    for length in range(1, 101):  # one incident of each length
        for line in ["ERROR bad", *["\tat f"] * (length - 1), "kestrel @@ ok"]:
            rows.append(("t", 0, pos, None, line.encode(), None))
            pos += 1
    spark.createDataFrame(rows, LOG_RECORD_SCHEMA).write.parquet(str(tmp_path / "log_records.parquet"))
    row = incidents.approx_incident_length_quantiles(spark, str(tmp_path)).first()
    assert (row.m, row.p50, row.p90, row.p99) == (100, 50, 90, 99)


def test_polled_rows_come_back_unchanged(spark, sf0001):
    rows = tasks.repair_task_poll_job(spark, sf0001, mark=50)
    assert rows.where("task_id <= 50").count() == 0 and rows.count() > 0
