"""Reports over a small log, against rows worked out by hand."""

import datetime as dt

import pytest

from logloom.plans import context

T0 = dt.datetime(2026, 3, 1, 10)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Log lines made up for the test; two of the records land twice.
FAILED = "2026-03-01 09:59:58 ERROR kestrel @@ disk 12 full"
RECORDS = [
    ("svc", 0, 0, b"a", b"kestrel @@ start", at(0)),
    ("svc", 0, 1, b"a", FAILED.encode(), at(1)),
    ("svc", 0, 2, b"b", b"\tat frame", at(2)),
    ("svc", 0, 3, b"b", b" ", at(3)),
    ("svc", 0, 5, b"a", b"kestrel @@ ok", at(4)),
    ("svc", 0, 6, None, b"ERROR kestrel @@ disk 7 full", at(61)),
    ("edge", 0, 0, b"b\xff", b"ERROR lost", at(70)),
    ("edge", 0, 1, b"b", b"bad \xff", at(71)),
    ("edge", 0, 2, b"b", b"kestrel @@ ok", at(72)),
]


@pytest.fixture(scope="module")
def small_log(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small-log")
    rows = [*RECORDS, RECORDS[1], RECORDS[6]]
    spark.createDataFrame(rows[::-1], "topic string, part_id int, pos long, msg_key binary, msg_value binary, ts timestamp").write.parquet(f"{root}/log_records.parquet")
    return str(root)


SIGNATURE = "ERROR kestrel @@ disk # full"


def test_context_comes_from_all_topics_and_ends_at_the_limit(spark, tmp_path):
    lines = [
        ("svc", 0, b"a", b"kestrel @@ one", 0), ("edge", 0, b"a", b"kestrel @@ two", 1), ("edge", 1, b"a", b" ", 2), ("svc", 1, b"a", b"ERROR x", 3),
        ("svc", 2, b"a", b"\tat f", 4), ("svc", 3, b"b", b"kestrel @@ ok", 5), ("edge", 2, b"a", b"ERROR y", 6), ("edge", 3, None, b"kestrel @@ z", 7), ("edge", 4, None, b"ERROR w", 8),
    ]
    rows = [(topic, 0, pos, key, value, T0 + dt.timedelta(seconds=second)) for topic, pos, key, value, second in [*lines, *lines[:4]]]
    spark.createDataFrame(rows, "topic string, part_id int, pos long, msg_key binary, msg_value binary, ts timestamp").write.parquet(f"{tmp_path}/log_records.parquet")
    found = {(r.topic, r.start_pos): (r.msg_key, r.context) for r in context.incident_context_job(spark, str(tmp_path), lines=3, chunk_s=2).collect()}
    assert found == {
        ("svc", 1): ("a", ["kestrel @@ one", "kestrel @@ two"]),
        ("edge", 2): ("a", ["kestrel @@ two", "ERROR x", "\tat f"]),
        ("edge", 4): (None, []),
    }


def test_warning_signs_count_lines_that_an_incident_follows(spark, tmp_path):
    lines = [
        ("a", 0, 0, "kestrel @@ disk 5 slow"), ("a", 1, 300, "ERROR x"), ("a", 2, 301, "\tat f"), ("a", 3, 302, "kestrel @@ ok"),
        ("a", 4, 400, "kestrel  @@ disk 7 slow"), ("a", 5, 1000, "ERROR y"), ("b", 0, 0, "kestrel @@ disk 9 slow"), ("b", 1, 1, "just text"),
    ]
    rows = [(host, n, T0 + dt.timedelta(seconds=second), line) for host, n, second, line in [*lines, *lines[:3]]]
    spark.createDataFrame(rows, "host string, line_no long, ts timestamp, line string").write.parquet(f"{tmp_path}/fleet_log.parquet")
    found = sorted(tuple(row) for row in context.incident_warning_signs(spark, str(tmp_path)).collect())
    assert found == [("just text", 1, 0, 0.0, 0.0), ("kestrel @@ disk slow", 3, 2, pytest.approx(2 / 3), pytest.approx(5 / 3)), ("kestrel @@ ok", 1, 0, 0.0, 0.0)]
