"""Rebuilding log files from pushed events, against a plain loop over them."""

import datetime as dt
import random

import pytest

from logloom.operators.sequences import uncovered_ranges
from logloom.plans.events import file_repair_job, resend_requests
from logloom.sources.agents import AGENT_EVENT_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def rebuild(events):
    best, aside = {}, 0
    for at, headers, body in set((at, tuple(headers.items()), body) for at, headers, body in events):
        named = {}
        for name, value in headers:
            named.setdefault(name.lower(), value)
        host, file, seq = named.get("host"), named.get("file"), named.get("seq")
        digits = (seq or "").lstrip("+-") if len(seq or "") - len((seq or "").lstrip("+-")) <= 1 else ""
        if host is None or file is None or not (digits.isascii() and digits.isdigit()) or not -(2**63) <= int(seq) < 2**63:
            aside += 1
            continue
        line = None if body is None else body.decode("utf-8", "replace")
        for end in ("\r\n", "\n"):
            if line is not None and line.endswith(end):
                line = line[: -len(end)]
                break
        key = (host, file, int(seq))
        rank = (at, line is not None, line or "")
        best[key] = min(best.get(key, rank), rank)
    rows, last = [], {}
    for host, file, seq in sorted(best):
        _, given, line = best[host, file, seq]
        before = last.get((host, file))
        rows.append((host, file, seq, line if given else None, before, before is not None and before < seq - 1))
        last[host, file] = seq
    return rows, aside


@pytest.mark.parametrize("chunk_bits", [1, 3, 16])
def test_files_are_rebuilt_with_their_gaps(spark, tmp_path, chunk_bits):
    # Events are made up for the test: gaps, repeats, rival deliveries, odd headers and extreme numbers.
    draw = random.Random(7)
    seqs = [str(draw.randrange(-40, 60)) for _ in range(150)] + ["+5", "007", str(2**63 - 1), str(-(2**63)), str(2**63), "1.0", "", "--3", " 4", None]
    bodies = [b"x\n", b"x\r\n", b"\n\n", b"", None, b"\xff\xfe tail\n", "é".encode()]
    events = [
        (T0 + dt.timedelta(seconds=draw.randrange(5)), {draw.choice(["host", "HOST"]): draw.choice("ab"), "File": draw.choice("fF"), "seq": seq}, draw.choice(bodies)) for seq in seqs
    ]
    events += [(T0, {}, b"no headers"), (T0, {"host": "a", "seq": "1"}, b"no file"), *events[:20]]
    spark.createDataFrame(events, AGENT_EVENT_SCHEMA).repartition(3).write.parquet(str(tmp_path / "agent_events.parquet"))
    folder = str(tmp_path / "job")
    found = sorted(map(tuple, file_repair_job(spark, str(tmp_path), chunk_bits, folder).collect()), key=lambda r: r[:3])
    expected, aside = rebuild(events)
    assert found == expected
    assert spark.read.parquet(f"{folder}/set_aside").count() == aside
    gaps = [(host, file, before + 1, seq - 1, seq - before - 1) for host, file, seq, _, before, gap in expected if gap]
    assert sorted((*r[:4], int(r[4])) for r in spark.read.parquet(f"{folder}/missing").collect()) == sorted(gaps)


def test_no_events_give_no_files(spark, tmp_path):
    spark.createDataFrame([], AGENT_EVENT_SCHEMA).write.parquet(str(tmp_path / "agent_events.parquet"))
    assert file_repair_job(spark, str(tmp_path)).count() == 0


def test_missing_lines_are_asked_for_once(spark, tmp_path):
    # Events and tasks are made up for the test.
    def land(host, *seqs):
        rows = [(T0, {"host": host, "file": "f", "seq": str(seq)}, b"x") for seq in seqs]
        spark.createDataFrame(rows, AGENT_EVENT_SCHEMA).write.mode("append").parquet(str(tmp_path / "agent_events.parquet"))

    def plan(*tasks):
        spark.createDataFrame(tasks, "host string, file_path string, status string").write.mode("overwrite").parquet(str(tmp_path / "repair_tasks.parquet"))

    def requests():
        found = resend_requests(spark, str(tmp_path), str(tmp_path / "job"))
        return sorted((r.host, r.file, r.first_missing, r.last_missing, r.n_ranges, int(r.n_missing)) for r in found.collect())

    land("a", 1, 5, 6, 9)
    land("b", -3, 70_000)
    land("whole", 1, 2)
    plan(("b", "f", " Running"), ("a", "f", "done"), ("a", "other", "queued"), ("a", None, "queued"), (None, "f", "queued"))
    assert requests() == [("a", "f", 2, 8, 2, 5)]
    assert requests() == []
    # One asked range is partly filled, a new one opens behind the file's end and the other file's task has ended.
    land("a", 3, 12)
    plan(("b", "f", "failed"))
    assert requests() == [("a", "f", 10, 11, 1, 2), ("b", "f", -2, 69_999, 1, 70_002)]
    assert requests() == []


def test_ranges_within_others_are_covered(spark):
    draw = random.Random(2)
    schema = "k int, low long, high long"
    covers = [(draw.randrange(2), low, low + draw.randrange(200_000)) for low in (draw.randrange(-500_000, 500_000) for _ in range(30))]
    ranges = [(k, low, low + draw.randrange(100_000)) for k in (0, 1, 2) for low in draw.sample(range(-500_000, 500_000), 100)] + covers[:1]
    left = uncovered_ranges(spark.createDataFrame(ranges, schema), spark.createDataFrame(covers, schema), ["k"], "low", "high")
    expected = [r for r in ranges if not any(c[0] == r[0] and c[1] <= r[1] and r[2] <= c[2] for c in covers)]
    assert 100 < len(expected) < 300
    assert sorted(map(tuple, left.collect())) == sorted(expected)
