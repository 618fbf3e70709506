"""Incident capture: how much a batch writes, and times of incidents under any batch cuts."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from logloom.sources.broker import LOG_RECORD_SCHEMA
from logloom.streaming import incidents as SI
from logloom.streaming.runner import StreamPaths, read_batches, run_to_end

# Lines and times are made up for the tests.
LINES = {"E": b"ERROR kestrel @@ bad", "N": b"INFO kestrel @@ ok", "O": b"\tat f", "B": b"  "}
START = dt.datetime(2026, 3, 1)


def land(spark, folder, number, rows):
    """Write rows of (part, pos, class, minutes) as one file."""
    records = [("t", part, pos, None, LINES[cls], START + dt.timedelta(minutes=at)) for part, pos, cls, at in rows]
    spark.createDataFrame(records, LOG_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{number:03d}")


def capture(spark, folder, paths, span_bits=3):
    run_to_end(SI.capture_incidents(spark, f"{folder}/*", paths, chunk_bits=2, span_bits=span_bits, max_files_per_trigger=1))


def files(path):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_two_lines_beside_a_long_source_write_two_spans_at_most(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SI, "bucket_of", lambda keys: SI.F.lit(0))  # both sources share every folder
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    land(spark, src, 0, [(0, pos, "EN"[pos % 2], pos) for pos in range(320)] + [(1, 0, "E", 0), (1, 1, "N", 0)])
    capture(spark, src, paths)
    seen = files(paths.output("incidents"))
    assert len({os.path.dirname(name) for name in seen}) >= 40
    for number, pos in ((1, 322), (2, 324), (3, 326)):
        land(spark, src, number, [(0, pos, "E", pos), (0, pos + 1, "O", pos)])
        capture(spark, src, paths)
        now = files(paths.output("incidents"))
        written = {os.path.dirname(name) for name, at in now.items() if seen.get(name) != at}
        assert 1 <= len(written) <= 2
        seen = now
    # Each span has two versions at most, however often it was written.
    assert max(Counter(name.split("/batch=")[0] for name in {os.path.dirname(name) for name in seen}).values()) <= 2
    assert SI.current_documents(spark, paths).count() == 162


def timed(rows):
    """Incidents as (part, start, opened, closed, lines, watermark), line by line."""
    found = []
    for part in {row[0] for row in rows}:
        incident, watermark = None, 0
        for _, pos, cls, at in sorted(set(row for row in rows if row[0] == part)):
            watermark = max(watermark, at)
            if cls == "N" and incident:
                found.append((part, *incident[:2], at, incident[2], watermark))
                incident = None
            elif cls == "E" and not incident:
                incident = [pos, at, 1]
            elif cls in "EO" and incident:
                incident[2] += 1
        if incident:
            found.append((part, *incident[:2], None, incident[2], None))
    return found


@pytest.mark.parametrize("cuts, seed", [([], 1), ([40, 90], 2), ([5, 60, 61], 3)])
def test_bursts_and_alerts_do_not_depend_on_batches(spark, tmp_path, cuts, seed):
    draw = random.Random(5)
    rows = [(part, pos, draw.choice("EEONNB"), 4 * pos + draw.choice([0, 0, 0, 7, -30, 400])) for part in range(3) for pos in range(45)]
    rows += [(3, pos, cls, 10) for pos, cls in enumerate("NEO")]  # a source that falls silent
    landed = rows + rows[:9]
    random.Random(seed).shuffle(landed)
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    for number, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(landed)])):
        land(spark, src, number, landed[first:last])
        capture(spark, src, paths, span_bits=4)  # every batch after a restart

    incidents, latest = timed(rows), max(row[3] for row in rows)
    expected = Counter()
    for _, _, opened, closed, lines, watermark in incidents:
        if closed is not None:
            window = opened // 10 * 10
            late = watermark > window + 10 + 60
            expected[None if late else START + dt.timedelta(minutes=window)] += 1000 + lines
    found = SI.incident_bursts(spark, paths, delay_s=3600).collect()
    assert {r.window_start: 1000 * r.n_incidents + r.n_lines for r in found} == expected and None in expected

    lasting = {(part, start) for part, start, opened, closed, *_ in incidents if (latest if closed is None else closed) - opened > 60}
    held = [(r.part_id, r.start_pos) for r in SI.lasting_incidents(spark, paths).collect()]
    assert sorted(held) == sorted(lasting) and (3, 1) in lasting
    # What was raised and not taken back is what holds in the end; nothing is raised twice in between.
    state = Counter()
    for r in sorted(read_batches(spark, paths.output("alerts"), SI.ALERT_SCHEMA + ", batch int").select("*").collect(), key=str):
        state[r.part_id, r.start_pos] += 1 if r.raised else -1
    assert {key for key, n in state.items() if n} == lasting and set(state.values()) <= {0, 1}


def test_alerts_are_written_by_the_tasks_that_find_them(spark, tmp_path):
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    land(spark, src, 0, [(part, pos, cls, 90 * pos) for part in range(40) for pos, cls in enumerate("EON")])
    capture(spark, src, paths)
    alerts = paths.batch_output("alerts", 0)
    assert spark.read.parquet(alerts).count() == 40
    # One file would mean that a single task read all incidents of the batch, with their text.
    assert len(files(alerts)) > 1


def test_sources_that_share_a_range_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SI, "bucket_of", lambda keys: SI.F.lit(0))  # all sources share one folder
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    land(spark, src, 0, [(part, pos, cls, pos) for part in range(40) for pos, cls in enumerate("EON")])
    capture(spark, src, paths)
    for store in ("records", "incidents"):
        stored = spark.read.parquet(paths.output(store)).where("topic is not null").select("part_id", "_metadata.file_path").distinct().collect()
        assert len(stored) == 40  # each source's lines stay together
        assert len({file for _, file in stored}) > 1


def test_steps_of_a_long_time_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SI, "STEPS_PER_FILE", 50, raising=False)
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    land(spark, src, 0, [(part, pos, "EON"[pos % 3], 10 * pos) for part in range(8) for pos in range(30)])
    capture(spark, src, paths)
    land(spark, src, 1, [(0, 30, "E", 300), (0, 31, "N", 310)])
    capture(spark, src, paths)
    steps = read_batches(spark, paths.output("steps"), SI.STEP_SCHEMA)
    assert steps.count() == 8 * 30 + 2
    assert len(files(paths.batch_output("steps", 0))) > 1
    assert len(files(paths.batch_output("steps", 1))) == 1  # a small batch leaves no crowd of small files


def test_a_delay_that_is_no_multiple_of_the_step_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="multiple"):
        SI.incident_bursts(spark, StreamPaths(str(tmp_path)), delay_s=7)
