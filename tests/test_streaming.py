import datetime as dt
import os
import random

import pytest

from logloom.operators import incidents as I
from logloom.sources.broker import LOG_RECORD_SCHEMA, decoded_records
from logloom.streaming import incidents as SI
from logloom.streaming import records as SR
from logloom.streaming.runner import StreamPaths, read_batches, read_latest_batch, run_to_end


def land_batches(spark, folder, batches, start=0):
    # The records the tests land are made up for the tests.
    """Write each batch of (topic, part_id, pos, key, value) rows as one file."""
    for i, rows in enumerate(batches, start):
        df = spark.createDataFrame(
            [(t, p, pos, k.encode() if k is not None else None,
              v.encode() if isinstance(v, str) else v, None) for t, p, pos, k, v in rows],
            LOG_RECORD_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def stream_source(folder):
    return f"{folder}/*"


def test_dedup_stream_across_restart(spark, tmp_path):
    src = str(tmp_path / "landing")
    paths = StreamPaths(str(tmp_path / "dedup"))
    land_batches(spark, src, [[("a", 0, 1, "k", "x"), ("a", 0, 1, "k", "x"), ("b", 0, 1, "k", "y")]])
    run_to_end(SR.dedup_stream(spark, stream_source(src), paths, max_files_per_trigger=1))
    land_batches(spark, src, [[("a", 0, 1, "k", "x"), ("a", 0, 2, "k", "z")]], start=1)
    run_to_end(SR.dedup_stream(spark, stream_source(src), paths, max_files_per_trigger=1))
    rows = read_batches(spark, paths.output("records"), LOG_RECORD_SCHEMA).collect()
    assert sorted((r.topic, r.pos) for r in rows) == [("a", 1), ("a", 2), ("b", 1)]


def test_incident_capture_equals_batch_assembly(spark, tmp_path):
    rng = random.Random(11)
    lines = {"E": "ERROR kestrel @@ fail {}", "N": "INFO kestrel @@ ok {}", "O": "\tat f{}",
             "B": "  "}
    records = []
    for part in range(3):
        for pos in range(rng.randint(20, 70)):
            c = rng.choice("EEONNB")
            records.append(("t", part, pos, f"h{part}", lines[c].format(pos)))
    # Land in a shuffled order, cut into several files, with some replays.
    order = records[:] + rng.sample(records, 10)
    rng.shuffle(order)
    cuts = sorted(rng.sample(range(1, len(order)), 5))
    batches = [order[a:b] for a, b in zip([0] + cuts, cuts + [len(order)])]
    src = str(tmp_path / "landing")
    land_batches(spark, src, batches[:3])
    paths = StreamPaths(str(tmp_path / "capture"))
    run_to_end(SI.capture_incidents(spark, stream_source(src), paths, chunk_bits=3, span_bits=4,
                                    max_files_per_trigger=1))
    # Stop, land the rest, resume from the checkpoint.
    land_batches(spark, src, batches[3:], start=3)
    run_to_end(SI.capture_incidents(spark, stream_source(src), paths, chunk_bits=3, span_bits=4,
                                    max_files_per_trigger=1))
    got = sorted(tuple(r) for r in SI.closed_documents(spark, paths)
                 .select("part_id", "start_pos", "end_pos", "n_lines", "content").collect())
    all_df = spark.createDataFrame(
        [(t, p, pos, k.encode(), v.encode(), None) for t, p, pos, k, v in records], LOG_RECORD_SCHEMA)
    want = sorted(tuple(r) for r in I.assemble_incidents(decoded_records(all_df, with_key=False))
                  .where("closed").select("part_id", "start_pos", "end_pos", "n_lines", "content")
                  .collect())
    assert got == want
    counts = read_latest_batch(spark, paths.output("counts"), SI.COUNT_SCHEMA).collect()
    assert [(r.n_closed, r.n_lines) for r in counts] == [(len(want), sum(w[3] for w in want))]
    assert os.path.isdir(paths.checkpoint)


def test_jobs_accept_a_stream_and_broker_options(spark, tmp_path):
    from logloom.sources.broker import broker_options, parse_topics, read_log_stream
    assert parse_topics(" svc-log , edge-log,,") == ["svc-log", "edge-log"]
    opts = broker_options("h:9092", "a, b", group_id="g1")
    assert opts == {"kafka.bootstrap.servers": "h:9092", "subscribe": "a,b",
                    "startingOffsets": "earliest", "kafka.group.id": "g1"}
    src = str(tmp_path / "landing")
    land_batches(spark, src, [[("a", 0, 1, "k", "x"), ("b", 0, 1, "k", "y"), ("a", 0, 1, "k", "x")]])
    stream = read_log_stream(spark, stream_source(src))
    paths = StreamPaths(str(tmp_path / "job"))
    run_to_end(SR.dedup_stream(spark, stream, paths, topics="a"))
    rows = read_batches(spark, paths.output("records"), LOG_RECORD_SCHEMA).collect()
    assert [(r.topic, r.pos) for r in rows] == [("a", 1)]


def test_agent_event_stream_drops_repeated_deliveries(spark, tmp_path):
    import datetime as dt

    from logloom.sources.agents import AGENT_EVENT_SCHEMA
    t0 = dt.datetime(2026, 3, 1)
    rows = [(t0, {"host": "h", "seq": "1"}, b"a\n"), (t0, {"host": "h", "seq": "1"}, b""),
            (t0, {"host": "h", "seq": "1"}, None), (t0, {"host": "h", "seq": "2"}, b"a\n")]
    src = str(tmp_path / "landing")
    for i, batch in enumerate([rows, rows[:2] + [(t0, {"Host": "h", "seq": "1"}, b"a\n")]]):
        spark.createDataFrame(batch, AGENT_EVENT_SCHEMA).coalesce(1).write.parquet(f"{src}/part-{i}")
    paths = StreamPaths(str(tmp_path / "job"))
    run_to_end(SR.agent_event_stream(spark, stream_source(src), paths, max_files_per_trigger=1))
    got = read_batches(spark, paths.output("events"),
                       "recv_time timestamp, host string, file string, seq bigint, "
                       "sent_at timestamp, line string").collect()
    # four distinct events, plus one whose header name differs only in case
    assert sorted(((r.seq, r.line) for r in got), key=repr) == sorted(
        [(1, "a"), (1, ""), (1, None), (2, "a"), (1, "a")], key=repr)


def capture(spark, src, paths):
    run_to_end(SI.capture_incidents(spark, stream_source(src), paths, chunk_bits=2, span_bits=3,
                                    max_files_per_trigger=1))


def test_a_batch_repeated_after_a_stop_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    """The job stops after a batch has written its incidents and before it is committed."""
    error, normal, other = "ERROR kestrel @@ bad", "INFO kestrel @@ ok", "\tat f"
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    first = [("t", 0, pos, "h", line) for pos, line in enumerate([error, other, normal] * 6)]
    land_batches(spark, src, [first])
    capture(spark, src, paths)
    land_batches(spark, src, [[("t", 0, 30, "h", error), ("t", 0, 31, "h", normal), ("u", 1, 5, "h", error)]], start=1)

    def stop(documents):
        raise OSError("the machine is gone")

    for _ in range(2):
        with monkeypatch.context() as patch:
            patch.setattr(SI, "closed_counts", stop)
            with pytest.raises(Exception, match="the machine is gone"):
                capture(spark, src, paths)
        assert SI.closed_documents(spark, paths).count() == 6  # what was published before
    # Late lines: one splits the first incident, one closes the open one.
    land_batches(spark, src, [[("u", 1, 6, "h", normal), ("t", 0, 18, "h", error), first[0]]], start=2)
    capture(spark, src, paths)
    rows = SI.closed_documents(spark, paths).collect()
    places = sorted((r.topic, r.start_pos, r.end_pos, r.n_lines) for r in rows)
    assert places == [*[("t", p, p + 1, 2) for p in range(0, 18, 3)], ("t", 18, 30, 2), ("u", 5, 5, 1)]
    assert len({r.incident_id for r in rows}) == 8 and all(r.brief for r in rows)
    counts = read_latest_batch(spark, paths.output("counts"), SI.COUNT_SCHEMA).collect()
    assert sorted(map(tuple, counts)) == [("t", 7, 14), ("u", 1, 1)]


def test_capture_of_thousands_of_sources(spark, tmp_path):
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    land_batches(spark, src, [[("t", part, pos, "h", line) for part in range(5_000)
                               for pos, line in ((1, "ERROR x"), (2, "kestrel @@ ok"))]])
    run_to_end(SI.capture_incidents(spark, stream_source(src), paths))
    assert SI.closed_documents(spark, paths).count() == 5_000


def test_a_first_delivery_is_kept_however_old_it_is(spark, tmp_path):
    src, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "job"))
    for i, day in enumerate((14, 1, 14)):
        row = ("t", 0, day, None, b"x", dt.datetime(2026, 3, day))
        spark.createDataFrame([row], LOG_RECORD_SCHEMA).write.parquet(f"{src}/part-{i}")
    run_to_end(SR.dedup_stream(spark, stream_source(src), paths, max_files_per_trigger=1))
    assert sorted(r.pos for r in read_batches(spark, paths.output("records"), LOG_RECORD_SCHEMA).collect()) == [1, 14]
