import datetime as dt

from logloom.plans import events as E
from logloom.sources.agents import AGENT_EVENT_SCHEMA, typed_events, unique_events

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_headers_case_insensitive_first_wins_and_body_line(spark):
    # Agent events made up for the test.
    rows = [
        (T0, {"Host": "a", "file": "/f", "seq": "7", "timestamp": "1772323200000"}, b"x ERROR y\r\n"),
        (T0, {"host": "b", "seq": "x1"}, b"line\n\n"),
        (T0, {}, None),
        (T0, {"host": "b", "seq": "x1"}, b"line\n\n"),
    ]
    df = spark.createDataFrame(rows, AGENT_EVENT_SCHEMA)
    got = sorted(typed_events(unique_events(df)).collect(), key=lambda r: str(r.host))
    assert len(got) == 3
    assert (got[0].host, got[0].file, got[0].seq, got[0].line) == (None, None, None, None)
    assert (got[1].host, got[1].file, got[1].seq, got[1].line) == ("a", "/f", 7, "x ERROR y")
    assert got[1].sent_at == got[1].recv_time  # both are 2026-03-01 00:00 UTC
    assert (got[2].host, got[2].seq, got[2].line) == ("b", None, "line\n")


def brute_force_incidents(rows):
    """Incidents per (host, file) in seq order from python rows."""
    best = {}
    for r in rows:
        if r.host is None or r.file is None or r.seq is None:
            continue
        key = (r.host, r.file, r.seq)
        cand = (r.recv_time, r.line is not None, r.line or "")
        if key not in best or cand < best[key][0]:
            best[key] = (cand, r.line)
    ws = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
        chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}
    per = {}
    for (h, f, s), (_, line) in best.items():
        per.setdefault((h, f), []).append((s, line))
    out = set()
    for (h, f), lines in per.items():
        cur = None
        for s, line in sorted(lines):
            if line is None or all(ch in ws for ch in line):
                continue
            err = "ERROR" in line
            norm = "kestrel" in line and "@@" in line and not err
            if cur is None:
                if err:
                    cur = [s, s, 1, line]
            elif norm:
                out.add((h, f, cur[0], cur[1], cur[2], True, cur[3]))
                cur = None
            else:
                cur[1], cur[2], cur[3] = s, cur[2] + 1, cur[3] + line
        if cur:
            out.add((h, f, cur[0], cur[1], cur[2], False, cur[3]))
    return out


def test_event_incidents_match_a_brute_force_scan(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = E.events(spark, root).collect()
    got = {tuple(r) for r in E.event_incidents(spark, root).collect()}
    assert got == brute_force_incidents(rows)


def test_header_counts_laws(spark, data_root):
    root = f"{data_root}/sf0.01"
    counts = E.event_header_counts(spark, root).collect()
    n_events = E.events(spark, root).count()
    assert sum(r.n_events for r in counts) == n_events
    assert all(r.missing >= 0 for r in counts)
    assert all((r.min_seq is None) == (r.max_seq is None) for r in counts)
