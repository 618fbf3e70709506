import random

import pytest
from pyspark.sql import functions as F

from logloom.operators import incidents as I

# Log lines made up for the test.
LINES = {"E": "2026-03-01 10:00:00 ERROR kestrel @@ failed {}",
         "N": "2026-03-01 10:00:01 INFO kestrel @@ ok {}",
         "O": "\tat frame{}",
         "B": " \t"}


def brute_force(seq):
    """Incidents of one ordered source by the state machine, as
    (start, end, n_lines, closed, content)."""
    out, cur = [], None
    for pos, line in seq:
        if line is None or line.strip(" \t\r\n\x0b\x0c") == "":
            continue
        e = "ERROR" in line
        n = "kestrel" in line and "@@" in line and not e
        if cur is None:
            if e:
                cur = [pos, pos, 1, line]
        elif n:
            out.append((cur[0], cur[1], cur[2], True, cur[3]))
            cur = None
        else:
            cur[1], cur[2], cur[3] = pos, cur[2] + 1, cur[3] + line
    if cur:
        out.append((cur[0], cur[1], cur[2], False, cur[3]))
    return out


def frame(spark, seqs):
    rows = [("t", part, pos, line) for part, seq in seqs.items() for pos, line in seq]
    return spark.createDataFrame(rows, "topic string, part_id int, pos bigint, line string")


def run(df, **kw):
    got = I.assemble_incidents(df, **kw).collect()
    return sorted((r.part_id, r.start_pos, r.end_pos, r.n_lines, r.closed, r.content) for r in got)


def expected(seqs):
    return sorted((p, *inc) for p, seq in seqs.items() for inc in brute_force(sorted(seq)))


def seq_of(pattern, start=0, step=1):
    return [(start + i * step, None if c == "-" else LINES[c].format(i)) for i, c in enumerate(pattern)]


def test_fixture_sequences(spark):
    cases = {0: "NON", 1: "OEON", 2: "EBON", 3: "EOEN", 4: "ENNEN", 5: "EO", 6: "E-ON"}
    seqs = {p: seq_of(c) for p, c in cases.items()}
    got = run(frame(spark, seqs))
    assert got == expected(seqs)
    by_part = {}
    for r in got:
        by_part.setdefault(r[0], []).append(r[1:5])
    assert 0 not in by_part
    assert by_part[1] == [(1, 2, 2, True)]
    assert by_part[2] == [(0, 2, 2, True)]
    assert by_part[3] == [(0, 2, 3, True)]
    assert by_part[4] == [(0, 0, 1, True), (3, 3, 1, True)]
    assert by_part[5] == [(0, 1, 2, False)]


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_random_sequences_across_small_chunks(spark, seed):
    rng = random.Random(seed)
    seqs = {}
    for part in range(12):
        n = rng.randint(0, 60)
        pattern = "".join(rng.choice("EEONNB-") for _ in range(n))
        # gaps in positions and a shuffled landing order
        seq = seq_of(pattern, start=rng.randint(0, 50), step=rng.choice([1, 3]))
        rng.shuffle(seq)
        seqs[part] = seq
    df = frame(spark, seqs)
    # chunks of two or four positions put incidents across many chunks
    assert run(df, chunk_bits=1) == expected(seqs)
    assert run(df, chunk_bits=2) == expected(seqs)
    assert run(df, chunk_bits=16) == expected(seqs)


@pytest.mark.parametrize("bits", [1, 16])
def test_separator_and_opening_key(spark, bits):
    seqs = {0: seq_of("NNOOBEOEBON")}
    df = frame(spark, seqs).withColumn("msg_key", F.concat(F.lit("k"), F.col("pos").cast("string")))
    r = I.assemble_incidents(df, separator="\n", carry=("msg_key",), carry_last=("msg_key",),
                             chunk_bits=bits).collect()[0]
    assert r.content == "\n".join(line for _, line in seqs[0][5:10] if line.strip())
    assert (r.first_msg_key, r.start_pos, r.end_pos, r.n_lines, r.closed) == ("k5", 5, 9, 4, True)
    assert r.last_msg_key == "k9"


def test_summary_brief_and_time(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, 1, True, "  2026-03-01 10:00:00.123 ERROR x" + "y" * 200),
         ("t", 0, 5, 5, True, "single"),
         ("t", 0, 9, 9, True, "a  b")],
        "topic string, part_id int, start_pos long, end_pos long, closed boolean, content string")
    rows = {r.start_pos: r for r in I.summarize_incidents(df).collect()}
    assert len(rows[0].brief) == 100 and rows[0].log_time == "10:00:00.123"
    assert rows[5].log_time is None
    assert rows[9].log_time == ""


def test_ties_order_by_line(spark):
    rows = [(0, 1, "kestrel @@ a"), (0, 1, "ERROR z"), (0, 2, "other"), (0, 3, "kestrel @@ b"),
            (None, 1, "ERROR n")]
    df = spark.createDataFrame(rows, "part_id int, pos bigint, line string")
    got = sorted((tuple(r) for r in I.assemble_incidents(
        df, keys=("part_id",), tie="line", null_keys=True)
        .select("part_id", "start_pos", "end_pos", "n_lines", "closed").collect()),
        key=lambda t: (t[0] is not None, t))
    # at pos 1 'ERROR z' sorts before 'kestrel @@ a', which closes it at once
    assert got == [(None, 1, 1, 1, False), (0, 1, 1, 1, True)]


def test_no_lines_and_only_blank_lines(spark):
    empty = spark.createDataFrame([], "topic string, part_id int, pos bigint, line string")
    assert I.assemble_incidents(empty).count() == 0
    blanks = frame(spark, {0: seq_of("BB-B")})
    assert I.assemble_incidents(blanks).count() == 0


def test_property_many_sources_any_chunking(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.text(alphabet="EEONB-", max_size=40), min_size=1, max_size=8),
           st.integers(min_value=0, max_value=4), st.randoms(use_true_random=False))
    def check(patterns, bits, rnd):
        seqs = {}
        for part, pattern in enumerate(patterns):
            seq = seq_of(pattern, start=rnd.randint(0, 9), step=rnd.choice([1, 2, 5]))
            rnd.shuffle(seq)
            seqs[part] = seq
        assert run(frame(spark, seqs), chunk_bits=bits) == expected(seqs)

    check()
