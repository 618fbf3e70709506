from pyspark.sql import functions as F

from logloom.functions.text import classify_line, decode_utf8, is_blank, parse_log_line


def test_decode_replaces_each_maximal_invalid_subsequence(spark):
    # Byte strings made up for the test, several deliberately malformed.
    cases = [b"abc", b"\xff", b"\xe2\x82", b"\xe2\x82a", b"\xc0\xaf", b"\xed\xa0\x80",
             b"\xf4\x90\x80\x80", b"\xf0\x9f\x98", b"a\x80\x80b", b"", None,
             "é€😀".encode(), b"\xe3\xff\xfe\x81\x91", b"line\r\nnext"]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    want = [None if c is None else c.decode("utf-8", "replace") for c in cases]
    assert got == want


def test_blank_follows_jvm_white_space_without_no_break_spaces(spark):
    blank = ["", " ", "\t", "　", "\r\n", "\x1c", " ", "  \t "]
    visible = [" ", " ", " ", "\u0085", "a", " x "]
    rows = [(s, True) for s in blank] + [(s, False) for s in visible] + [(None, True)]
    df = spark.createDataFrame(rows, "s string, want boolean")
    assert all(r[0] == r[1] for r in df.select(is_blank("s"), "want").collect())


def test_line_classes(spark):
    rows = [("2026-03-01 ERROR kestrel @@ boom", "E"), ("x ERRORCODE=5", "E"),
            ("kestrel @@ heartbeat", "N"), ("Kestrel @@ x", "O"), ("kestrel @ x", "O"),
            ("@@ without tag", "O"), ("Error: lower case", "O"), ("  ", "B"), (None, "B")]
    df = spark.createDataFrame(rows, "line string, want string")
    assert all(r[0] == r[1] for r in df.select(classify_line("line"), "want").collect())


def test_parse_log_line_edge_cases(spark):
    rows = ["2024-01-01 10:00:00 ERROR boom", "2024-01-01   10:00:01 INFO ok",
            "\tat a.B.c(B.java:1)", "abcd", "abcd ", "a b", "", "     ", None]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [tuple(r[0]) if r[0] is not None else None
           for r in df.select(parse_log_line(F.col("line"))).collect()]
    assert got == [
        ("2024-01-01", "10:00:00", True, rows[0]),
        ("2024-01-01", "10:00:01", False, rows[1]),
        ("", "at", False, rows[2]),
        ("abcd", None, False, "abcd"),
        ("abcd", None, False, "abcd "),
        None, None, None, None]


def test_parse_log_line_matches_a_brute_force_reader(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    blank = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
        chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}

    def reader(line):
        if line is None or all(ch in blank for ch in line) or len(line) <= 3:
            return None
        tok = re.split(r"[ \t\n\x0b\x0c\r]+", line)
        time = tok[1] if len(tok) > 1 and tok[1] != "" else None
        return (tok[0], time, "ERROR" in line, line)

    # Lines made up for the test from log-like pieces and odd white space.
    piece = st.sampled_from(["2026-03-01", "10:00:00", "ERROR", "Error", "kestrel", "@@", "x",
                             " ", "  ", "\t", "　", " ", "\r\n", "é"])
    lines = st.lists(st.lists(piece, max_size=8).map("".join), min_size=1, max_size=30)

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(batch):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i long, line string")
        got = {r.i: (tuple(r.p) if r.p is not None else None)
               for r in df.select("i", parse_log_line(F.col("line")).alias("p")).collect()}
        assert got == {i: reader(s) for i, s in enumerate(batch)}

    check()
