from logloom.operators import libsvm as SVM

# Made-up LIBSVM lines covering each parse outcome.
LINES = [
    (1, "0 1:2 2:1"), (2, "2.0\t3:1  7:2 "), (3, "# comment"), (4, "   "),
    (5, "x 1:2"), (6, "1 1:a"), (7, "1 0:3"), (8, "1 3:1 2:1"), (9, "1 1:-2"),
    (10, "1 1:NaN"), (11, "1"), (12, "1 2:1 2:3"), (13, "1e0 4:1e1"), (14, "1 1:Infinity"),
]


def test_reasons(spark):
    df = spark.createDataFrame(LINES, "line_id long, line string")
    got = {r.line_id: r.reason for r in SVM.parse_svm_lines(df).collect()}
    assert got == {1: "ok", 2: "ok", 3: "comment", 4: "empty", 5: "bad_label", 6: "bad_pair",
                   7: "bad_index", 8: "unsorted", 9: "bad_value", 10: "bad_value", 11: "ok",
                   12: "unsorted", 13: "ok", 14: "bad_value"}


def test_libsvm_rows(spark):
    df = spark.createDataFrame(LINES, "line_id long, line string")
    rows = {r.line_id: r for r in SVM.libsvm_rows(SVM.parse_svm_lines(df)).collect()}
    assert 3 not in rows and 4 not in rows
    assert rows[1].feature_indices == [0, 1] and rows[1].feature_values == [2.0, 1.0]
    assert rows[2].label == 2.0 and rows[2].feature_indices == [2, 6]
    assert rows[9].ok and rows[9].feature_values == [-2.0]  # negative values are allowed here
    assert not rows[10].ok and rows[10].label is None and rows[10].feature_indices is None
    assert {r.size for r in rows.values()} == {7}


def python_reason(line):
    """Brute-force parse outcome of one LIBSVM line."""
    import math
    import re
    num = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    t = line.strip("".join(chr(i) for i in range(0x21)))
    if t == "":
        return "empty"
    if t.startswith("#"):
        return "comment"
    tok = re.split(r"[ \t]+", t)
    if not re.fullmatch(num, tok[0]):
        return "bad_label"
    pairs = tok[1:]
    if not all(re.fullmatch(r"[+-]?[0-9]+:(" + num + r"|NaN|[+-]?Infinity)", p) for p in pairs):
        return "bad_pair"
    idx = [int(p.split(":")[0]) for p in pairs]
    vals = [float(p.split(":")[1]) for p in pairs]
    if any(i < 1 for i in idx):
        return "bad_index"
    if any(b <= a for a, b in zip(idx, idx[1:])):
        return "unsorted"
    if any(v < 0 or not math.isfinite(v) for v in vals):
        return "bad_value"
    return "ok"


def test_reasons_match_a_brute_force_reader(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pair = st.builds(lambda i, v: f"{i}:{v}", st.integers(-2, 40),
                     st.sampled_from(["1", "2.5", "-1", "NaN", "Infinity", "x", "1e3", "0"]))
    token = st.one_of(pair, st.sampled_from(["a", "3", ":4", "5:"]))
    line = st.builds(lambda lead, label, toks, sep, tail: lead + label + sep + sep.join(toks) + tail,
                     st.sampled_from(["", " ", "\t"]),
                     st.sampled_from(["0", "1", "2.0", "-1", "x", "#", "1e1"]),
                     st.lists(token, max_size=6), st.sampled_from([" ", "\t", "  "]),
                     st.sampled_from(["", " ", "\r"]))

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=1, max_size=40))
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), "line_id long, line string")
        got = {r.line_id: r.reason for r in SVM.parse_svm_lines(df).collect()}
        assert got == {i: python_reason(x) for i, x in enumerate(batch)}

    check()
