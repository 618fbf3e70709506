import math


from logloom.operators import vectors as V


def test_parse_vectors_cases(spark):
    lines = ["1, 2 ,3e0", "1,2,3,", "1,,3", "1,x,3", "1,NaN,3", "", "1,2,3,4", " -1.5 , +2 , .5\r",
             "1,Infinity,3", '1,"2",3', "1,2,3,\t"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    rows = {r.line_no: r for r in V.parse_vectors(df, width=3, keep=("line_no",)).collect()}
    assert rows[0].features == [1.0, 2.0, 3.0] and rows[0].valid
    assert rows[1].features == [1.0, 2.0, 3.0] and rows[1].valid
    assert rows[2].features == [1.0, 3.0] and not rows[2].valid
    assert rows[3].features == [1.0, None, 3.0] and not rows[3].valid
    assert math.isnan(rows[4].features[1]) and not rows[4].valid
    assert rows[5].features == [] and not rows[5].valid
    assert not rows[6].valid
    assert rows[7].features == [-1.5, 2.0, 0.5] and rows[7].valid
    assert rows[8].features[1] == float("inf") and not rows[8].valid
    assert rows[9].features == [1.0, None, 3.0]
    assert rows[10].valid


def test_header_lines_dropped_anywhere(spark):
    df = spark.createDataFrame([(1, "Channel,a,b"), (2, "1,2,3"), (3, "channel,a,b"),
                                (4, "x,Channel"), (5, "")], "line_no long, line string")
    kept = [r.line_no for r in V.drop_header_lines(df).orderBy("line_no").collect()]
    assert kept == [2, 3, 5]


def test_parse_report_classes(spark):
    rows = [("f", "Channel,Region"), ("f", "  "), ("f", "1,2"), ("f", "1,x"),
            ("f", "channel,region"), ("g", "3,4")]
    df = spark.createDataFrame(rows, "file_name string, line string")
    got = {r.file_name: tuple(r)[1:] for r in V.parse_report(df, width=2).collect()}
    assert got == {"f": (5, 1, 1, 1, 2), "g": (1, 0, 0, 1, 0)}


def python_parse(line, width):
    """Brute-force reading of one line: split, trim, drop empties, read numbers."""
    import re
    cells = [c.strip("".join(chr(i) for i in range(0x21))) for c in line.split(",")]
    cells = [c for c in cells if c != ""]
    out = []
    for c in cells:
        if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity", c):
            out.append(float(c))
        else:
            out.append(None)
    ok = len(out) == width and all(v is not None and math.isfinite(v) for v in out)
    return out, ok


def test_parse_vectors_matches_a_brute_force_reader(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    cell = st.one_of(st.integers(-10**6, 10**6).map(str),
                     st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
                     st.sampled_from(["", " ", "NaN", "-Infinity", "1e3", ".5", "5.", "x", "12O",
                                      '"3"', "\t7 ", "1e999", "+2"]))
    lines = st.lists(st.lists(cell, max_size=10).map(",".join), min_size=1, max_size=30)

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), "line_no long, line string")
        got = {r.line_no: (r.features, r.valid)
               for r in V.parse_vectors(df, width=3, keep=("line_no",)).collect()}
        for i, line in enumerate(batch):
            want, ok = python_parse(line, 3)
            feats, valid = got[i]
            assert valid == ok
            assert len(feats) == len(want)
            for a, b in zip(feats, want):
                assert (a is None and b is None) or (a == b) or (math.isnan(a) and math.isnan(b))

    check()
