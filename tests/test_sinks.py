import datetime as dt

from logloom.sinks.documents import read_documents, write_documents


def test_documents_round_trip_to_the_microsecond(spark, tmp_path):
    # Task rows made up for the test.
    rows = [(1, "h", dt.datetime(2026, 3, 1, 1, 2, 3, 456789), None, "tab\there \"q\" é"),
            (2, None, None, 5, None)]
    df = spark.createDataFrame(rows, "task_id long, host string, created_at timestamp, "
                                     "attempts int, note string")
    base = str(tmp_path / "docs")
    write_documents(df, "db", "tasks", base=base)
    back = read_documents(spark, "db", "tasks", df.schema, base=base)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    write_documents(df, "db", "tasks", base=base)  # appends
    assert read_documents(spark, "db", "tasks", df.schema, base=base).count() == 4


def test_text_and_libsvm_files(spark, tmp_path):
    from logloom.sources.text import read_libsvm, read_lines
    folder = tmp_path / "svm"
    folder.mkdir()
    (folder / "a.txt").write_text("0 1:2 2:1\n1 3:4\n")
    lines = read_lines(spark, str(folder)).collect()
    assert sorted(r.line for r in lines) == ["0 1:2 2:1", "1 3:4"]
    assert all(r.file_name.endswith("a.txt") for r in lines)
    rows = sorted(read_libsvm(spark, str(folder), 3).collect(), key=lambda r: r.label)
    assert rows[0].features.size == 3 and list(rows[0].features.indices) == [0, 1]
    assert list(rows[1].features.indices) == [2]


def test_command_line_resolves_jobs():
    import pytest

    from logloom.__main__ import resolve
    from logloom.plans import incidents
    assert resolve("incidents.assemble_incidents") is incidents.assemble_incidents
    with pytest.raises(SystemExit):
        resolve("incidents._private")
    with pytest.raises(SystemExit):
        resolve("os.system")
