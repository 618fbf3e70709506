from logloom.operators import split as S


def test_hash_split_is_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    a = {r.line_id: r.is_train for r in S.hash_split(df.repartition(7), "line_id").collect()}
    b = {r.line_id: r.is_train for r in S.hash_split(df.coalesce(1), "line_id").collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.66 < share < 0.74
    assert S.share_to_hex(0.7) == "b3333333"


def test_random_split_bounds_and_repeatability(spark):
    df = spark.range(0, 20000).repartition(4)
    n = 20000
    first = S.random_split(df, (0.7, 0.3), 1234).collect()
    again = S.random_split(df, (0.7, 0.3), 1234).collect()
    trains = sum(r.is_train for r in first)
    assert abs(trains - 0.7 * n) <= 4 * (0.21 * n) ** 0.5
    assert len(first) == n
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
