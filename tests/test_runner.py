"""How many state partitions a stream starts with."""

from logloom.streaming.runner import state_partitions


def test_state_partitions_follow_the_landed_data(spark, tmp_path):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    for name, size in (("a", 900), ("b", 150)):
        (tmp_path / "t.parquet").mkdir(exist_ok=True)
        (tmp_path / "t.parquet" / name).write_bytes(b"x" * size)
    with state_partitions(spark, f"{tmp_path}/t.parque[t]", bytes_each=100):
        assert spark.conf.get(key) == "11"
    with state_partitions(spark, f"{tmp_path}/t.parque[t]"):
        assert spark.conf.get(key) == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get(key) == before
