"""Failures that spread between hosts: planted ones are found, and none in shuffled times."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from logloom.operators.coincidence import poisson_tail
from logloom.plans import fleet

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "host string, line_no long, ts timestamp, line string"


def test_poisson_tails():
    for mean in (0.01, 0.7, 5, 60):
        for least in (0, 1, 3, 9, 80):
            exact = 1 - math.fsum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(least))
            assert poisson_tail(least, mean) == pytest.approx(exact, abs=1e-12)
    assert poisson_tail(40, 1.0) == pytest.approx(math.exp(-1) / math.factorial(40) * (1 + 1 / 41 + 1 / 41 / 42), rel=1e-3)


def plan(seed):
    """Begins of incidents per host, in microseconds: host b follows a, and c follows b; the others are on their own."""
    draw = random.Random(seed)
    begins = {host: [draw.randrange(14 * 86_400 * 10**6) for _ in range(30)] for host in ("a", "é", "other", "quiet")}
    begins["b"] = [at + draw.randrange(60 * 10**6 + 1) for at in begins["a"][:20]]
    begins["c"] = [at + 50 * 10**6 for at in begins["b"][:12]] + [begins["b"][13] + 60 * 10**6, begins["b"][14] + 60 * 10**6 + 1]
    return begins


def land(spark, root, begins):
    """Each incident is an error line, another line and a normal one; lines are made up, and some land twice."""
    rows = []
    for host, times in begins.items():
        for n, at in enumerate(sorted(times)):
            for i, line in enumerate(["ERROR kestrel @@ bad", "\tat f", "kestrel @@ ok"]):
                rows.append((host, 10 * n + i, T0 + dt.timedelta(microseconds=at + i), line))
    spark.createDataFrame([*rows, *rows[:30]], SCHEMA).repartition(3).write.parquet(f"{root}/fleet_log.parquet")
    times = [row[2] for row in rows]
    return (max(times) - min(times)).total_seconds()


def test_planted_pairs_and_outages_are_found(spark, tmp_path):
    begins = plan(1)
    length = land(spark, tmp_path, begins)
    minute = 60 * 10**6
    expected = {}
    for a, b in combinations(sorted(begins), 2):
        together = sum(abs(x - y) <= minute for x in begins[a] for y in begins[b])
        chance = len(begins[a]) * len(begins[b]) * (1 - (1 - 60 / length) ** 2)
        if together > chance and poisson_tail(together, chance) <= 0.01 / math.comb(len(begins), 2):
            expected[a, b] = (len(begins[a]), len(begins[b]), together, pytest.approx(chance))
    found = {(r.host_a, r.host_b): tuple(r)[2:] for r in fleet.incident_hosts_together(spark, str(tmp_path)).collect()}
    assert found == expected and {("a", "b"), ("b", "c")} <= set(found)

    incidents = [(at, host, 10 * n) for host, times in begins.items() for n, at in enumerate(sorted(times))]
    group = {i: {i} for i in incidents}
    for x, y in combinations(sorted(incidents, key=lambda i: i[1]), 2):
        if (x[1], y[1]) in expected and abs(x[0] - y[0]) <= minute and group[x] is not group[y]:
            group[x] |= group[y]
            for member in group[y]:
                group[member] = group[x]
    outages = {(min(g)[1:], min(g)[0], max(g)[0], tuple(sorted({h for _, h, _ in g})), len(g)) for g in map(frozenset, group.values()) if len(g) > 1}
    rows = fleet.outage_origin_job(spark, str(tmp_path)).collect()
    micros = lambda ts: (ts - T0) // dt.timedelta(microseconds=1)
    assert {((r.first_host, r.first_line_no), micros(r.start_ts), micros(r.last_ts), tuple(r.hosts), r.n_incidents) for r in rows} == outages
    assert len(rows) == len(outages) == 20


def test_times_without_relation_give_no_pairs(spark, tmp_path):
    draw = random.Random(2)
    land(spark, tmp_path, {host: [draw.randrange(14 * 86_400 * 10**6) for _ in times] for host, times in plan(1).items()})
    assert fleet.incident_hosts_together(spark, str(tmp_path)).count() == 0
    assert fleet.outage_origin_job(spark, str(tmp_path)).count() == 0


def test_an_empty_table_gives_no_pairs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/fleet_log.parquet")
    assert fleet.incident_hosts_together(spark, str(tmp_path)).count() == 0
