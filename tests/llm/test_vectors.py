"""Vector search and grouping against all pairs, with odd vectors."""

import numpy as np
import pytest

from logloom.llm import embeddings
from logloom.llm.embeddings import near_duplicate_vectors
from logloom.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, node string, vector int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    found = []
    for i in range(700):
        vector = centres[i % 60] + rng.standard_normal(16) * (0.02 if i % 3 else 0.6)
        if i % 60 == 7:
            vector = centres[7]  # many equal vectors
        found.append((i, [float(x) for x in vector.astype(np.float32)], None if i % 50 == 0 else i % 2, "x", 1))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], [2.0, 4.0]]
    return found + [(1_000 + i, vector, 1, "x", 1) for i, vector in enumerate(odd)]


def usable(rows, length):
    kept = [row for row in rows if row[1] and len(row[1]) == length and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])]
    return np.array([row[0] for row in kept]), np.array([row[1] for row in kept], np.float64), [row[2] for row in kept]


@pytest.mark.parametrize("block", [1_000, 10])
def test_links_match_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    found = {row.vec_id: row for row in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    links, group = dict.fromkeys(found, 0), {i: i for i in found}
    for length in (16, 2):
        ids, vectors, labels = usable(rows, length)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.98) if a != b and labels[a] is not None and labels[a] == labels[b]]
        for a, _ in near:
            links[ids[a]] += 1
        for _ in range(6):
            for a, b in near:
                group[ids[a]] = group[ids[b]] = min(group[ids[a]], group[ids[b]])
    assert {i: row.n_links for i, row in found.items()} == links
    assert {i: row.component_id for i, row in found.items()} == group
    assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_neighbours_reach_the_exact_ones(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, neighbours=10, block_rows=300, chunk_rows=20).collect()
    ids, vectors, _ = usable(rows, 16)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = (vectors * vectors[ids == query][0]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in own] == list(range(1, 11))
        assert [(-row.score, row.vec_id) for row in own] == sorted((-row.score, row.vec_id) for row in own)
        assert all(row.score == pytest.approx(scores[ids == row.vec_id][0], abs=1e-12) for row in own)
        hits += len({row.vec_id for row in own} & set(ids[best].tolist()))
        total += 10
    assert hits / total >= 0.9


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(nothing).count() == 0
    assert nearest_neighbours(nothing, nothing).count() == 0


@pytest.mark.parametrize("n, copies", [(2, 1), (20, 1), (100, 1), (40, 10), (1_000, 1)])
def test_small_tables_give_all_neighbours_due(spark, n, copies):
    vectors = np.random.default_rng(n).standard_normal((n, 24))
    vectors = np.repeat(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), copies, axis=0)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = range(0, len(vectors), 20)
    found = {q: [] for q in asked}
    for row in nearest_neighbours(table.where("vec_id % 20 = 0"), table).collect():
        found[row.query_id].append(row.score)
    due = hit = 0
    for q in asked:
        scores = np.sort(np.delete(vectors @ vectors[q], q))[::-1][:20]
        assert len(found[q]) == len(scores)
        due += len(scores)
        hit += sum(score >= scores[-1] - 1e-9 for score in found[q])
    assert hit >= (0.95 if n > 500 else 1) * due
