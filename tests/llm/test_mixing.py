"""The mix of sources against the laws that it keeps, on small rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm.mixing import mix_sources, permute, share_targets

SCHEMA = "doc_id long, text string, source string, size string, shard int, number int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test: sources of many sizes, one of them most of the table, and odd rows.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(i % 90)), "big" if i % 3 else f"s{i % 7}", "x", 1, 2) for i in range(900)]
    odd = [(None, "no id", "big", "x", 1, 2), (900, None, "s1", "x", 1, 2), (901, " \t\n  ", None, "x", 1, 2), (902, "", "empty", "x", 1, 2), (903, "long " * 30_000, "s2", "x", 1, 2), (5, rows[5][1], "big", "x", 1, 2)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


def test_targets_reshare_what_full_sources_cannot_take():
    assert share_targets([10, 10, 10]) == [18.75, 7.5, 3.75]
    assert share_targets([1, 10, 100, 0]) == [3.0, 30.0, 78.0, 0.0]
    assert share_targets([0, 0]) == [0.0, 0.0]
    assert share_targets([]) == []


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 2**16 + 1])
def test_permutations_reach_each_index_once(size):
    index, sizes = np.arange(size), np.full(size, size)
    first, second = permute(index, sizes, np.full(size, 7)), permute(index, sizes, np.full(size, 8))
    assert sorted(first) == sorted(second) == list(index)
    assert size < 16 or list(first) != list(second)


def test_mix_holds_whole_blocks_near_the_targets(docs):
    block = 16
    rows = mix_sources(docs, shards=3, block=block).collect()
    given = docs.collect()
    sizes = Counter()
    for r in given:
        sizes[r.source] += len((r.text or "").translate({ord(c): " " for c in "\t\n"}).replace(" ", "x").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, share_targets([sizes[s] for s in order])))

    taken, spans, places, slots = Counter(), defaultdict(Counter), defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r.source_size, r.target) == (sizes[r.source], targets[r.source])
        spans[r.doc_id, r.size][r.start, r.length] += 1
        if r.shard is not None:
            taken[r.source] += r.length
            places[r.shard, r.slot].append((r.offset, r.length))
            slots[r.shard].add(r.slot)
    assert all(abs(taken[s] - targets[s]) <= 1.5 * block for s in sizes)
    for shard in slots:
        assert slots[shard] == set(range(len(slots[shard])))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= block
    for (doc, size), pieces in spans.items():
        # Each span is there, at most three times; the repeated row has its spans twice.
        assert sum(length for _, length in pieces) >= size
        assert max(pieces.values()) <= (6 if doc == 5 else 3)
    assert Counter(r.doc_id for r in given).keys() == {doc for doc, _ in spans}


def test_mix_is_the_same_in_every_run(docs):
    first = sorted(map(str, mix_sources(docs).collect()))
    assert first == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    assert first != sorted(map(str, mix_sources(docs, seed=1).collect()))


def test_empty_table_gives_no_mix(docs):
    assert mix_sources(docs.where("false")).count() == 0
