"""Source comparisons against a plain recount on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm.divergence import audit_sources, share_of

SCHEMA = "lang string, source string, text string, item string, value long"


def recount(rows, least_docs, top_terms):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text, *_ in rows:
        lang, source, text = lang or "", source or "", text or ""
        terms = re.findall(r"[a-zA-Z\u0080-\U0010ffff]+", text)
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in terms]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [term for term, n in held[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        whole = shares(sum((counts[lang, name] for name in names), Counter()))
        share = {name: shares(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(-sum(abs(share[name][t] - share[other][t]) for t in kept), other) for other in names if other != name]
            above = [(whole[t] - share[name][t], t) for t in kept if counts[lang, name][t] and share[name][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(above)[:top_terms])):
                out += [(lang, name, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: words drawn unevenly by source, a source with most documents, and odd rows.
    draw = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "mi", "é", "日", "ß") for b in ("ta", "NE", "ru", "", "Ä", "x")]
    drawn = [
        (draw.choice(["de", "en", None]), draw.choice(["a", "b", "é", None, "big", "big", "big"]), " ".join(draw.choices(words[draw.randrange(20) :], k=draw.randrange(30))), "x", 1)
        for _ in range(400)
    ]
    odd = [("de", "silent", None, "x", 1), ("de", "", "7 - 42!", "x", 1), ("rare", "a", "only once", "x", 1), ("rare", "b", "", "x", 1), ("alone", "a", "a a a", "x", 1), ("en", "long", "kata_RU-mi " * 20_000, "x", 1)]
    return drawn + odd + drawn[:3]


@pytest.mark.parametrize("least_docs, top_terms", [(30, 50), (1, 3)])
def test_divergence_matches_a_recount(spark, rows, least_docs, top_terms):
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs, top_terms)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == recount(rows, least_docs, top_terms)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([10**14, 3, 0]), np.array([10**15 + 7, 10**15 - 1, 41])
    assert share_of(count, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(count, total)]


def test_empty_table_gives_no_divergence(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
