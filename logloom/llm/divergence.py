"""How far the sources of a language differ in their use of words.

Every term of a language is a row of its counts by source. To compare all
pairs of sources, the rows are inserted into a frequent-pattern tree: the
nonzero counts in the sources' order, with the number of terms that have the
same counts. Rows that begin alike share their nodes. A pair's distance is
what it would be without any occurrence, plus corrections for the terms that
occur in one of the two or in both; the latter are added once for each node and
ancestor, whatever number of terms passes through them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of ASCII letters and of any characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

#: Added to each count, so that no term has a share of zero.
SMOOTHING = 5

#: Shares are whole numbers of a billionth; they are divided out three digits at a time, so that no product overflows.
STEPS = 3

#: Terms that a task counts before it passes its counts on, and rows that it inserts into one tree.
MOST_TERMS, MOST_ROWS = 500_000, 200_000


def share_of(count, total):
    """``1 + floor(10**9 * (count + SMOOTHING) / total)`` in 64-bit integers, for numpy arrays."""
    share, rest = np.divmod(count + SMOOTHING, total)
    for _ in range(STEPS):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def share_column(count: str, total: str) -> Column:
    """The same for columns."""
    share, rest = f"({count} + {SMOOTHING}) div {total}", f"({count} + {SMOOTHING}) % {total}"
    for _ in range(STEPS):
        share, rest = f"({share}) * 1000 + ({rest}) * 1000 div {total}", f"({rest}) * 1000 % {total}"
    return F.expr(f"{share} + 1")


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each ``term`` by ``lang`` and ``source``, and the documents that hold it; only partly added up."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple, list[int]] = {}

        def counted() -> pd.DataFrame:
            rows = [(*key, *value) for key, value in counts.items()]
            counts.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "term", "count", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                for term, n in Counter(TERM.findall(text.encode().lower().decode())).items():
                    entry = counts.setdefault((lang, source, term), [0, 0])
                    entry[0] += n
                    entry[1] += 1
                if len(counts) >= MOST_TERMS:
                    yield counted()
        yield counted()

    return docs.mapInPandas(count, "lang string, source string, term string, count long, docs long")


def tree_levels(paths: list[list[tuple[int, int]]], terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Insert paths of (source, count) into a tree, one level after the other.

    Yields each level's nodes: their sources, counts, numbers of terms, and
    parents on the level above.
    """
    lengths = np.array([len(path) for path in paths])
    node_of = np.zeros(len(paths), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        at = np.flatnonzero(lengths > depth)
        steps = np.array([paths[i][depth] for i in at], np.int64)
        nodes, inverse = np.unique(np.column_stack([node_of[at], steps]), axis=0, return_inverse=True)
        inverse = inverse.ravel()
        node_of[at] = inverse
        passing = np.zeros(len(nodes), np.int64)
        np.add.at(passing, inverse, terms[at])
        yield nodes[:, 1], nodes[:, 2], passing, nodes[:, 0]


def pair_corrections(paths: list[list[tuple[int, int]]], terms: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What the terms of the paths add to each pair's distance, compared with terms that neither source has.

    ``totals`` has each source's sum of smoothed counts. The pair of a source
    and a later one stands in the row of the first and the column of the second.
    """
    unseen = share_of(np.zeros(len(totals), np.int64), totals)
    apart = abs(unseen[:, None] - unseen)
    single = np.zeros_like(apart)
    double = np.zeros_like(apart)
    levels = []
    for source, count, passing, parent in tree_levels(paths, terms):
        share = share_of(count, totals[source])
        np.add.at(single, source, passing[:, None] * (abs(share[:, None] - unseen) - apart[source]))
        above = parent
        for other, other_share, further in reversed(levels):
            both = abs(share - other_share[above]) + apart[source, other[above]]
            alone = abs(share - unseen[other[above]]) + abs(other_share[above] - unseen[source])
            np.add.at(double, (other[above], source), passing * (both - alone))
            above = further[above]
        levels.append((source, share, parent))
    return np.triu(single + single.T, 1) + double


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare each source of a language with the others and with the whole language.

    Terms count if at least ``least_docs`` documents of the language hold
    them. A source's share of a term is ``share_of`` its occurrences. Rows with
    part ``pair`` give the sum of the absolute differences of shares between
    the source and each other one of its language, the most distant first. Rows
    with part ``term`` give the terms that the source uses more than its
    language as a whole, by difference, only the first ``top_terms``.

    Null texts, languages and sources are read as empty strings, which are a
    language and a source like any other. A source without terms that count is
    compared as well; without any such term all distances of the language are
    zero. Repeated rows are documents of their own. An empty table gives no
    rows; columns other than text, lang and source are ignored. The driver and
    each task hold one number for each source of each language.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    # Rows of one term meet in one place, where they are added up by source and then over all sources.
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    rows = (
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("path"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
        .checkpoint()
    )
    vocabulary = {r[0]: (r[1], r[2]) for r in rows.groupBy("lang").agg(F.count("*"), F.sum("count")).collect()}
    entries = rows.select("lang", "term", F.col("count").alias("all"), F.explode("path").alias("entry")).select("lang", "term", "all", "entry.*")
    used = {(r[0], r[1]): r[2] for r in entries.groupBy("lang", "source").agg(F.sum("count")).collect()}
    sources: dict[str, list[str]] = defaultdict(list)
    for lang, source in sorted(docs.select("lang", "source").distinct().collect()):
        sources[lang].append(source)
    smoothed = {lang: SMOOTHING * vocabulary.get(lang, (0, 0))[0] for lang in sources}
    totals = {lang: np.array([used.get((lang, name), 0) + smoothed[lang] for name in names], np.int64) for lang, names in sources.items()}

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                place = {name: i for i, name in enumerate(sources[lang])}
                for first in range(0, len(group), MOST_ROWS):
                    part = group[first : first + MOST_ROWS]
                    paths = [[(place[step["source"]], step["count"]) for step in path] for path in part["path"]]
                    added = pair_corrections(paths, part["terms"].to_numpy(), totals[lang])
                    a, b = np.nonzero(added)
                    yield pd.DataFrame({"lang": lang, "a": a.astype(np.int32), "b": b.astype(np.int32), "value": added[a, b]})

    # Rows that begin alike go to the same task, for a tree to share their nodes.
    alike = rows.groupBy("lang", "path").agg(F.count("*").alias("terms")).repartitionByRange("lang", "path")
    corrections = alike.mapInPandas(correct, "lang string, a int, b int, value long")
    base = []
    for lang, names in sources.items():
        terms = vocabulary.get(lang, (0, 0))[0]
        unseen = share_of(np.zeros(len(names), np.int64), totals[lang]) if terms else np.zeros(len(names), np.int64)
        base += [(lang, a, b, terms * abs(int(unseen[a]) - int(unseen[b]))) for a in range(len(names)) for b in range(a + 1, len(names))]
    distances = corrections.union(spark.createDataFrame(base, "lang string, a int, b int, value long")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = spark.createDataFrame([(lang, i, name) for lang, of in sources.items() for i, name in enumerate(of)], "lang string, place int, name string")
    first, second = names.toDF("lang", "a", "name_a"), names.toDF("lang", "b", "name_b")
    named = distances.join(first, ["lang", "a"]).join(second, ["lang", "b"])
    pairs = named.selectExpr("lang", "name_a as source", "'pair' as part", "name_b as item", "value").union(
        named.selectExpr("lang", "name_b", "'pair'", "name_a", "value")
    )

    sums = [(lang, name, int(total), vocabulary[lang][1] + smoothed[lang]) for lang in sources if lang in vocabulary for name, total in zip(sources[lang], totals[lang])]
    shares = entries.join(spark.createDataFrame(sums, "lang string, source string, total long, total_all long"), ["lang", "source"])
    above = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (share_column("count", "total") - share_column("all", "total_all")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = above.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(terms)
