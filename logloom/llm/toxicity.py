"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Most texts were never judged, so there are no reliable negative examples.
Non-negative positive-unlabelled learning needs none: the risk of calling
clean texts toxic is estimated as the unlabelled texts' risk less the share
that the toxic ones among them cause, given by the class prior. When that
estimate turns negative the model has begun to learn the sample by heart, and
the step is taken back.

A text is as toxic as its most toxic passage. Passages have the same number of
words in short and long texts, so length alone makes no text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from logloom.llm.hashing import SpanHashes, batches_of_bytes, lower_bytes, word_spans
from logloom.llm.sampling import hashed_sample

#: Words count as a whole and by their beginnings of these lengths in bytes.
BEGINNINGS = (5, 6, 7)


#: A passage is two neighbouring parts of so many words, and every part but the outer ones is in two passages.
PART_WORDS = 50


def marks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's and word beginning's text number, part of the text and 64-bit hash."""
    data = lower_bytes(texts)
    starts, ends = word_spans(data)
    breaks = np.cumsum([len((text or "").encode()) + 1 for text in texts])
    owner = np.searchsorted(breaks, starts, side="right")
    part = (np.arange(len(owner)) - np.searchsorted(owner, owner)) // PART_WORDS
    hashes = SpanHashes(data)
    owners, parts, found = [owner], [part], [hashes(starts, ends)]
    for length in BEGINNINGS:
        longer = ends - starts > length
        owners.append(owner[longer])
        parts.append(part[longer])
        found.append(hashes(starts[longer], starts[longer] + length))
    return np.concatenate(owners), np.concatenate(parts), np.concatenate(found)


@dataclass
class ToxicityModel:
    """Weights of the marks that tell toxic texts, sorted by hash, and the bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For ranges of texts, each passage's text number, then passage numbers and the numbers of the marks that each has, once each."""
        for first, last in batches_of_bytes(texts):
            owner, part, found = marks(texts[first:last])
            passages = np.ones(last - first, np.int64)
            np.maximum.at(passages, owner, part)
            begins = np.cumsum(passages) - passages
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            hit = self.hashes[at] == found
            owner, part, at = owner[hit], part[hit], at[hit]
            in_second, in_first = part > 0, part < passages[owner]
            place = begins[owner] + part
            held = np.concatenate([(place[in_second] - 1) * len(self.hashes) + at[in_second], place[in_first] * len(self.hashes) + at[in_first]])
            yield np.repeat(np.arange(first, last), passages), *np.divmod(np.unique(held), len(self.hashes))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probability of being toxic, which is that of its most toxic passage."""
        totals = np.full(len(texts), -np.inf if len(self.hashes) else self.bias)
        if len(self.hashes):
            for owner, passage, feature in self.features(texts):
                np.maximum.at(totals, owner, np.bincount(passage, self.weights[feature], len(owner)) + self.bias)
        return 1 / (1 + np.exp(-np.clip(totals, -50, 50)))


def fit_weights(
    toxic: list[tuple[int, np.ndarray]], unlabelled: list[tuple[int, np.ndarray]], features: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3
) -> np.ndarray:
    """Weights of the features and, last, the bias of a logistic model, fitted with the non-negative risk.

    Each text is given by its number of passages and by the features that they
    have, as the passage's number times ``features`` plus the feature's. Only a
    text's most toxic passage counts, as when texts are scored.
    """
    sides = []
    for texts in (toxic, unlabelled):
        passages = np.array([n for n, _ in texts])
        begins = np.cumsum(passages) - passages
        place, feature = np.divmod(np.concatenate([held for _, held in texts]), features)
        sides.append((begins, passages, place + np.repeat(begins, [len(held) for _, held in texts]), feature))
    weights, mean, square = np.zeros(features + 1), 0.0, 0.0
    weights[-1] = np.log(prior / (1 - prior))

    def slopes(side: int, target: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss of one side's texts if all had the target, and its gradient."""
        begins, passages, place, feature = sides[side]
        each = np.bincount(place, weights[feature], passages.sum()) + weights[-1]
        z = np.maximum.reduceat(each, begins)
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - target) / len(z)
        # Passages that tie for the highest share their text's error.
        highest = each == np.repeat(z, passages)
        shares = highest * np.repeat(error / np.add.reduceat(highest, begins, dtype=np.int64), passages)
        return np.logaddexp(0, z if target == 0 else -z).mean(), np.append(np.bincount(feature, shares[place], features), error.sum())

    for step in range(1, steps + 1):
        _, towards_toxic = slopes(0, 1)
        toxic_as_clean, from_toxic = slopes(0, 0)
        all_as_clean, from_all = slopes(1, 0)
        clean_risk, clean_slope = all_as_clean - prior * toxic_as_clean, from_all - prior * from_toxic
        slope = prior * towards_toxic + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def telling_marks(texts: DataFrame, sizes: dict[int, int], features: int, per_text: int, least: int) -> np.ndarray:
    """The hashes of the marks that set toxic texts apart most from unlabelled ones, in order."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side, own in batch.groupby("side"):
                bodies = own["body"].tolist()
                for first, last in batches_of_bytes(bodies):
                    owner, _, found = marks(bodies[first:last])
                    order = np.lexsort((owner, found))
                    owner, found = owner[order], found[order]
                    new = np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]) if len(found) else np.zeros(0, bool)
                    hashes, texts_with = np.unique(found[new], return_counts=True)
                    yield pd.DataFrame({"hash": hashes.view(np.int64), "toxic": texts_with * side, "rest": texts_with * (1 - side)})

    toxic, rest = F.col("toxic") / sizes[1], (F.col("rest") + 0.5) / (sizes[0] + 1)
    found = (
        texts.mapInPandas(count, "hash long, toxic long, rest long")
        .groupBy("hash")
        .agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
        .where(F.col("toxic") >= least)
        .select("hash", (toxic * F.log(toxic / rest)).alias("gain"))
        .where("gain > 0.005")
        .orderBy(F.desc("gain"), "hash")
        .limit(min(features, per_text * sizes[1]))
        .toPandas()
    )
    return np.sort(found["hash"].to_numpy(np.int64).view(np.uint64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    most_toxic: int = 3_000,
    most_unlabelled: int = 6_000,
    features: int = 2_048,
    per_text: int = 6,
    least: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit on a bounded sample: ``most_toxic`` confirmed texts and ``most_unlabelled`` others.

    ``labels`` has a document's id and ``toxic``, 1 where that is confirmed;
    the class prior is the share of those among its rows. ``learn_from`` is a
    condition on the id that both samples meet. Samples are drawn by a hash of
    the id, so they are the same in every run.

    Marks take part if they occur in at least ``least`` toxic texts: the
    ``features`` most telling ones, and no more than ``per_text`` for each toxic text.
    Without any, every text gets the same low score.
    """
    judged = labels.where(learn_from & F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
    prior = judged.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    confirmed = hashed_sample(judged.where("toxic = 1").select(id_column).distinct(), most_toxic, id_column)
    others = hashed_sample(docs.where(learn_from & F.col(id_column).isNotNull()).select(id_column), most_unlabelled, id_column)
    chosen = confirmed.withColumn("side", F.lit(1)).union(others.withColumn("side", F.lit(0)))
    # Both samples are bounded by parameters, so they are small enough to broadcast.
    texts = docs.select(id_column, F.col(text_column).alias("body")).join(F.broadcast(chosen), id_column).select("side", "body")

    sizes = {0: 0, 1: 0} | {row["side"]: row["count"] for row in texts.groupBy("side").count().collect()}
    prior = min(max(prior, 0.001), 0.5)
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(min(np.log(prior / (1 - prior)), -1)))
    if not all(sizes.values()):
        return nothing
    hashes = telling_marks(texts, sizes, features, per_text, least)
    if not len(hashes):
        return nothing
    unweighted = ToxicityModel(hashes, np.zeros(len(hashes)), 0.0)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [next(unweighted.features([text])) for text in batch["body"]]
            held = [(passage * len(hashes) + feature).astype("<i8").tobytes() for _, passage, feature in found]
            yield pd.DataFrame({"side": batch["side"], "passages": [len(owner) for owner, _, _ in found], "features": held})

    sample = texts.mapInPandas(describe, "side int, passages int, features binary").toPandas()
    toxic, unlabelled = ([(n, np.frombuffer(x, "<i8")) for s, n, x in sample.itertuples(index=False) if s == side] for side in (1, 0))
    weights = fit_weights(toxic, unlabelled, len(hashes), prior)
    return ToxicityModel(hashes, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity", below: float | None = None) -> DataFrame:
    """Add each row's probability of being toxic, or with ``below`` keep the rows under it, unchanged.

    Null and empty texts get the score of a text without marks. Rows are
    scored one by one, so repeated rows, null ids and extra columns don't
    matter; a column named like the score is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(names.index(text_column)).to_pylist())
            if below is None:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, score_column])
            else:
                yield batch.filter(pa.array(scores < below))

    if below is None:
        docs = docs.drop(score_column)
    names = docs.columns
    schema = docs.schema if below is not None else StructType([*docs.schema.fields, StructField(score_column, DoubleType())])
    return docs.mapInArrow(run, schema)
