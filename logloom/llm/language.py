"""Language identification with string kernels.

Two texts are as alike as the sets of byte sequences they hold: the blended
spectrum kernel counts the distinct sequences of one to three bytes that occur
in both. A few texts of every language serve as Nyström landmarks. They span
the space in which one kernel ridge regression per language is fitted against
all others, and texts are scored by products of whole matrices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from logloom.llm.hashing import batches_of_bytes, lower_bytes
from logloom.llm.sampling import hashed_sample_by

LONGEST = 3
UNDETERMINED = "und"
#: Texts with fewer characters are too short to tell an unlearned language from a learned one by their score.
SHORT = 40
_LETTER = re.compile(r"[^\W\d_]")


def grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of texts, text numbers and codes of every sequence of 1 to 3 bytes, with its length in the code."""
    for first, last in batches_of_bytes(texts):
        data = lower_bytes(texts[first:last]).astype(np.int32)
        ends = np.flatnonzero(data == 10)  # each text ends in a line feed; those inside texts are harmless breaks
        sizes = np.array([len((text or "").encode()) + 1 for text in texts[first:last]])
        owner = np.repeat(np.arange(first, last), sizes)
        inside = np.ones(len(data), bool)
        inside[ends] = False
        code = np.zeros(len(data), np.int32)
        for length in range(1, LONGEST + 1):
            reach = len(data) - length + 1
            if reach <= 0:
                break
            code = code[:reach] * 256 + data[length - 1 :]
            inside = inside[:reach] & (data[length - 1 :] != 10)
            # Sequences of one and two bytes begin with bytes that no UTF-8 text has.
            yield owner[:reach][inside], code[inside] | (0, 0xFF0000, 0xFE0000, 0)[length]


@dataclass
class LanguageModel:
    """Alphabet of sequences and, per language, the weight of each; ``languages`` are in order of name."""

    codes: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def __post_init__(self) -> None:
        # The alphabet's column for every code there is.
        self._column = np.full(1 << 24, -1, np.int16 if len(self.codes) < 2**15 else np.int32)
        self._column[self.codes] = np.arange(len(self.codes))

    def __reduce__(self) -> tuple:
        """Tasks get the model without the large table and make it themselves."""
        return LanguageModel, (self.codes, self.weights, self.languages)

    def presence(self, texts: list[str | None]) -> np.ndarray:
        """One row per text with 1 for each sequence of the alphabet that it holds, scaled to length 1."""
        held = np.zeros((len(texts), len(self.codes)), np.float32)
        for owner, code in grams(texts):
            column = self._column[code]
            held[owner[column >= 0], column[column >= 0]] = 1
        return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: list[str | None], rows: int = 256) -> tuple[list[str], np.ndarray]:
        """Each text's language and how sure that is, from 0 to 1."""
        names, sure = [], []
        for i in range(0, len(texts), rows):
            part = texts[i : i + rows]
            values = self.presence(part) @ self.weights
            for text, own in zip(part, values):
                known = text is not None and len(own) > 0 and _LETTER.search(text) is not None
                best = int(own.argmax()) if known else -1
                names.append(self.languages[best] if known else UNDETERMINED)
                sure.append(float(np.clip((own[best] + 1) / 2, 0, 1)) if known else 0.0)
        return names, np.array(sure)

    def familiar(self, texts: list[str | None]) -> np.ndarray:
        """The share of each text's sequences of three bytes that the alphabet has; 1 for texts without any."""
        total, known = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, code in grams(texts):
            whole = code < 0xFE0000
            np.add.at(total, owner[whole], 1)
            np.add.at(known, owner[whole & (self._column[code] >= 0)], 1)
        return np.where(total > 0, known / np.maximum(total, 1), 1.0)

    def recognises(self, texts: list[str | None], least: float) -> np.ndarray:
        """Whether each text is in one of the languages.

        It is if most of its sequences are familiar, which those of other
        scripts aren't, and its score reaches ``least``. Short texts score low
        in any language, so for them any score above 0 will do.
        """
        sure = self.predict(texts)[1]
        short = np.array([len(text or "") < SHORT for text in texts], bool)
        return (sure > 0) & (short | (sure >= least)) & (self.familiar(texts) >= 0.5)


def fit_kernel(held: list[np.ndarray], languages: list[str], landmarks: int = 40, ridge: float = 0.1) -> LanguageModel:
    """Fit on texts given by their distinct sequences.

    The first ``landmarks`` texts of each language are landmarks; the alphabet
    is what they hold, as other sequences can't meet in a kernel with them.
    """
    names = sorted(set(languages))
    seen: dict[str, int] = {}
    chosen = []
    for i, language in enumerate(languages):
        seen[language] = seen.get(language, 0) + 1
        if seen[language] <= landmarks and len(held[i]):
            chosen.append(i)
    if not chosen:
        return LanguageModel(np.empty(0, np.int64), np.empty((0, 0), np.float32), [])
    codes = np.unique(np.concatenate([held[i] for i in chosen]))
    presence = np.zeros((len(held), len(codes)), np.float32)
    for i, own in enumerate(held):
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        presence[i, at[codes[at] == own]] = 1
    presence /= np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
    marks = presence[chosen]
    # Nyström: the landmarks' kernel, taken to the power -1/2, maps kernels with them to features.
    among, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = among > 1e-6 * among.max()
    mapping = axes[:, sound] / np.sqrt(among[sound])
    features = (presence @ marks.T) @ mapping
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(codes, (marks.T @ (mapping @ solved)).astype(np.float32), names)


def fit_language(docs: DataFrame, learn_from: Column, per_language: int = 400, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language that ``learn_from`` holds for.

    They are drawn by a hash of the id, so they are the same in every run.
    Rows without text, id or language aren't learned from.
    """
    usable = docs.where(learn_from & F.col(text_column).isNotNull() & F.col(id_column).isNotNull() & F.col(language_column).isNotNull())
    ids = hashed_sample_by(usable.select(F.col(id_column), F.col(language_column).alias("language")), per_language, id_column, "language")
    # The sample is bounded per language, so it is small enough to broadcast.
    texts = docs.select(id_column, F.col(text_column).alias("body")).join(F.broadcast(ids), id_column).select("language", "place", "body")

    def distinct_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(np.concatenate([np.empty(0, np.int32), *(code for _, code in grams([text]))])).astype("<i4").tobytes() for text in batch["body"]]
            yield pd.DataFrame({"language": batch["language"], "place": batch["place"], "grams": own})

    sample = texts.mapInPandas(distinct_grams, "language string, place int, grams binary").toPandas().sort_values(["language", "place"], ignore_index=True)
    return fit_kernel([np.frombuffer(x, "<i4") for x in sample["grams"]], list(sample["language"]))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang_pred", score_column: str = "score", least: float | None = None
) -> DataFrame:
    """Add each row's language and how sure that is, or with ``least`` keep the rows that the model recognises, unchanged.

    Null texts and texts without a letter are ``und`` with score 0. Rows are
    looked at one by one, so repeated rows, null ids and extra columns don't
    matter; columns named like the added ones are replaced.
    """
    if least is None:
        docs = docs.drop(language_column, score_column)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text_column)).to_pylist()
            if least is None:
                languages, sure = model.predict(texts)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(sure)], names=[*names, language_column, score_column])
            else:
                yield batch.filter(pa.array(model.recognises(texts, least)))

    added = [StructField(language_column, StringType()), StructField(score_column, DoubleType())]
    return docs.mapInArrow(run, docs.schema if least is not None else StructType([*docs.schema.fields, *added]))
