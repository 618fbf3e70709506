"""Encode texts into word pieces and decode them, with the most likely split under a unigram model.

Every piece has a log score, and a text's encoding is the sequence of pieces
with the highest sum (the Viterbi path). Pieces are found with a double-array
trie over UTF-8 bytes. Spaces are written as a visible marker, one is put in
front of the text, and characters that no piece covers fall back to one piece
per byte, so that decoding gives the text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: How much worse than the worst piece an uncovered character is.
UNKNOWN_PENALTY = 10.0
#: Words whose encoding a task remembers.
REMEMBERED_WORDS = 200_000


class DoubleArrayTrie:
    """A trie in two arrays: the child of ``s`` by byte ``b`` is ``base[s] + b + 1`` if ``check`` there is ``s``."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = 256 * sum(len(own) > 1 for own in children) + len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0] = 1
        # Single children fill the gaps that sets of several, searched for from the last one on, leave.
        free, after, waiting = 257, 0, [(0, 0)]
        for node, slot in waiting:
            self.value[slot] = ends[node]
            if not children[node]:
                continue
            while used[free]:
                free += 1
            steps = sorted(children[node])
            base = free - steps[0] - 1 if len(steps) == 1 else after
            while any(used[base + byte + 1] for byte in steps):
                base += 1
            if len(steps) > 1:
                after = base
            self.base[slot] = base
            for byte in steps:
                used[base + byte + 1] = 1
                self.check[base + byte + 1] = slot
                waiting.append((children[node][byte], base + byte + 1))
        size = max(slot for _, slot in waiting) + 258
        self.base, self.check, self.value = self.base[:size], self.check[:size], self.value[:size]

    def matches(self, data: np.ndarray, until: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Keys that begin at any position and end by ``until`` there: positions, length and key numbers."""
        at = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(at):
            inside = at + length < until[at]
            at, state = at[inside], state[inside]
            step = self.base[state] + data[at + length].astype(np.int64) + 1
            real = self.check[step] == state
            at, state = at[real], step[real]
            length += 1
            key = self.value[state]
            yield at[key >= 0], length, key[key >= 0]


class PieceModel:
    """Pieces with log scores, read from a model file's content.

    Files made by merging pairs hold ranks, negative whole numbers, in place of log scores.
    By Zipf's law the piece of rank r is as likely as 1 / (r + 1), which gives them.
    """

    def __init__(self, content: bytes):
        source = SentencePieceProcessor(model_proto=content)
        count = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(count)]
        byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(count) if source.is_byte(i)}
        self.byte_ids = np.array([byte_ids.get(b, source.unk_id()) for b in range(256)], np.int32)
        self.unknown = source.unk_id()
        plain = [i for i in range(count) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = np.array(plain, np.int32)
        scores = np.array([source.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(-scores) - np.log((1 / (1 - scores)).sum())
        self.scores = scores
        self.trie = DoubleArrayTrie([self.pieces[i].encode() for i in plain])
        #: Words can be encoded one by one unless a piece runs on into the next word.
        self.by_word = not any(re.search(f"[^{MARKER}]{MARKER}", self.pieces[i]) for i in plain)
        silent = {i for i in range(count) if source.is_control(i)}
        self._bytes = [b"" if i in silent else piece.replace(MARKER, " ").encode() for i, piece in enumerate(self.pieces)]
        for byte, i in byte_ids.items():
            self._bytes[i] = bytes([byte])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The best sequence of piece ids for each word, in which markers stand for spaces, as 32-bit numbers."""
        coded = [word.encode() for word in words]
        sizes = np.array([len(word) for word in coded], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(coded), np.uint8)
        until = np.repeat(starts[1:], sizes)
        letter = np.flatnonzero((data & 0xC0) != 0x80)
        letter_length = np.diff(np.append(letter, len(data)))

        begins, ends, keys, gains = [], [], [], []
        covered = np.zeros(len(data), bool)
        width = np.zeros(len(data), np.int64)
        width[letter] = letter_length
        for at, length, key in self.trie.matches(data, until):
            covered[at[width[at] == length]] = True
            begins.append(at)
            ends.append(at + length)
            keys.append(key)
            gains.append(self.scores[key])
        bare = ~covered[letter]
        begins.append(letter[bare])
        ends.append(letter[bare] + letter_length[bare])
        keys.append(np.full(bare.sum(), -1))
        gains.append(np.full(bare.sum(), self.scores.min() - UNKNOWN_PENALTY))
        begin, end, key, gain = map(np.concatenate, (begins, ends, keys, gains))

        # Ends are reached in order of their distance from the word's start, in all words at once. Positions
        # are counted as ends, so a word's start shares none with the end of the word before.
        first = np.repeat(starts[:-1], sizes)
        reach = end - first[begin]
        order = np.lexsort((end, reach))
        begin, end, key, gain, reach = (x[order] for x in (begin, end, key, gain, reach))
        best, chosen = np.full(len(data) + 1, -np.inf), np.full(len(data) + 1, -1)
        steps = np.flatnonzero(np.diff(reach, prepend=-1))
        for low, high in zip(steps, np.append(steps[1:], len(reach))):
            start = begin[low:high]
            value = gain[low:high] + np.where(start == first[start], 0.0, best[start])
            group = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            top = np.maximum.reduceat(value, group)
            winner = np.flatnonzero(value == np.repeat(top, np.diff(np.append(group, high - low))))
            ended = end[low:high][winner]
            best[ended] = value[winner]
            chosen[ended[::-1]] = low + winner[::-1]

        # Walk back from all words' ends at once.
        words_left, at = np.flatnonzero(sizes), starts[1:][sizes > 0]
        found_word, found_edge = [], []
        while len(at):
            edge = chosen[at]
            found_word.append(words_left)
            found_edge.append(edge)
            at = begin[edge]
            going = at > starts[words_left]
            words_left, at = words_left[going], at[going]
        if not found_word:
            return [b""] * len(words)
        word, edge = np.concatenate(found_word), np.concatenate(found_edge)
        order = np.lexsort((begin[edge], word))
        word, edge = word[order], edge[order]
        length = np.where(key[edge] >= 0, 1, end[edge] - begin[edge])
        ids = np.repeat(np.where(key[edge] >= 0, self.ids[key[edge]], -1), length)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(length) - length, length)
        spelled = ids < 0
        ids[spelled] = self.byte_ids[data[(np.repeat(begin[edge], length) + place)[spelled]]]
        cuts = 4 * np.cumsum(np.bincount(word, length, len(words)).astype(np.int64))
        packed = ids.astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def encode(self, texts: list[str | None], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """Each text's piece ids; null and empty texts have none. ``known`` remembers words between calls."""
        known = {} if known is None else known
        split = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+" if self.by_word else "(?s).+").findall
        words = [split((MARKER + text).replace(" ", MARKER)) if text else [] for text in texts]
        fresh = list(set(chain.from_iterable(words)).difference(known))
        for i in range(0, len(fresh), 50_000):
            part = fresh[i : i + 50_000]
            known.update(zip(part, self.encode_words(part)))
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put in front; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add each row's piece ids as ``ids``, and the text ``decoded`` from them.

    Null texts have null in both, empty texts no ids. A marker character in a
    text is decoded as a space. Rows are encoded one by one, so repeated rows,
    null ids and extra columns don't matter; columns named like the added ones
    are replaced.
    """
    model = PieceModel(Path(model_file).read_bytes())
    docs = docs.drop("ids", "decoded")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = part.column(names.index(text_column)).to_pylist()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                found = model.encode(texts, known)
                ids = [None if text is None else own for text, own in zip(texts, found)]
                decoded = [None if text is None else model.decode(own) for text, own in zip(texts, found)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], names=[*names, "ids", "decoded"])

    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
