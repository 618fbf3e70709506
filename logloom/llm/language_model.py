"""Word n-gram language model with deleted interpolation, learned and applied over a whole corpus.

A word's probability mixes the maximum-likelihood estimates of its bigram, of
the word alone and of a uniform choice. The mixture depends on how often the
context was seen and is learned by expectation-maximisation on documents whose
own counts are deleted first.

Nothing is joined word by word. Documents are gathered into chunks. Each chunk
sends its distinct n-grams, as sorted hashes with their counts, to the tasks
that own a range of hashes; these add up all chunks' counts and answer with
the totals in the same order. Every document is scored from the answers.
Messages pass through groups of chunks where there are many chunks, so that
their number grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.hashing import SpanHashes, mix, word_spans

#: Bytes of text in a chunk.
CHUNK_BYTES = 6_000_000
#: Bits of a bigram's hash beside those that choose its owner. Of an owner's million bigrams, one in 70,000 shares them with another.
BIGRAM_BITS = 36
#: Steps of an estimate are below this.
STEPS = 1_000

_END = np.uint64(2)
_BLANKS = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as their largest needs, compressed."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    return bytes([kind.itemsize]) + zstandard.compress(values.astype(f"<u{kind.itemsize}").tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), f"<u{packed[0]}").astype(np.uint64)


def read_tokens(text: bytes, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Every token's hash and its document's number, for lines of one document each."""
    data = np.frombuffer(text, np.uint8)
    lines = np.flatnonzero(data == 10) + 1
    hashes, owners, low = [], [], 0
    while low < len(data):
        high = int(lines[min(np.searchsorted(lines, low + (1 << 19)), len(lines) - 1)])
        starts, ends = word_spans(data[low:high])
        hashes.append(SpanHashes(data[low:high])(starts, ends))
        owners.append(np.searchsorted(lines, starts + low, side="right"))
        low = high
    owner = np.concatenate([*owners, np.arange(documents)])
    order = np.argsort(owner, kind="stable")  # puts each document's end after its words
    return np.concatenate([*hashes, np.full(documents, _END)])[order], owner[order]


class ChunkGrams:
    """A chunk's distinct words and bigrams in order of their hashes, and where its tokens have them.

    A document's first word follows the end of the document before it, and the
    chunk's very first word the chunk's last end. So an end is the context of
    first words, and a word's count is also its count as a context.
    """

    def __init__(self, text: bytes, documents: int):
        word, self.owner = read_tokens(zstandard.decompress(text), documents)
        self.words, self.at_word = np.unique(word, return_inverse=True)
        self.pairs, self.at_pair = np.unique(mix(np.roll(word, 1)) + word, return_inverse=True)

    def in_own_document(self, at: np.ndarray) -> np.ndarray:
        """How often each token's n-gram occurs in the token's own document."""
        _, place, counts = np.unique(self.owner * (int(at.max()) + 1) + at, return_inverse=True, return_counts=True)
        return counts[place]


def gather_chunks(docs: DataFrame, learn_from: Column, id_column: str, text_column: str) -> DataFrame:
    """Documents in chunks: their ids, whether each is learned from, and their texts."""
    kind = dict(docs.dtypes)[id_column]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids: list = []
        learned: list[bool] = []
        texts: list[bytes] = []
        size = 0

        def chunk() -> pd.DataFrame:
            return pd.DataFrame({"chunk": [number], "ids": [ids], "learned": [learned], "text": [zstandard.compress(b"".join(texts), 5)]})

        for batch in batches:
            for doc, learn, text in zip(batch["id"].astype(object), batch["learn"], batch["text"]):
                ids.append(None if pd.isna(doc) else doc)
                learned.append(bool(learn))
                texts.append((text or "").encode().lower().translate(_BLANKS) + b"\n")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield chunk()
                    number, ids, learned, texts, size = number + 1, [], [], [], 0
        if ids:
            yield chunk()

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(learn_from, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    return rows.mapInPandas(gather, f"chunk long, ids array<{kind}>, learned array<boolean>, text binary")


def deal(keys: np.ndarray, counts: np.ndarray, width: int, bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Deal keys of ``width`` bits, in order, by their first ``bits``: the number these make, the keys' other bits and the counts."""
    rest = np.uint64(width - bits)
    cuts = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << rest), len(keys))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[part], cuts[part + 1])
        yield part, pack(np.diff(keys[own] - (np.uint64(part) << rest), prepend=np.uint64(0))), pack(counts[own])


def merge_keys(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of several messages, where the messages' keys are among them, and where each message but the first starts."""
    keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in asked["keys"]]
    return *np.unique(np.concatenate(keys), return_inverse=True), np.cumsum([len(x) for x in keys])[:-1]


def add_counts(asked: pd.DataFrame, at: np.ndarray) -> np.ndarray:
    return np.bincount(at, np.concatenate([unpack(x) for x in asked["counts"]])).astype(np.int64)


def reply(asked: pd.DataFrame, at: np.ndarray, starts: np.ndarray, totals: np.ndarray, tokens: int, types: int) -> pd.DataFrame:
    """The totals of each message's keys; the first answer also carries how many tokens and types there are."""
    rows = asked[["owner", "sender", "pair"]].assign(totals=[pack(totals[x]) for x in np.split(at, starts)], tokens=0, types=0)
    rows.iloc[0, [4, 5]] = [tokens, types]
    return rows


def read_totals(answers: pd.DataFrame, pair: bool) -> np.ndarray:
    """The totals of a sender's words or bigrams, in order."""
    return np.concatenate([unpack(x) for x in answers[answers["pair"] == pair].sort_values("owner")["totals"]])


MESSAGE = "owner long, sender long, pair boolean, keys binary, counts binary"
ANSWER = "owner long, sender long, pair boolean, totals binary, tokens long, types long"


def answer_messages(asked: DataFrame, senders: int, widths: tuple[int, int], fan_out: int) -> DataFrame:
    """Answer each message with the total counts of its keys over all senders.

    An owner hears from at most about ``fan_out`` senders. If there are more,
    groups of that many are merged into one sender each, which asks the owners
    of smaller ranges and passes the answers on. So the messages grow in
    proportion to the senders, and each stays as large as before.
    """
    if senders <= fan_out:

        def answer(asked: pd.DataFrame) -> pd.DataFrame:
            answers = []
            for pair, own in asked.groupby("pair"):
                _, at, starts = merge_keys(own)
                totals = add_counts(own, at)
                answers.append(reply(own, at, starts, totals, *((0, 0) if pair else (totals.sum(), (totals > 0).sum()))))
            return pd.concat(answers)

        return asked.groupBy("owner").applyInPandas(answer, ANSWER)

    groups = -(-senders // fan_out)
    bits = owner_bits(groups, fan_out)

    def merge(asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for pair, own in asked.groupby("pair"):
            keys, at, _ = merge_keys(own)
            for part, *message in deal(keys, add_counts(own, at), widths[pair], bits):
                rows.append(((int(own["owner"].iloc[0]) << bits) + part, own["group"].iloc[0], pair, *message))
        return pd.DataFrame(rows, columns=["owner", "sender", "pair", "keys", "counts"])

    def pass_on(asked: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        passed = []
        for pair, own in asked.groupby("pair"):
            _, at, starts = merge_keys(own)
            passed.append(reply(own, at, starts, read_totals(answers, pair), *answers.loc[answers["pair"] == pair, ["tokens", "types"]].sum()))
        return pd.concat(passed)

    asked = asked.withColumn("group", F.pmod(F.xxhash64("sender"), F.lit(groups))).checkpoint()
    merged = asked.groupBy("owner", "group").applyInPandas(merge, MESSAGE)
    answers = answer_messages(merged, groups, (widths[0] - bits, widths[1] - bits), fan_out)
    asker = answers.withColumn("asker", F.shiftright("owner", bits)).groupBy("asker", "sender")
    return asked.drop("counts").groupBy("owner", "group").cogroup(asker).applyInPandas(pass_on, ANSWER)


def owner_bits(senders: int, fan_out: int) -> int:
    """As many owners as senders, so that the data of one owner stay as large as those of one sender, but at most ``fan_out``."""
    return max(3, (min(senders, fan_out) - 1).bit_length())


def count_grams(chunks: DataFrame, fan_out: int) -> DataFrame:
    """For every chunk, kind of n-gram and owner, the learned documents' total counts of the chunk's n-grams in order."""
    senders = chunks.count()
    bits = owner_bits(senders, fan_out)
    pair_width = min(64, BIGRAM_BITS + max(bits, senders.bit_length()))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, learned, text in zip(batch["chunk"], batch["learned"], batch["text"]):
                grams = ChunkGrams(text, len(learned))
                learn = np.asarray(learned, bool)[grams.owner]
                rows = []
                for pair, keys, at, width in [(False, grams.words, grams.at_word, 64), (True, grams.pairs >> np.uint64(64 - pair_width), grams.at_pair, pair_width)]:
                    counts = np.bincount(at[learn], minlength=len(keys))
                    rows += [(owner, chunk, pair, *message) for owner, *message in deal(keys, counts, width, bits)]
                yield pd.DataFrame(rows, columns=["owner", "sender", "pair", "keys", "counts"])

    asked = chunks.select("chunk", "learned", "text").mapInPandas(ask, MESSAGE)
    return answer_messages(asked, senders, (64 - bits, pair_width - bits), fan_out)


def bucket_of(context: np.ndarray) -> np.ndarray:
    """The frequency bucket of contexts: 0 if never seen, then one for each power of two."""
    return np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int64)


def quarter_steps(values: np.ndarray) -> np.ndarray:
    """Values of 1 and more in quarter powers of two; -1 for others."""
    return np.where(values >= 1, np.round(4 * np.log2(np.maximum(values, 1))), -1).astype(np.int64)


def learn_mixture(evidence: pd.DataFrame, tokens: int, types: int, rounds: int = 100) -> np.ndarray:
    """Each bucket's weights of the three estimates, by expectation-maximisation.

    ``evidence`` counts deleted tokens (``n``) by bucket, by the bigram's
    estimate (``pair``, in quarter powers of one half) and by the word's count
    among ``tokens`` (``word``, in quarter powers of two), with -1 for zero.
    """
    weights = np.full((65, 3), [0.0, 0.0, 1.0])
    if not len(evidence):
        return weights
    own, n = evidence["bucket"].to_numpy(), evidence["n"].to_numpy(np.float64)
    pair, word = (evidence[x].to_numpy(np.float64) for x in ("pair", "word"))
    each = np.stack([np.where(pair < 0, 0, 2 ** (-pair / 4)), np.where(word < 0, 0, 2 ** (word / 4)) / max(tokens, 1), np.full(len(n), 1 / (types + 1))], axis=1)
    total = np.bincount(own, n, 65)
    weights[:] = 1 / 3
    for _ in range(rounds):
        shares = weights[own] * each
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(own, share, 65) for share in shares.T], axis=1)
        # A few tokens of the average mixture keep rare buckets sound and every weight above zero.
        weights = (sums + 10 * (sums.sum(axis=0) + 1) / (n.sum() + 3)) / (total + 10)[:, None]
    return weights / weights.sum(axis=1, keepdims=True)


def score_documents(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", fan_out: int = 256) -> DataFrame:
    """Learn from the rows that ``learn_from`` holds for and score all of them.

    Returns each row's id, its ``n_tokens`` (words, in lower case as to A-Z,
    and one end), how many of them were learned (``n_known``), the corpus'
    ``train_tokens``, the text's log10 probability under the model (``score``)
    and under add-one-half counts of single words (``base_score``).

    Null and blank texts are an end alone. Repeated rows and null ids are
    learned from and scored like any other row; other columns are ignored. Without
    any learned row all words are equally likely. An empty table gives no rows.

    ``fan_out`` bounds how many messages a task of the count sends and gets
    for each chunk of text, see ``answer_messages``; results don't depend on it.
    """
    kind = dict(docs.dtypes)[id_column]
    chunks = gather_chunks(docs, learn_from, id_column, text_column).checkpoint()

    def combine(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Put the totals beside the chunk's text, and count the learned tokens' estimates without what their own documents add."""
        words, pairs = (read_totals(answers, pair) for pair in (False, True))
        learned = np.asarray(chunk["learned"].iloc[0], bool)
        grams = ChunkGrams(chunk["text"].iloc[0], len(learned))
        use = learned[grams.owner]
        own_word = grams.in_own_document(grams.at_word)
        word = words.astype(np.int64)[grams.at_word] - own_word
        pair = (pairs.astype(np.int64)[grams.at_pair] - grams.in_own_document(grams.at_pair))[use]
        # A token's context is the token before it; ends are contexts of documents that have one end each.
        context, word = np.roll(word, 1)[use], word[use]
        inverse = np.where(pair > 0, context / np.maximum(pair, 1), 0)
        # Bucket and steps as one number, as there are many of them in a chunk.
        seen, n = np.unique((bucket_of(context) * STEPS + quarter_steps(inverse) + 1) * STEPS + quarter_steps(word) + 1, return_counts=True)
        tokens, types = answers[["tokens", "types"]].sum()
        return chunk[["ids", "text"]].assign(words=pack(words), pairs=pack(pairs), tokens=tokens, types=types, seen=[seen], n=[n])

    # The totals meet the texts once; both the mixture and the scores are made from the result.
    combined = chunks.groupBy("chunk").cogroup(count_grams(chunks, fan_out).groupBy("sender")).applyInPandas(
        combine, f"ids array<{kind}>, text binary, words binary, pairs binary, tokens long, types long, seen array<long>, n array<long>"
    ).checkpoint()
    tokens, types = (x or 0 for x in combined.agg(F.sum("tokens"), F.sum("types")).first())
    # Buckets and steps are few, whatever the size of the corpus.
    evidence = combined.select(F.inline(F.arrays_zip("seen", "n"))).groupBy("seen").agg(F.sum("n").alias("n")).toPandas()
    evidence = evidence.assign(bucket=evidence["seen"] // STEPS**2, pair=evidence["seen"] // STEPS % STEPS - 1, word=evidence["seen"] % STEPS - 1)
    weights = learn_mixture(evidence, tokens, types)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, text, words, pairs in zip(batch["ids"], batch["text"], batch["words"], batch["pairs"]):
                grams = ChunkGrams(text, len(ids))
                word, pair = unpack(words)[grams.at_word].astype(np.float64), unpack(pairs)[grams.at_pair].astype(np.float64)
                context = np.roll(word, 1)
                mixed = weights[bucket_of(context)].T
                model = np.log10(mixed[0] * pair / np.maximum(context, 1) + mixed[1] * word / max(tokens, 1) + mixed[2] / (types + 1))
                base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
                total = lambda values: np.bincount(grams.owner, values, len(ids))
                yield pd.DataFrame(
                    {"id": ids, "n_tokens": total(None), "n_known": total(word > 0).astype(np.int64), "train_tokens": tokens, "base_score": total(base), "score": total(model)}
                )

    scored = combined.select("ids", "text", "words", "pairs").mapInPandas(
        score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)
