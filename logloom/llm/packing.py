"""Pack tokenised documents into training windows of near-equal length.

Each document becomes its token ids and one closing id. Whole windows are cut
from its front; what remains is cut into spans, which are dealt over windows
by multiway differencing (Karmarkar and Karp): partial partitions with
opposing imbalances are merged until one partition into near-equal windows is
left. Where a window would exceed the capacity, the number of windows rises.

Documents are packed in the task that tokenises them, so no token is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.bpe import encoder, read_vocabulary

#: Spans that are balanced together. More spans fill windows better and take longer to merge.
GROUP_SPANS = 512

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Deal spans over windows of near-equal total length.

    Returns each span's window and the largest total. A partial partition
    holds its windows' totals in descending order, without those that are still
    empty. The two partitions with the largest spread are merged, the largest
    totals of one onto the smallest of the other.
    """
    heap = [(-int(n), i, np.array([n], np.int64), i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        totals = np.zeros(min(windows, len(a) + len(b)), np.int64)
        totals[: len(a)] += a
        totals[len(totals) - len(b) :] += b[::-1]
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        spread = totals[0] - (totals[-1] if len(totals) == windows else 0)
        made += 1
        heapq.heappush(heap, (-int(spread), made, totals, (left, len(a), right, len(b), order)))
    _, _, totals, top = heap[0]
    window_of = np.zeros(len(lengths), np.int64)
    parts = [(top, np.arange(len(totals)))]
    while parts:
        part, at = parts.pop()
        if isinstance(part, int):
            window_of[part] = at[0]
            continue
        left, n_left, right, n_right, order = part
        before = np.empty(len(order), np.int64)
        before[order] = at
        parts.append((left, before[:n_left]))
        parts.append((right, before[len(order) - n_right :][::-1]))
    return window_of, int(totals[0])


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each span's window, with as few windows as differencing can hold within the capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        window_of, largest = balance(lengths, windows)
        if largest <= capacity:
            return window_of
        windows += max(1, windows // 100)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 1024,
    closing_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, with the window that holds it.

    ``start`` and ``length`` place the piece in its document's
    ``doc_tokens`` ids, ``offset`` in the window ``sequence_id``; ``ids`` holds
    the piece's token ids as little-endian unsigned 32-bit numbers. Each id of
    a document lies in exactly one piece.

    Null and empty texts are the closing id alone. Repeated rows and null ids
    are packed like any other row; other columns are ignored. An empty table
    gives no rows.
    """
    vocabulary = read_vocabulary(vocabulary_file)
    id_type = docs.schema[id_column].dataType.simpleString()
    longest = capacity // 2
    columns = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        whole: list[tuple] = []
        spans: list[tuple] = []

        def packed() -> pd.DataFrame:
            nonlocal sequence, whole, spans
            rows = [(*piece, sequence + i, 0) for i, piece in enumerate(whole)]
            sequence += len(whole)
            if spans:
                window_of = fill_windows(np.array([span[2] for span in spans]), capacity)
                used = np.zeros(window_of.max() + 1, np.int64)
                for span, window in zip(spans, window_of):
                    rows.append((*span, sequence + window, used[window]))
                    used[window] += span[2]
                sequence += len(used)
            whole, spans = [], []
            return pd.DataFrame(rows, columns=columns)

        for batch in batches:
            for doc, text in zip(batch[id_column], batch[text_column]):
                ids = np.append(encode(text or ""), closing_id).astype("<u4")
                start = 0
                while start < len(ids):
                    left = len(ids) - start
                    length = capacity if left >= capacity else min(left, longest)
                    piece = (doc, start, length, ids[start : start + length].tobytes(), len(ids))
                    (whole if length == capacity else spans).append(piece)
                    start += length
                if len(spans) >= GROUP_SPANS or len(whole) >= GROUP_SPANS:
                    yield packed()
        if whole or spans:
            yield packed()

    return docs.select(F.col(id_column), F.col(text_column)).mapInPandas(pack, f"`{id_column}` {id_type}, {PIECES}")
