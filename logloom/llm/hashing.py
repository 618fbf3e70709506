"""Hashes of many words or byte spans at once, from one running sum over the text's bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: An odd 64-bit multiplier and its inverse: powers of one undo powers of the other.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


@lru_cache(maxsize=1)
def _powers(exponent_bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent_bits
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, factor, np.uint64)])) for factor in (FACTOR, INVERSE))


def lower_bytes(texts: list[str | None]) -> np.ndarray:
    """The texts' UTF-8 bytes with A-Z in lower case, a line feed after each text; null is empty."""
    return np.frombuffer(b"".join([(text or "").encode().lower() + b"\n" for text in texts]), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that aren't ASCII white space; ``data`` ends in white space."""
    inside = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the values' bits over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """Hashes spans of a byte array: equal spans have equal 64-bit hashes, wherever they lie."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(max(20, int(len(data)).bit_length()))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def batches_of_bytes(texts: list[str | None], most: int = 1 << 19):
    """Ranges ``(start, end)`` of texts whose characters together stay near ``most``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
