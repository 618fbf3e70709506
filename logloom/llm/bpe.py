"""Byte-level byte-pair encoding from a published vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str) -> bytes:
    """The file's content, to be sent to the tasks: executors need no copy of the file."""
    return Path(path).read_bytes()


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, as the vocabulary file defines them; a marker token in a text is one id."""
    content = json.loads(vocabulary)
    markers = {token["content"]: token["id"] for token in content["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in markers}
    fast = tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=markers)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The pattern can't be matched against about a million white-space characters in a row.
            return np.array(thorough_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@lru_cache(maxsize=2)
def thorough_encoder(vocabulary: bytes) -> Tokenizer:
    """Gives the same ids for any text, but takes about twice as long."""
    return Tokenizer.from_str(vocabulary.decode())
