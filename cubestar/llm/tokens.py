"""Public tokenizer vocabularies inside tasks, with a bounded cache of encoded words.

Digests of token ids are taken over their bytes as little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """key -> value computed by ``compute``; emptied when ``limit`` keys are held."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.limit:
            self.clear()
        self[key] = value


class WordCache(BoundedCache):
    """A cache by word that computes very long words anew, so its memory stays bounded."""

    longest = 64

    def keep(self, key: str, value) -> None:
        if len(key) <= self.longest:
            super().keep(key, value)


def ids_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE rank file, loaded once per Python worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def byte_level_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; the end-of-text marker in a text becomes its own id."""
    return encoding.encode_to_numpy(text, allowed_special="all")
