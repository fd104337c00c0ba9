"""Hashes of words and of any byte range of a column of texts, computed in bulk.

A prefix polynomial hash (modulo 2**64) over the bytes of many texts gives the hash of
any range by one subtraction, so words need no Python object of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xA0761D6478BD642F)
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """One scrambled value per byte; upper-case ASCII letters count as lower-case if folded."""
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(1))


_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[inverse]) < n:
        factor = pow(BASE, -1, 1 << 64) if inverse else BASE
        size = max(n, SLICE_BYTES + 2)
        _powers[inverse] = np.concatenate([np.ones(1, np.uint64), np.full(size - 1, factor, np.uint64)]).cumprod()
    return _powers[inverse][:n]


def prefix_hash(raw: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """S with S[i] the hash sum of the first i bytes; see ``range_hash``."""
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[raw] * powers(len(raw)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of bytes start..end-1, the same wherever these bytes stand."""
    return (prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``size`` bytes; a null has none.

    A single longer text makes a longer slice; texts are never cut.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1, row + 1)
        yield row, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (split at ASCII white space) and each row's first word number.

    Row r has words number first[r] to first[r + 1] - 1.
    """
    is_word = np.zeros(len(raw) + 2, bool)
    is_word[1:-1] = ~_IS_SPACE[raw]
    row_start = np.zeros(len(raw) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(is_word[1:-1] & (~is_word[:-2] | row_start[:-1]))
    ends = np.flatnonzero(is_word[1:-1] & (~is_word[2:] | row_start[1:])) + 1
    return mix(range_hash(prefix_hash(raw, fold_case), starts, ends)), np.searchsorted(starts, offsets)
