"""Vectorised access to the UTF-8 bytes of a text column, with hashes of any of its substrings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16  # temporary arrays of such blocks stay in the processor cache
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes: the first row, the joined bytes and the rows' offsets in them.

    Null counts as empty.  A text longer than `size` forms a block of its own, never a cut one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 20), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


class SubstringHashes:
    """64-bit polynomial hashes of any substring of a block; equal bytes hash equally in every block."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _power("up", len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power("down", len(self.sums))[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the `width` bytes from each position on."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * _power("down", n)) if n > 0 else np.zeros(0, np.uint64)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word, a run of bytes other than space and the control codes 9 to 13."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    ends = np.zeros(len(solid), bool)
    ends[1:] = solid[:-1] & (~solid[1:] | begins[1:])
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends), np.searchsorted(offsets, start, "right") - 1
