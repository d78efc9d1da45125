"""Words and their hashes for batches of texts, computed over whole byte buffers.

Operators that hash every word of a corpus work on Arrow batches here instead of row by row:
a block of texts is one byte array, and every step below is a few passes over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that belong to words. Non-ASCII characters are made of bytes from 0x80 up, so a
# class of ASCII characters is a class of bytes.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 ... base ** (size - 1), modulo 2 ** 64; kept for the next block."""
    if base not in _powers or len(_powers[base]) < size:
        factors = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


@dataclass
class Words:
    """Words of a block of texts.

    ``hashes``: one 64-bit hash per word. ``first``: index of each text's first word, with
    the number of words at the end. ``starts``, ``ends``: byte positions in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, members: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of every text in a string array; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = members[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    edges = bounds[:-1][filled]
    begins[edges] = inside[edges]
    edges = bounds[1:][filled] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    # A word's hash is the sum of its bytes times powers of the base, read off one running
    # sum over the block and shifted back to position 0.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)],
              out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; empty if there are fewer.

    Windows may run over the end of a text: callers leave those positions out.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += hashes[k:k + count]
    return mix(total)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Word indexes at which a window of ``size`` words lies within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.arange(len(words.hashes))
    return at[at + size <= last]


def blocks(batches: Iterable[pa.RecordBatch], text: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes.

    A text is never cut; one that is longer comes alone.
    """
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0))
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
