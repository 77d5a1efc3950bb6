"""Hashes of words, phrases and byte strings for whole batches of texts at once.

A string's hash is a polynomial in its bytes modulo 2^64. Running sums of the
terms give the hash of any part of a buffer by one subtraction.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20

U64 = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole value (one to one)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


TERMS = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    up, down = np.full(size, BASE, U64), np.full(size, pow(BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts or byte strings one after another, and the offset of each; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span; starts ascend."""
    out, at = np.empty(len(starts), U64), 0
    while at < len(starts):
        upto = max(at + 1, int(starts.searchsorted(starts[at] + CHUNK)))
        first, last = int(starts[at]), int(ends[at:upto].max())
        up, down = _powers(1 << max(20, (last - first).bit_length()))
        sums = np.zeros(last - first + 1, U64)
        np.cumsum(TERMS[data[first:last]] * up[: last - first], out=sums[1:])
        s, e = starts[at:upto] - first, ends[at:upto] - first
        out[at:upto] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(U64))
        at = upto
    return out


class Words(NamedTuple):
    """The words of a batch of texts in reading order."""

    row: np.ndarray  # the text that holds the word
    start: np.ndarray  # byte positions in the batch
    end: np.ndarray
    hash: np.ndarray
    rows: int  # texts in the batch

    def bounds(self) -> np.ndarray:
        """Where the words of each text begin in the arrays, and the end of the last."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every ``n`` consecutive words of one text."""
        count = len(self.row) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        value = self.hash[:count].copy()
        for k in range(1, n):
            value = value * U64(BASE) + self.hash[k : k + count]
        at = np.flatnonzero(self.row[:count] == self.row[n - 1 :])
        return at, mix(value[at] + U64(n))


def words(column: pa.Array, inside: np.ndarray) -> Words:
    """Words of each text, A-Z lower-cased: runs of the bytes that ``inside`` marks."""
    data, offsets = text_bytes(column)
    mask, cut = inside[data], np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    start = np.flatnonzero(mask & (~before | cut[:-1]))
    end = np.flatnonzero(mask & (~after | cut[1:])) + 1
    row = offsets.searchsorted(start, side="right") - 1
    return Words(row, start, end, hash_spans(LOWER[data], start, end), len(column))


#: Bytes of words that white space divides.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False

#: Bytes of words made of ASCII letters and digits and of anything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
