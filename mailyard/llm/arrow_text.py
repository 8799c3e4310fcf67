"""Whole texts as flat numpy arrays, for the operators that run on Arrow batches.

The functions work on any Arrow string column.  A null text counts as empty.
Work is cut into slices of half a megabyte of text, so a task's memory depends
on the slice size and on the longest single text, not on the batch it was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Arrays over a slice's bytes and words take some 40 times its size.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Random 64-bit value per byte and an odd multiplier for the polynomial hash.
_BYTE_VALUE = np.random.default_rng(2024).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_slices(
    batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of text (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        below = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(below, below[start] + max_bytes, "right")) - 1
            stop = max(start + 1, min(stop, batch.num_rows))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the n + 1 offsets of the texts in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or off[-1] == off[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[off[0] : off[-1]], off - off[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; empty ranges give 0."""
    below = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=below[1:])
    return below[offsets[1:]] - below[offsets[:-1]]


@dataclass
class Words:
    """Words (runs of anything but ASCII white space) of a slice of texts.

    ``first[i]`` to ``first[i + 1]`` are the numbers of text ``i``'s words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        return cls(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand.

    A polynomial in powers of an odd base modulo 2**64, read off one prefix sum.
    """

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE, np.uint64)
        power[0] = 1
        np.cumprod(power, out=power)
        self._below = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * power[:-1], out=self._below[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = np.full(len(self._below), _BASE_INVERSE, np.uint64)
        shift[0] = 1
        np.cumprod(shift, out=shift)
        return mix((self._below[ends] - self._below[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes; ``len(words) - n + 1`` values."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)
