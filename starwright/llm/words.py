"""Vectorised words, word hashes and word shingles of many texts at once.

Texts arrive as Arrow string columns. Their UTF-8 bytes are handled with
numpy in slices of about a megabyte, so memory stays bounded whatever a
batch holds, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOT_FACTOR = _RANDOM.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# Bytes that belong to words: everything but ASCII white space, or only
# ASCII letters, digits and all non-ASCII bytes.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of the texts ``first`` up to ``last`` of a column.

    ``starts`` and ``ends`` are byte positions in ``data`` (lower-cased);
    text ``i`` holds the words ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash for each word, or for its first ``longest`` bytes: a
        polynomial over the bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        values = _BYTE_VALUE[self.data]
        values *= _powers_of(_BASE, len(values))
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        back = _powers_of(_BASE_INVERSE, len(values) + 1)
        return mix((sums[ends] - sums[self.starts]) * back[self.starts])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts
    (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)), at


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``SLICE_BYTES`` together."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def words_of(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """The words of all texts of a string column, ASCII lower-cased."""
    data, offsets = column_bytes(column)
    for first, last in slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        own = _LOWER[data[offsets[first] : offsets[last]]]
        inside = np.zeros(len(own) + 2, dtype=bool)
        inside[1:-1] = word_bytes[own]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = at[:-1][at[:-1] < at[1:]]
        begins[edges] = inside[edges + 1]
        stops[edges[1:] - 1] = inside[edges[1:]]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, last, own, starts, ends, np.searchsorted(starts, at))


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its position and sorted distinct hashes of five-word
    shingles. A text of one to four words is one shingle, an empty text has none."""
    for w in words_of(column):
        hashes = w.hashes()
        n = len(hashes)
        full = np.zeros(max(0, n - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            full += hashes[k : k + len(full)] * _SLOT_FACTOR[k]
        full = mix(full)
        for i in range(w.last - w.first):
            a, b = int(w.bounds[i]), int(w.bounds[i + 1])
            if b - a >= SHINGLE_WORDS:
                own = np.sort(full[a : b - SHINGLE_WORDS + 1])
                keep = np.empty(len(own), dtype=bool)
                keep[0] = True
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield w.first + i, own[keep]
            elif b > a:
                short = (hashes[a:b] * _SLOT_FACTOR[: b - a]).sum(dtype=np.uint64, keepdims=True)
                yield w.first + i, mix(short + _SLOT_FACTOR[-1:] * np.uint64(b - a))
            else:
                yield w.first + i, full[:0]
