"""Periodic runs: stretches of a text that repeat the same words over and over.

Words are appended to a text and squares are caught as they complete. Every
completed block whose length is a power of two gets a catcher, which waits for
the block's words to come again. Each appended word moves the suffix that ends
there past the catchers: of every block length there is one whose distance is a
period that this length answers for. Rolling hashes compare suffix and block; a
match is checked on the words themselves and widened as far as its period
holds, so all squares of one run merge into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import mix

# Times that a period must repeat, and words that a run must have.
EXPONENT = 4
SHORTEST = 6
# Words appended at a time.
APPENDED = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, first: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = pow(base, first, 2**64)
    return np.multiply.accumulate(steps)


class RunCatcher:
    """Finds the periodic runs of one growing sequence of word numbers.

    A run has the smallest period ``q``, at least ``exponent * q`` words and at
    least ``shortest``, and can't be widened. ``exponent`` is 3 or more.
    """

    def __init__(self, exponent: int = EXPONENT, shortest: int = SHORTEST):
        if exponent < 3:
            raise ValueError("exponent must be 3 or more")
        self.exponent, self.shortest = exponent, shortest
        self.words = np.zeros(0, dtype=np.int64)
        # Sums of word values times powers of the base, and the inverse powers.
        self.sums, self.back = np.zeros(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
        self.found: dict[tuple[int, int], int] = {}
        self.open: list[tuple[int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Take the next words and catch the squares that they complete."""
        before, more = len(self.words), len(words)
        self.words = np.concatenate([self.words, words])
        values = mix(np.asarray(words, dtype=np.uint64) + np.uint64(1)) * _powers(_BASE, before, more)
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(values, dtype=np.uint64)])
        self.back = np.concatenate([self.back, _powers(_INVERSE, before + 1, more)])
        reopened, self.open = self.open, []
        for start, _ in reopened:
            self.found.pop((start, before), None)
        for start, period in reopened:
            self._keep(start, before + self._common(before - period, before), period)
        block = 1
        while block < len(self.words):
            self._catch(block, before)
            block *= 2

    def _block_hashes(self, ends: np.ndarray, block: int) -> np.ndarray:
        return (self.sums[ends] - self.sums[ends - block]) * self.back[ends - block]

    def _catch(self, block: int, before: int) -> None:
        """Compare the suffixes that end after ``before`` with the blocks of one
        length. A run of a period from ``low`` up to ``high`` always holds a
        whole block of this length and its next copy."""
        low, high = (-(-(k * block - 1) // (self.exponent - 1)) for k in (2, 4))
        ends = np.arange(max(before + 1, block + low), len(self.words) + 1)
        caught = (ends - low) // block * block
        near = ends - caught < high
        ends, caught = ends[near], caught[near]
        same = self._block_hashes(ends, block) == self._block_hashes(caught, block)
        ends, caught = self._outside_runs(ends[same], caught[same], block)
        if not len(ends):
            return
        # In order of period and place: a run is widened once and passed over.
        periods, width = ends - caught, len(self.words) + 1
        places = np.sort(periods * width + ends)
        i = 0
        while i < len(places):
            period, end = divmod(int(places[i]), width)
            back = self._common_before(end - period, end)
            if back < block:
                # Equal hashes of different words.
                i += 1
                continue
            stop = end + self._common(end - period, end)
            self._keep(end - period - back, stop, period)
            i = int(np.searchsorted(places, period * width + stop, side="right"))

    def _outside_runs(self, ends: np.ndarray, caught: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Leave out matches inside a run of a shorter period, which only
        repeat that period several times."""
        runs = sorted((start, stop) for (start, stop), period in self.found.items() if period <= block)
        if not runs or not len(ends):
            return ends, caught
        starts, stops = np.array(runs).T
        last = np.searchsorted(starts, caught - block, side="right") - 1
        new = (last < 0) | (np.maximum.accumulate(stops)[last] < ends)
        return ends[new], caught[new]

    def _keep(self, start: int, stop: int, period: int) -> None:
        if stop == len(self.words):
            self.open.append((start, period))
        if stop - start >= max(self.shortest, self.exponent * period):
            self.found[start, stop] = min(period, self.found.get((start, stop), period))

    def _common(self, a: int, b: int) -> int:
        """Number of words that are equal from ``a`` and from ``b > a`` on."""
        at, step = 0, 16
        while b + at < len(self.words):
            ahead = self.words[b + at : b + at + step]
            differ = self.words[a + at : a + at + len(ahead)] != ahead
            if differ.any():
                return at + int(differ.argmax())
            at, step = at + len(ahead), step * 2
        return at

    def _common_before(self, a: int, b: int) -> int:
        """Number of words that are equal before ``a`` and before ``b > a``."""
        at, step = 0, 16
        while at < a:
            n = min(step, a - at)
            differ = (self.words[a - at - n : a - at] != self.words[b - at - n : b - at])[::-1]
            if differ.any():
                return at + int(differ.argmax())
            at, step = at + n, step * 2
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """All runs so far as (start, length, period), by start and period."""
        return sorted((start, stop - start, period) for (start, stop), period in self.found.items())


def _scanned(batches: Iterator[pa.RecordBatch], exponent: int, shortest: int) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        found, collapsed = [], []
        for value in batch.column("text"):
            # Bytes split at ASCII white space only.
            words = (value.as_py() or "").encode().split()
            numbers: dict[bytes, int] = {}
            order = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
            catcher = RunCatcher(exponent, shortest)
            for at in range(0, len(order), APPENDED):
                catcher.append(order[at : at + APPENDED])
            runs = catcher.runs()
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            collapsed.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(collapsed, pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )


def find_runs(
    docs: DataFrame, exponent: int = EXPONENT, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the periodic runs of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (word number,
    length and period of each, by start and period) and ``collapsed``, the text
    with one period of each run left and one space between words. Words are
    separated by ASCII white space. Null and empty texts have no runs; repeated
    rows are reported as often as they occur; other columns are left out.
    Memory follows the longest text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(partial(_scanned, exponent=exponent, shortest=shortest), schema)
