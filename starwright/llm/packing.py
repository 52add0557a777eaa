"""Packing tokenised texts into as few training sequences as possible.

Texts are tokenised where they lie; only the length histogram, which has at
most one row per length of the window, reaches the driver. There the
configuration linear program is solved approximately: a configuration is a
multiset of lengths that fits one sequence, and the program covers every
length's count with as few configurations as possible. Multiplicative weights
give each length a price that falls as it is covered, and knapsack dynamic
programming finds the dearest configuration at these prices. The solution is
rounded down to whole sequences; the few lengths left over go to the fullest
sequence with room (best fit). Pieces then take their places by joins on
length and rank, so no task sees more than its share of them.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.tables import read_table, stored
from starwright.llm.words import column_bytes, slices

WINDOW = 2048
SEPARATOR = 0

# Rounds of the linear program, how sharply prices follow coverage, and how
# close to the dearest configuration others must come to be used with it.
ROUNDS = 150
STEEPNESS = 3.0
NEARLY = 0.999
# Share of what a configuration could cover that a round takes of it.
STEP = 0.25
# How far from the dearest the last configurations of the program may be.
SLACK = 0.3

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE ``tokenizer.json``.

    It gives the ids that the ``tokenizers`` library gives without added
    special tokens, about four times as fast. Special strings inside a text
    become their special ids, which is that library's default. Texts that the
    fast encoder can't split, such as a million spaces in a row, go to that
    library itself.
    """
    spec = json.loads(tokenizer_json)
    # The vocabulary writes each byte as a printable character: those that
    # are printable stand for themselves, the others follow from 256 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    library = cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The splitting pattern ran out of stack for backtracking.
            return np.array(library().encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def _pieces(tokenizer_json: str, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_json)
        block, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            column = batch.column("text")
            rows: list[tuple[int, int, int, int, int]] = []
            for first, last in slices(column_bytes(column)[1]):
                for i, text in enumerate(column.slice(first, last - first).to_pylist(), first):
                    ids = np.append(encode(text or ""), SEPARATOR).astype("<u4")
                    start, end = 0, len(ids) % window or window
                    for piece in range(-(-len(ids) // window)):
                        rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end])))
                        start, end = end, end + window
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32))]
                + [pa.array(table[:, k]) for k in (2, 3, 4)]
                + [pa.array(np.full(len(table), block)), pa.array(np.arange(position, position + len(table)))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "block", "position"],
            )
            position += len(table)

    return cut


def _dearest(lengths: np.ndarray, prices: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack dynamic programming: for every room up to ``window`` the
    highest price that lengths (in ascending order) in it can have together,
    and the index of one of them (-1: none fits)."""
    usable = np.searchsorted(lengths, np.arange(window + 1), side="right")
    value = np.zeros(window + 1)
    choice = np.full(window + 1, -1)
    for room in range(int(lengths[0]), window + 1):
        n = usable[room]
        totals = value[room - lengths[:n]] + prices[:n]
        k = int(totals.argmax())
        value[room], choice[room] = totals[k], k
    return value, choice


class _Patterns:
    """Configurations for one set of prices, from one knapsack table."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, window: int):
        value, choice = _dearest(lengths, prices, window)
        self.best, self.window = float(value[window]), window
        # The highest price of a configuration around each length.
        self.around = prices + value[window - lengths]
        self.sizes, self.next_in = lengths.tolist(), choice.tolist()

    def near(self, share: float) -> list[int]:
        """Lengths whose configuration has ``share`` of the highest price, dearest first."""
        near = np.flatnonzero(self.around >= share * self.best)
        return near[np.argsort(-self.around[near], kind="stable")].tolist()

    def around_length(self, first: int) -> dict[int, int]:
        pattern, room = {first: 1}, self.window - self.sizes[first]
        while self.next_in[room] >= 0:
            k = self.next_in[room]
            pattern[k] = pattern.get(k, 0) + 1
            room -= self.sizes[k]
        return pattern


def _first_prices(lengths: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Prices to start from. By size alone, pieces that fit nowhere beside others
    are too cheap; so for some least size, those that leave no room for a piece
    of it cost a whole sequence and smaller pieces next to nothing. No
    configuration costs more than one sequence then. The dearest such prices win."""
    size = lengths / window
    options = [size]
    for least in lengths[2 * lengths <= window].tolist():
        options.append(np.where(lengths > window - least, 1.0, np.where(lengths < least, 0.0, size)))
    return max(options, key=lambda prices: float(prices @ counts)) + 0.001 * size


def _priced(worth: np.ndarray, open_share: np.ndarray) -> np.ndarray:
    """Multiplicative weights: what is covered less than the others costs more."""
    return worth * np.exp(STEEPNESS * (open_share - open_share.max()))


def solve_program(
    lengths: np.ndarray, counts: np.ndarray, window: int = WINDOW, rounds: int = ROUNDS
) -> tuple[dict[tuple[tuple[int, int], ...], float], float]:
    """Cover ``counts`` pieces of each length with fractional amounts of configurations.

    Returns the amount of each configuration, given as (index of a length, how
    often) pairs, and a lower bound for any solution: at any prices, the pieces
    together cost at most the number of sequences times the dearest
    configuration. Each round takes configurations a little further from the
    dearest; after ``rounds`` any will do, and each uses up a length.
    """
    left, amounts = counts.astype(float), defaultdict(float)
    worth, bound = _first_prices(lengths, counts, window), 0.0
    for step in count(1):
        some = np.flatnonzero(left > 1e-9 * counts)
        if not len(some):
            return amounts, bound
        prices = _priced(worth[some], left[some] / counts[some])
        patterns = _Patterns(lengths[some], prices, window)
        bound = max(bound, float(prices @ counts[some]) / patterns.best)
        for first in patterns.near(1 - SLACK * (step / rounds) ** 2 if step <= rounds else 0.0):
            pattern = {int(some[k]): n for k, n in patterns.around_length(first).items()}
            amount = min(left[k] / n for k, n in pattern.items()) * (STEP if step <= rounds else 1)
            if amount > 0:
                amounts[tuple(sorted(pattern.items()))] += amount
                for k, n in pattern.items():
                    left[k] = max(0.0, left[k] - amount * n)


def plan_sequences(histogram: dict[int, int], window: int = WINDOW, rounds: int = ROUNDS) -> list[tuple[int, list[int]]]:
    """Sequences for a length histogram: (how many, lengths in order).

    The program's solution is rounded down to whole sequences. What that leaves
    over is less than a sequence for each configuration, however many pieces
    there are; it is packed at prices of its own, in whole sequences. Every piece
    of the histogram has exactly one place and no sequence exceeds ``window``.
    """
    lengths = np.array(sorted(k for k, n in histogram.items() if n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(k)] for k in lengths], dtype=np.int64)
    left = counts.copy()
    planned: dict[tuple[int, ...], int] = defaultdict(int)

    def take(pattern: dict[int, int], times: int) -> None:
        if times:
            planned[tuple(int(lengths[k]) for k in sorted(pattern, reverse=True) for _ in range(pattern[k]))] += times
            for k, n in pattern.items():
                left[k] -= times * n

    for pairs, amount in solve_program(lengths, counts, window, rounds)[0].items():
        take(dict(pairs), min(int(amount), *(int(left[k]) // n for k, n in pairs)))
    rest = np.maximum(left, 1)
    for _ in range(rounds):
        some = np.flatnonzero(left)
        if not len(some):
            break
        patterns = _Patterns(lengths[some], _priced(lengths[some], left[some] / rest[some]), window)
        for first in patterns.near(NEARLY):
            pattern = {int(some[k]): n for k, n in patterns.around_length(first).items()}
            take(pattern, -(-min(int(left[k]) // n for k, n in pattern.items()) // 4))
    for pattern, times in _best_fit(lengths, left, window):
        planned[pattern] += times
    return [(times, list(pattern)) for pattern, times in planned.items()]


def _best_fit(lengths: np.ndarray, left: np.ndarray, window: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal sequences are handled together,
    so the work follows the number of lengths, not of pieces."""
    open_by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        room = window - sum(pattern)
        if room not in open_by_room:
            insort(rooms, room)
        open_by_room[room][pattern] = open_by_room[room].get(pattern, 0) + times

    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = open_by_room[room].popitem()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(at)
            else:
                pattern, room, times = (), window, count
            each = min(room // length, count)
            filled = min(times, count // each)
            if pattern and times > filled:
                put(pattern, times - filled)
            put(pattern + (length,) * each, filled)
            count -= filled * each
    for patterns in open_by_room.values():
        yield from patterns.items()


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens.

    A text is its ids followed by one separator id; a null text is empty.
    Longer ones are cut into full windows, the first piece taking the rest.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows and rows
    without an id are packed like any other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, position long"
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_json, window), schema))
    ranked, histogram = _ranked_by_length(pieces)
    return _placed(ranked, plan_sequences(histogram, window))


def _ranked_by_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0 and count them.

    A length may hold a large share of all pieces, so numbers are dealt per
    length and tokenising task: the tasks' counts give each its first.
    """
    sizes = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(sizes.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = {r[0]: r[1] for r in firsts.groupBy("length").agg(F.sum("n")).collect()}
    within = Window.partitionBy("length", "block").orderBy("position")
    numbered = pieces.withColumn("own", F.row_number().over(within) - 1)
    ranked = numbered.join(firsts.drop("n"), ["length", "block"]).withColumn("rank", F.col("first") + F.col("own"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank"), histogram


def _placed(ranked: DataFrame, plan: list[tuple[int, list[int]]]) -> DataFrame:
    """Give every piece its sequence and offset: each place of a planned
    configuration takes a run of ranks of its length. The places number a few
    thousand at most, whatever the input holds."""
    slots, taken, sequence = [], defaultdict(int), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    schema = "length long, rank_from long, rank_to long, shift long, offset long"
    places = ranked.sparkSession.createDataFrame(slots, schema)
    at = (ranked["length"] == places["length"]) & F.col("rank").between(F.col("rank_from"), F.col("rank_to") - 1)
    return ranked.join(F.broadcast(places), at).select(
        "doc_id",
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("rank") + F.col("shift")).alias("sequence_id"),
        "offset",
    )


def run_pack(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 2,048 tokens.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``; by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_json(tokenizer))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path`` (default: see :func:`run_pack`)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
