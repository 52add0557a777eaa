"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of no, one or two words. A longer context
becomes a state only if it is frequent and what follows it diverges clearly from
what follows the shorter one. A word's probability comes from the longest state
that the text before it ends with. Its next-word distribution is smoothed: words
seen there at least twice lose a little of their share, and that share is spread
over all others as the next shorter state has them.

A text's score is then a sum over its words and word sequences: each looks up one
value in a table that covers the whole corpus. The most frequent entries, a fixed
number, are sent to all tasks; the others are joined. Every table is counted by
Spark over all training texts and grows with them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored
from starwright.llm.words import Words, mix, words_of

# Longest context in words.
DEPTH = 2
# How often a context must occur, how many nats its next words must gain over
# the shorter context in all, and how many per occurrence.
FREQUENT = 8
GAIN = 20.0
DIVERGENCE = 0.1
# Next words are compared in this many classes by hash. That never makes two
# distributions look more different than they are.
CLASSES = 16
# What a word seen after a context loses of its count.
DISCOUNT = 0.75

# Table entries that every task gets, at most, and bits of a key filter.
SENT_ENTRIES = 1 << 18
FILTER_BITS = 1 << 27
BITS_PER_ROW = 1 << 20
# Tokens that a task counts at once.
COUNTED_TOKENS = 1 << 21

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x51ED270B9F3A4C77)

Batches = Iterator[pa.RecordBatch]


def sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the word sequences that end at each token, and where texts start.

    Row ``k`` of the keys holds those of ``k + 1`` tokens, 0 where the text has
    fewer before. Each text's tokens are its words and one end.
    """
    tokens = np.insert(words.hashes(), words.bounds[1:], _END)
    starts = words.bounds + np.arange(len(words.bounds))
    keys = np.zeros((DEPTH + 1, len(tokens)), dtype=np.uint64)
    keys[0] = tokens
    for k in range(1, DEPTH + 1):
        keys[k, 1:] = extended(keys[k - 1, :-1], tokens[1:])
        for i in range(k):
            first = starts[:-1] + i
            keys[k, first[first < len(tokens)]] = 0
    return keys, starts


def extended(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of contexts with one more word."""
    return mix(context * _FACTOR + word)


@dataclass
class KeyFilter:
    """A fixed number of bits that tells which keys can't be in a table."""

    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Two bits of each key, from its lower and its upper half, have to be set."""
        held = self._set(keys)
        held[held] = self._set(keys[held] >> np.uint64(32))
        return held

    def _set(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(table: DataFrame, key: str = "key") -> KeyFilter:
    """The filter of a table's keys. Its size is the same for every table; a
    very large one fills it, which costs time but no result."""

    def packed(rows: pa.Table) -> pa.Table:
        bits = np.zeros(BITS_PER_ROW, dtype=np.uint8)
        bits[rows.column("slot").to_numpy() % BITS_PER_ROW] = 1
        return pa.table(
            [rows.column("part").slice(0, 1), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"]
        )

    halves = F.array(F.col(key), F.shiftright(key, 32))
    slots = table.select(F.explode(halves).alias("half")).select(F.col("half").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")).distinct()
    parts = slots.withColumn("part", F.floor(F.col("slot") / BITS_PER_ROW).cast("int"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, own in parts.groupBy("part").applyInArrow(packed, "part int, bits binary").collect():
        bits[part * BITS_PER_ROW // 8 : (part + 1) * BITS_PER_ROW // 8] = np.frombuffer(own, dtype=np.uint8)
    return KeyFilter(bits)


def _counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index of one row per distinct combination of ``columns``, and the group of every row."""
    key = reduce(extended, columns)
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    return first, group


def _in_chunks(batches: Batches, select: Callable[[np.ndarray], list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """What ``select`` takes from the word sequences, about ``COUNTED_TOKENS`` tokens at a time."""
    held, size = [], 0
    for batch in batches:
        for words in words_of(batch.column("text")):
            keys, _ = sequences(words)
            held.append(select(keys))
            size += keys.shape[1]
            if size >= COUNTED_TOKENS:
                yield [np.concatenate(c) for c in zip(*held)]
                held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _followed(keys: np.ndarray, length: int, contexts: KeyFilter) -> np.ndarray:
    """Which places hold a context of ``length`` words with a next word in the same text."""
    return (keys[length, 1:] != 0) & contexts.may_hold(keys[length - 1, :-1])


def _count_words(batches: Batches) -> Batches:
    for (tokens,) in _in_chunks(batches, lambda keys: [keys[0]]):
        key, n = np.unique(tokens, return_counts=True)
        yield _batch({"key": key, "n": n})


def _count_classes(batches: Batches, length: int, contexts: KeyFilter) -> Batches:
    """How often each context of ``length`` words is followed by each class of words."""

    def select(keys: np.ndarray) -> list[np.ndarray]:
        taken = _followed(keys, length, contexts)
        return [keys[length - 1, :-1][taken], keys[0, :-1][taken], keys[0, 1:][taken]]

    for context, last, word in _in_chunks(batches, select):
        first, group = _counted([context])
        counts = np.bincount(group * CLASSES + (word % np.uint64(CLASSES)).astype(np.int64), minlength=len(first) * CLASSES)
        classes = {f"n{k}": counts[k::CLASSES] for k in range(CLASSES)}
        yield _batch({"context": context[first], "last": last[first], **classes})


def _count_next(batches: Batches, length: int, states: KeyFilter) -> Batches:
    """How often each word follows each context of ``length`` words that may be a state."""

    def select(keys: np.ndarray) -> list[np.ndarray]:
        taken = _followed(keys, length, states)
        return [keys[length - 1, :-1][taken], keys[0, 1:][taken]]

    for context, word in _in_chunks(batches, select):
        first, group = _counted([context, word])
        yield _batch({"context": context[first], "word": word[first], "n": np.bincount(group, minlength=len(first))})


def _add_keys(batches: Batches) -> Batches:
    """Add the key of each context with its next word, and of the context's last word with it."""
    for batch in batches:
        context, last, word = (np.asarray(batch.column(c)).view(np.uint64) for c in ("context", "last", "word"))
        batch = batch.append_column("key", pa.array(extended(context, word).view(np.int64)))
        yield batch.append_column("shorter", pa.array(extended(last, word).view(np.int64)))


@dataclass
class SuffixTree:
    """A fitted tree: ``values`` has a row for every word and for every word
    that was seen twice or more after a state: ``key``, ``n`` and ``value``.
    The value of a missing word is ``unknown``; other missing keys count 0."""

    values: DataFrame
    tokens: int
    distinct: int
    unknown: float


def fit_suffix_tree(texts: DataFrame, text_col: str = "text") -> SuffixTree:
    """Fit on all of ``texts``. Logarithms are natural."""
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    words = stored(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    by_class = [F.coalesce(F.sum(F.when(F.pmod("key", F.lit(CLASSES)) == k, F.col("n"))), F.lit(0)) for k in range(CLASSES)]
    distinct, tokens, once, twice, *classes = words.agg(
        F.count("key"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), *by_class
    ).first()
    # Words lose a share of their count to unknown ones, as much as words seen
    # once and twice suggest.
    lost = (once + 1) / (once + 2 * twice + 2)
    unknown = math.log(lost * distinct / tokens) if tokens else 0.0
    words = words.withColumn("value", F.log((F.col("n") - lost) / max(tokens, 1)))

    tables, lower = [], None
    candidates = words.where(F.col("n") >= FREQUENT)
    for length in range(1, DEPTH + 1):
        states = _diverging(texts, length, candidates, classes, tokens, lower)
        seen = _next_words(texts, length, states, words, lower)
        candidates = seen.where(F.col("n") >= FREQUENT)
        tables.append(seen)
        lower = states.join(_rest(seen), "context"), seen
        tables.append(lower[0].select(F.col("context").alias("key"), F.lit(0).alias("n"), F.col("rest").alias("value")))
    values = reduce(DataFrame.unionByName, [words] + [t.select("key", "n", "value") for t in tables])
    return SuffixTree(stored(values.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"))), tokens, distinct, unknown)


def _diverging(texts, length, candidates, classes, tokens, lower) -> DataFrame:
    """Contexts of ``length`` words that become states: ``context``, its last
    word, how often it occurs (``total``) and its next words by class."""
    names = [f"n{k}" for k in range(CLASSES)]
    schema = "context long, last long, " + ", ".join(f"{n} long" for n in names)
    counted = texts.mapInArrow(partial(_count_classes, length=length, contexts=key_filter(candidates)), schema)
    counted = counted.groupBy("context", "last").agg(*[F.sum(n).alias(n) for n in names])
    counted = counted.withColumn("total", sum(F.col(n) for n in names)).where(F.col("total") >= FREQUENT)
    # Shares of the classes after the next shorter state.
    shares = [F.lit((c + 1) / (tokens + CLASSES)) for c in classes]
    if lower:
        shorter = lower[0].select(F.col("context").alias("last"), F.struct("total", *names).alias("shorter"))
        counted = counted.join(shorter, "last", "left")
        own = [(F.col(f"shorter.{n}") + s) / (F.col("shorter.total") + 1) for n, s in zip(names, shares)]
        shares = [F.coalesce(o, s) for o, s in zip(own, shares)]
    share = [F.col(n) / F.col("total") for n in names]
    gain = sum(F.when(F.col(n) > 0, F.col(n) * F.log(s / q)).otherwise(0.0) for n, s, q in zip(names, share, shares))
    kept = counted.where((gain >= GAIN) & (gain >= DIVERGENCE * F.col("total")))
    return stored(kept.select("context", "last", "total", *names))


def _next_words(texts, length, states, words, lower) -> DataFrame:
    """Words seen twice or more after a state: ``context``, ``key``, ``n``,
    ``share`` of the state, ``low`` (log-probability in the shorter state)."""
    count = partial(_count_next, length=length, states=key_filter(states, "context"))
    counted = texts.mapInArrow(count, "context long, word long, n long")
    counted = counted.groupBy("context", "word").agg(F.sum("n").alias("n")).where("n >= 2")
    seen = counted.join(states.select("context", "last", "total"), "context")
    seen = seen.join(words.select(F.col("key").alias("word"), F.col("value").alias("low")), "word")
    columns = "context long, last long, word long, n long, total long, low double"
    seen = seen.select("context", "last", "word", "n", "total", "low").mapInArrow(_add_keys, f"{columns}, key long, shorter long")
    if lower:
        rest = lower[0].select(F.col("context").alias("last"), "rest")
        value = lower[1].select(F.col("key").alias("shorter"), F.col("value").alias("more"))
        seen = seen.join(rest, "last", "left").join(value, "shorter", "left")
        seen = seen.withColumn("low", F.col("low") + F.coalesce("rest", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))).drop("rest", "more")
    seen = stored(seen.withColumn("share", (F.col("n") - DISCOUNT) / F.col("total")))
    return stored(seen.join(_rest(seen), "context").withColumn("value", F.log("share") - F.col("rest") - F.col("low")))


def _rest(seen: DataFrame) -> DataFrame:
    """What all other words keep of their log-probability in the shorter state."""
    left = F.greatest(1 - F.sum("share"), F.lit(1e-12)) / F.greatest(1 - F.sum(F.exp("low")), F.lit(1e-12))
    return seen.groupBy("context").agg(F.log(left).alias("rest"))


def _look_up(batches: Batches, sent: tuple[np.ndarray, np.ndarray, np.ndarray], others: KeyFilter, unknown: float, base: tuple[int, int]) -> Batches:
    """One row per text with the sums over what the task can look up, and one
    for each other sequence of the text that may be in the table."""
    keys_sent, n_sent, values_sent = sent
    task, row = TaskContext.get().partitionId() << 33, 0
    for batch in batches:
        ids = batch.column("doc_id")
        for words in words_of(batch.column("text")):
            keys, starts = sequences(words)
            texts = len(starts) - 1
            text = np.repeat(np.arange(texts), np.diff(starts))
            known, plain, value = np.zeros((3, texts))
            for length in range(DEPTH + 1):
                own, at = keys[length], text
                if length:
                    at, own = at[own != 0], own[own != 0]
                place = np.minimum(np.searchsorted(keys_sent, own), max(len(keys_sent) - 1, 0))
                found = keys_sent[place] == own if len(keys_sent) else np.zeros(len(own), dtype=bool)
                value += np.bincount(at[found], values_sent[place[found]], texts)
                asked = ~found & others.may_hold(own)
                if not length:
                    known += np.bincount(at[found], minlength=texts)
                    plain += np.bincount(at[found], _base(n_sent[place[found]], *base), texts)
                    missing = np.bincount(at[~found & ~asked], minlength=texts)
                    value += missing * unknown
                    plain += missing * _base(0, *base)
                if asked.any():
                    first, group = _counted([at[asked].astype(np.uint64), own[asked]])
                    yield _looked_up(
                        row=task + row + at[asked][first], key=own[asked][first], times=np.bincount(group), is_word=np.full(len(first), not length)
                    )
            yield _looked_up(
                row=task + row + np.arange(texts),
                doc_id=ids.slice(words.first, texts),
                n_tokens=np.diff(starts),
                n_known=known.astype(np.int64),
                base_score=plain,
                value=value,
            )
            row += texts


LOOKED_UP = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("key", pa.int64()), ("times", pa.int64()), ("is_word", pa.bool_())]
    + [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("value", pa.float64())]
)
_LOOKED_UP_DDL = (
    "row long, doc_id long, key long, times long, is_word boolean, n_tokens long, n_known long, base_score double, value double"
)


def _looked_up(**columns) -> pa.RecordBatch:
    rows = len(columns["row"])
    arrays = []
    for field in LOOKED_UP:
        own = columns.get(field.name)
        if isinstance(own, np.ndarray) and own.dtype == np.uint64:
            own = own.view(np.int64)
        arrays.append(pa.nulls(rows, field.type) if own is None else own if isinstance(own, pa.Array) else pa.array(own, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=LOOKED_UP)


def _base(n, tokens: int, distinct: int):
    """Log10 of a word's share with one added to every count."""
    return np.log10((n + 1) / (tokens + distinct + 1))


def _most_frequent(values: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent entries of the table, ``SENT_ENTRIES`` at most, by key."""
    size = F.floor(F.log2(F.greatest("n", F.lit(1))) * 8).cast("int")
    least, entries = None, 0
    for step, count in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):
        entries += count
        if entries > SENT_ENTRIES:
            break
        least = step
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)
    table = values.where(size >= least).select("key", "n", "value").toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("n").to_numpy()[order], table.column("value").to_numpy()[order]


def score_texts(docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a fitted tree.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the training texts hold), ``base_score`` and
    ``score``, both log10 probabilities: of the words alone with one added to
    every count, and of the tree. All unknown words count as one. Null and empty
    texts have only their end. Repeated rows and rows without an id are scored
    like any other; other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    base = tree.tokens, tree.distinct
    look_up = partial(_look_up, sent=_most_frequent(tree.values), others=key_filter(tree.values), unknown=tree.unknown, base=base)
    rows = stored(texts.mapInArrow(look_up, _LOOKED_UP_DDL))

    asked = rows.where("key IS NOT NULL").select("row", "key", "times", "is_word")
    found = asked.join(tree.values, "key", "left")
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    missing = F.when(F.col("is_word"), tree.unknown).otherwise(0.0)
    joined = found.select(
        "row",
        F.when(F.col("is_word") & (n > 0), times).otherwise(0).alias("n_known"),
        F.when(F.col("is_word"), times * F.log10((n + 1) / F.lit(float(sum(base) + 1)))).otherwise(0.0).alias("base_score"),
        (times * F.coalesce("value", missing)).alias("value"),
    )
    sums = rows.where("key IS NULL").drop("key", "times", "is_word").unionByName(joined, allowMissingColumns=True)
    return (
        sums.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("n_known", "base_score", "value")])
        .select("doc_id", "n_tokens", "n_known", "base_score", (F.col("value") / math.log(10)).alias("score"))
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents that the tree never learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def run_score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    docs = read_table(spark, sf_dir, "documents")
    tree = fit_suffix_tree(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    return score_texts(docs, tree).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
