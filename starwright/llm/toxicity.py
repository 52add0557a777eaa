"""Toxicity scores from maximum-scoring segments of token log-odds.

A token's score is its log-odds between toxic and clean texts. Its Dirichlet
prior comes from all words that begin alike, so unseen forms of a word family
inherit the family's odds. A linear-time scan finds every segment of a text
that no extension or cut would raise. How surprising a segment is follows
from the extreme-value distribution of segment scores in clean text of that
length; the surprise of all significant segments together gives the text's
probability of being toxic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored
from starwright.llm.words import ALPHANUMERIC, words_of

# Labelled texts per class that the model is fitted on, at most.
FIT_ROWS = 10_000
FIT_TASKS = 8

WORD_SLOTS = 1 << 20
FAMILY_SLOTS = 1 << 18
FAMILY_BYTES = 4
SLOTS_PER_ROW = 1 << 16
COUNTS = ["part", "counts"]

# Weight of the prior in words, and what each token costs, so that the
# expected score in clean text is negative.
PRIOR = 3.0
TOKEN_COST = 0.7
THRESHOLD = 0.7

EULER = 0.5772156649


@dataclass
class ToxicityModel:
    """Token odds by hash slot and the calibration of segment scores."""

    words: np.ndarray
    families: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0

    def token_scores(self, word_slots: np.ndarray, family_slots: np.ndarray) -> np.ndarray:
        prior = self.families[:, family_slots]
        clean, toxic = self.words[:, word_slots] + PRIOR * prior / prior.sum(axis=0)
        return np.log(toxic / clean) - TOKEN_COST

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of how many such segments clean text of this length has."""
        return self.rate * score - math.log(self.scale * max(n_words, 1))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.offset + self.slope * surprise))))


def _slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for w in words_of(column, ALPHANUMERIC):
        yield (
            w.first,
            w.bounds,
            (w.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64),
            (w.hashes(FAMILY_BYTES) % np.uint64(FAMILY_SLOTS)).astype(np.int64),
        )


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of one task per hash slot and class, one row per range of slots;
    the families' slots follow those of the words."""
    counts = np.zeros((WORD_SLOTS + FAMILY_SLOTS, 2), np.int32)
    for batch in batches:
        toxic = np.array(batch.column("toxic").to_pylist(), dtype=np.int64)
        for first, bounds, word, family in _slots(batch.column("text")):
            label = np.repeat(toxic[first : first + len(bounds) - 1], np.diff(bounds))
            np.add.at(counts, (word, label), 1)
            np.add.at(counts, (family + WORD_SLOTS, label), 1)
    parts = counts.reshape(-1, SLOTS_PER_ROW * 2)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=COUNTS
    )


def _added(rows: pa.Table) -> pa.Table:
    """One range's counts over all tasks."""
    total = sum(np.frombuffer(v.as_py(), np.int32) for v in rows.column(1))
    return pa.table([rows.column(0).slice(0, 1), pa.array([total.tobytes()], pa.binary())], names=COUNTS)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), end exclusive.

    Neighbouring tokens of one sign are joined first; the scan then keeps
    segments with the sums before and after them, and merges a new one with
    the last that starts lower and ends lower. Each kept segment links to the
    last one before it that starts lower, so no segment is passed over twice
    and the time follows the length of the text.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.concatenate([[0], np.flatnonzero(np.diff(positive)) + 1])
    sums = np.cumsum(np.add.reduceat(scores, edges)).tolist()
    edges = [*edges.tolist(), len(scores)]
    kept: list[tuple[int, int, float, float, int]] = []
    for k in range(0 if positive[0] else 1, len(edges) - 1, 2):
        start, end, low, high = edges[k], edges[k + 1], sums[k - 1] if k else 0.0, sums[k]
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= low:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= high:
                break
            start, _, low, _, before = kept[lower]
            del kept[lower:]
            lower = before
        kept.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in kept]


def _scored(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surprises, best, passages = [], [], []
            for _, bounds, word, family in _slots(batch.column("text")):
                tokens = model.token_scores(word, family)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    found = maximal_segments(tokens[a:b]) if b > a else []
                    graded = [(model.surprise(s, b - a), i, j, s) for i, j, s in found]
                    significant = [x for x in graded if x[0] > 0]
                    surprises.append(sum(x[0] for x in significant))
                    best.append(max((s for *_, s in found), default=0.0))
                    passages.append([{"first_word": i, "last_word": j - 1, "score": s} for _, i, j, s in significant])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(surprises, pa.float64()),
                    pa.array(best, pa.float64()),
                    pa.array([model.probability(s) for s in surprises], pa.float64()),
                    pa.array(passages, pa.list_(passage)),
                ],
                names=["doc_id", "surprise", "best", "score", "passages"],
            )

    return score


SCORED = (
    "doc_id long, surprise double, best double, score double, "
    "passages array<struct<first_word: int, last_word: int, score: double>>"
)


def fit_toxicity(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic`` 0 or 1).

    At most ``FIT_ROWS`` labelled texts of each class take part, those with
    the smallest hash of their id. What reaches the driver is one table of
    token counts of fixed size and one row of segment scores per sampled text.
    """
    chosen = [
        labels.where(F.col("toxic") == k).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id")).limit(FIT_ROWS)
        for k in (0, 1)
    ]
    sample = stored(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").repartition(FIT_TASKS, "doc_id"))
    schema = "part int, counts binary"
    counted = sample.coalesce(FIT_TASKS).mapInArrow(_token_counts, schema).groupBy("part").applyInArrow(_added, schema)
    counts = np.zeros((2, WORD_SLOTS + FAMILY_SLOTS), np.float32)
    for part, values in counted.collect():
        counts[:, part * SLOTS_PER_ROW : (part + 1) * SLOTS_PER_ROW] = np.frombuffer(values, np.int32).reshape(-1, 2).T
    words, families = counts[:, :WORD_SLOTS], counts[:, WORD_SLOTS:]

    # Counts of both classes as if they had the same number of tokens.
    tokens = np.maximum(families.sum(axis=1, keepdims=True, dtype=np.float64), 1)
    balance = (tokens.mean() / tokens).astype(np.float32)
    model = ToxicityModel(words * balance, families * balance + np.float32(2 * PRIOR))

    graded = sample.select("doc_id", "text").mapInArrow(_scored(model), SCORED).select("doc_id", "best")
    lengths = sample.select("doc_id", "toxic", F.greatest(F.size(F.split("text", r"\s+")), F.lit(1)).alias("n"))
    stats = np.array([tuple(r) for r in graded.join(lengths, "doc_id").select("best", "n", "toxic").collect()], dtype=float)
    clean = stats[stats[:, 2] == 0] if len(stats) else stats
    if not len(clean) or len(clean) == len(stats):
        return model
    # Extreme values by the method of moments on length-corrected maxima.
    spread = max(0.05, float(np.std(clean[:, 0])))
    model.rate = math.pi / (spread * math.sqrt(6))
    model.scale = math.exp(float(np.mean(model.rate * clean[:, 0] - np.log(clean[:, 1]))) - EULER)

    graded = sample.select("doc_id", "text").mapInArrow(_scored(model), SCORED).select("doc_id", "surprise")
    rows = graded.join(sample.select("doc_id", "toxic"), "doc_id").select("surprise", "toxic").collect()
    model.offset, model.slope = _logistic(*np.array([tuple(r) for r in rows], dtype=float).T)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, lightly damped."""
    features, weights = np.stack([np.ones_like(x), np.minimum(x, 50)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (probability of toxic),
    ``predicted`` (1 from ``THRESHOLD`` on) and ``passages``, the significant
    segments by word position. Null and empty texts have no segment and get
    the score of a text without evidence."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scored(model), SCORED).select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the model doesn't call toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.RecordBatch.from_arrays(
                [pa.nulls(len(batch), pa.int64()), batch.column(batch.schema.get_field_index(text_col))], names=["doc_id", "text"]
            )
            scores = np.concatenate([np.asarray(b.column("score")) for b in _scored(model)(iter([plain]))])
            yield batch.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: str = "doc_id"):
    """Rows that never take part in fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model from the labelled documents that aren't held out."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), fit_on_labels(spark, sf_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "passages")
