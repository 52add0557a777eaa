"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately, which splits the space
into the pairs of two small codebooks. A query visits the pairs in the order
of their summed distance, found with a heap, until they hold a set share of
all vectors, and what they hold is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored

# Centroids per half; the second halves' codes fit the bits of a long.
CENTROIDS = 64
# Vectors that the codebooks are fitted on, at most.
FIT_ROWS = 20_000
# Share of all vectors that a query visits. Vectors without close neighbours
# need it this high: recall is 0.79 at 0.2, 0.90 at 0.3 and 0.95 at 0.4.
VISITED = 0.4

# Entries and queries that meet in one task.
PART_ENTRIES = 20_000
PART_QUERIES = 4_000


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten(), dtype=np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)).clip(0)


def fit_codebook(points: np.ndarray, size: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """k-means centroids of a bounded sample."""
    random = np.random.default_rng(0)
    centroids = points[random.choice(len(points), size, replace=len(points) < size)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=size)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def cells_to_visit(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: float) -> dict[int, int]:
    """Pairs of centroids by summed distance until they hold ``enough`` entries.

    ``held[i, j]`` is the number of entries of a pair. Returns for each first
    centroid the second ones as bits.
    """
    by_first, by_second = np.argsort(first), np.argsort(second)
    a, b = first[by_first].tolist(), second[by_second].tolist()
    counts = held[np.ix_(by_first, by_second)].tolist()
    heap, chosen, seen = [(a[0] + b[0], 0, 0)], {}, 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        if counts[i][j]:
            code = int(by_first[i])
            chosen[code] = chosen.get(code, 0) | 1 << int(by_second[j])
            seen += counts[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return chosen


def _quantised(books: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _unit(_matrix(batch.column("vector")))
                half = books[0].shape[1]
                codes = [_distances(points[:, :half], books[0]), _distances(points[:, half:], books[1])]
                codes = [pa.array(c.argmin(1).astype(np.int32)) for c in codes]
                yield pa.RecordBatch.from_arrays([*batch.columns, *codes], names=[*batch.schema.names, "code", "second"])

    return quantise


def _visits(
    books: tuple[np.ndarray, np.ndarray], held: np.ndarray, enough: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points, half = _unit(_matrix(batch.column("vector"))), books[0].shape[1]
                firsts, seconds = _distances(points[:, :half], books[0]), _distances(points[:, half:], books[1])
                rows, codes, bits = [], [], []
                for i in range(len(points)):
                    for code, seconds_of in cells_to_visit(firsts[i], seconds[i], held, enough).items():
                        rows.append(i)
                        codes.append(code)
                        bits.append(seconds_of)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("entry").take(at),
                        pa.array(codes, pa.int32()),
                        pa.array(np.array(bits, dtype=np.uint64).view(np.int64)),
                        batch.column("vector").take(at),
                    ],
                    names=["query", "code", "seconds", "vector"],
                )

    return visit


def _ranked(keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best entries of one part of the index for each of its queries."""

    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(entries) and len(queries):
            points, second = _matrix(entries.column("vector")), np.asarray(entries.column("second"), dtype=np.uint64)
            names, asked = np.asarray(entries.column("entry")), np.asarray(queries.column("query"))
            bits = np.asarray(queries.column("seconds"), dtype=np.int64).view(np.uint64)
            vectors = _matrix(queries.column("vector"))
            norms = np.linalg.norm(points, axis=1)
            for i in range(len(vectors)):
                near = np.flatnonzero((bits[i] >> second) & np.uint64(1))
                scores = points[near] @ vectors[i] / (norms[near] * np.linalg.norm(vectors[i]))
                # Ties at the last place go to the smaller ids.
                best = np.lexsort((names[near], -scores))[:keep]
                found += zip([int(asked[i])] * len(best), names[near[best]].tolist(), scores[best].tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "entry": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return rank


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", visited: float = VISITED
) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``is_query`` marks.

    Each query visits the share ``visited`` of all vectors; 1 makes the search exact.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id and a row is never its own neighbour. Null and zero vectors,
    those with null or non-finite numbers, of another dimension than most, or
    without an id take no part. Equal vectors are one entry of the index that
    stands for its smallest ids, so a vector with very many copies costs no
    more than one. Rows with one id are told apart by their vectors.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = rows.withColumn("hash", F.xxhash64("vector")).withColumn("check", F.xxhash64(F.lit(1), "vector"))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if size is None:
        return empty
    rows = rows.where(F.size("vector") == size[0])

    # k + 1 ids do for every copy of a vector: its own is left out later.
    first = Window.partitionBy("hash", "check").orderBy("vec_id")
    smallest = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    entries = stored(
        smallest.groupBy("hash", "check").agg(
            F.min("vec_id").alias("entry"), F.array_sort(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector")
        )
    )
    asked = stored(rows.where("asks").select("vec_id", "hash", "check"))

    sample = entries.orderBy("hash").limit(FIT_ROWS).select("vector").toArrow()
    points = _unit(_matrix(sample.column("vector")))
    half = size[0] // 2
    books = fit_codebook(points[:, :half]), fit_codebook(points[:, half:])
    index = stored(
        entries.select("entry", "vector").mapInArrow(
            _quantised(books), "entry long, vector array<double>, code int, second int"
        )
    )
    held = np.zeros((CENTROIDS, CENTROIDS), dtype=np.int64)
    for code, second, n in index.groupBy("code", "second").count().collect():
        held[code, second] = n
    enough = max(visited * held.sum(), 20.0 * k)

    queries = entries.join(asked.select("hash", "check").distinct(), ["hash", "check"], "left_semi")
    visits = stored(
        queries.select("entry", "vector").mapInArrow(
            _visits(books, held, enough), "query long, code int, seconds long, vector array<double>"
        )
    )
    # A crowded code is searched in parts, each against blocks of queries.
    parts = F.element_at(F.array(*[F.lit(-(-int(n) // PART_ENTRIES) or 1) for n in held.sum(axis=1)]), F.col("code") + 1)
    blocks = math.ceil(max(1, visits.select("query").distinct().count()) / PART_QUERIES)
    placed = index.withColumn("part", F.pmod(F.xxhash64("entry"), parts).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    asking = visits.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    )
    keys = ["code", "part", "block"]
    found = placed.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(_ranked(k + 1), "query long, entry long, score double")

    order = [F.desc("score"), F.asc("vec_id")]
    nearest = (
        found.join(entries.select("entry", "ids"), "entry")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
        .where(F.col("place") <= k + 1)
    )
    nearest = stored(nearest.join(entries.select(F.col("entry").alias("query"), "hash", "check"), "query"))
    answers = asked.withColumnRenamed("vec_id", "query_id").join(nearest.drop("query", "place"), ["hash", "check"])
    return (
        answers.where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "hash", "check").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five neighbours for every fiftieth embedding among all others."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
