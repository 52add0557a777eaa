"""Deduplication and repeat detection.

All operators here aggregate with partial (map-side) aggregation or join a
per-key aggregate back, so a key holding a large share of the rows is
pre-reduced before the shuffle instead of landing whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that a task may get.
KEY_ROWS_PER_TASK = 5_000_000

# Row digests that a task may hold at once (about 100 bytes each).
DIGESTS_PER_TASK = 1_000_000


def max_per_key(df: DataFrame, key: str, ts: str, alias: str = "max_ts") -> DataFrame:
    """Latest non-NULL ``ts`` per ``key`` (NULL keys form one group)."""
    return df.groupBy(key).agg(F.max(ts).alias(alias))


def latest_with_ties(df: DataFrame, key: str, ts: str, min_ts=None, key_rows: int = KEY_ROWS_PER_TASK) -> DataFrame:
    """Keep every row whose ``ts`` equals the newest non-NULL ``ts`` of its key.

    Rows with a NULL key are dropped; a key whose newest value is NULL, or
    earlier than ``min_ts`` when given, disappears. Ties all stay, exact
    repeats included. The rank limit also holds before the shuffle, so of a
    hot key each task sends only the rows on its own newest date. Keys with more
    than ``key_rows`` rows on their newest date get that date from a small
    aggregate instead, and their rows are spread over all tasks.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    on_date = rows.groupBy(F.col(key).alias("__hot"), F.col(ts).alias("__newest")).agg(F.count(F.lit(1)).alias("__n"))
    last = on_date.groupBy("__hot").agg(F.max("__newest").alias("__newest"), F.max_by("__n", "__newest").alias("__n"))
    # At most one key for every ``key_rows`` rows.
    hot = F.broadcast(last.where(F.col("__n") > key_rows).drop("__n"))
    marked = rows.join(hot, F.col(key) == F.col("__hot"), "left").where(F.col("__hot").isNull() | (F.col(ts) == F.col("__newest")))
    spread = F.when(F.col("__hot").isNotNull(), F.monotonically_increasing_id())
    newest = Window.partitionBy(key, "__spread").orderBy(F.col(ts).desc())
    kept = marked.withColumn("__spread", spread).withColumn("__rank", F.rank().over(newest)).where(F.col("__rank") <= 1)
    return (kept if min_ts is None else kept.where(F.col(ts) >= F.lit(min_ts))).select(*df.columns)


def latest_per_key(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Exactly one newest row per non-NULL ``key``; NULL ``ts`` ranks last.

    Ties on ``ts`` are broken by the remaining columns (largest first), so
    the choice is deterministic. Implemented as a ``max_by`` aggregate, which
    reduces each key map-side before the shuffle.
    """
    cols = df.columns
    tiebreak = list(tiebreak) if tiebreak is not None else [c for c in cols if c not in (key, ts)]
    order = F.struct(F.col(ts).isNotNull(), F.col(ts), *[F.col(c) for c in tiebreak])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
    )
    return picked.select(*[F.col("__row").getField(c).alias(c) for c in cols])


def expand_ordinals(
    counts: DataFrame,
    key_cols: Sequence[str],
    n_col: str,
    first: int = 2,
    chunk: int = 1 << 20,
    ordinal_col: str = "ordinal",
) -> DataFrame:
    """For each row with count ``n`` emit ``first..n`` as ``ordinal_col``.

    Large counts are cut into chunks that are spread over partitions before
    they are expanded, so one key with billions of repeats is generated by
    many tasks rather than one.
    """
    n = F.col(n_col)
    chunks = counts.where(n >= F.lit(first)).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((n - F.lit(first)) / F.lit(chunk)).cast("long")))
    )
    chunks = chunks.repartition("__chunk", *key_cols)
    lo = F.lit(first) + F.col("__chunk") * F.lit(chunk)
    hi = F.least(n, lo + F.lit(chunk - 1))
    expanded = chunks.select(
        *[F.col(c) for c in key_cols],
        F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("__ordinal"),
    )
    return expanded.select(*[F.col(c) for c in key_cols], F.col("__ordinal").cast("int").alias(ordinal_col))


def surplus_occurrences(df: DataFrame, key: Column | str, key_name: str, ordinal_col: str = "ordinal") -> DataFrame:
    """Rows (key, ordinal) for every occurrence of a key after the first.

    A key seen n times gives ordinals 2..n; NULL keys form one group.
    """
    k = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(k.alias(key_name)).agg(F.count(F.lit(1)).alias("__n"))
    return expand_ordinals(counts, [key_name], "__n", ordinal_col=ordinal_col)


def exact_repeats(df: DataFrame, count_col: str = "copies", task_rows: int = DIGESTS_PER_TASK) -> DataFrame:
    """Distinct rows that occur more than once, with their occurrence count.

    Rows are equal when every column is equal, NULL equal to NULL. First only a
    digest of each row is counted, by as many tasks as keep ``task_rows`` digests
    each; then the rows whose digest repeats are compared in full.
    """
    spark, digest = df.sparkSession, F.xxhash64(*df.columns)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // task_rows))
    digests = df.select(digest.alias("__digest")).repartition(tasks, "__digest")
    again = digests.groupBy("__digest").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__digest").checkpoint()
    again = F.broadcast(again) if again.count() <= task_rows else again
    rows = df.withColumn("__digest", digest).join(again, "__digest", "left_semi").select(*df.columns)
    return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
