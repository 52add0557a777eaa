"""Gap-free surrogate keys without a single-partition window.

``row_number()`` over a global window moves every row through one task.
Instead rows are range-partitioned on the sort order, sorted within each
partition and given their in-partition position; a per-partition count
(one row per partition) yields the offsets, which are broadcast back. The
result equals the global numbering 1..N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_sequence(
    df: DataFrame,
    order: Sequence[Column],
    key_col: str,
    partitions: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``key_col`` numbering the rows 1..N in ``order``.

    ``order`` should break every tie (only fully identical rows may swap
    numbers). The key column is placed first. With ``checkpoint`` (the
    default) the range-partitioned rows are checkpointed to the session's
    checkpoint folder, which must be set; without it the offsets and rows
    are computed from two evaluations of the same deterministic plan.
    """
    n = _num_partitions(df, partitions)
    # A last sort key that tells identical rows apart, so even a group of
    # copies holding a large share of the rows is split over several range
    # partitions (identical rows may swap numbers anyway).
    tagged = df.withColumn("__tie", F.monotonically_increasing_id())
    order = [*order, F.col("__tie").asc()]
    ranged = tagged.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The position inside a partition: the generated id carries the
    # partition index in its upper bits and the row position below them.
    part = F.spark_partition_id()
    positioned = ranged.select(
        part.alias("__part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("__pos"),
        *[F.col(c) for c in df.columns],
    )
    # One reliable copy: partition ids, positions and counts then all come
    # from the same range partitioning, even if tasks are retried or the
    # tie-breaking ids were computed anew.
    if checkpoint:
        positioned = positioned.checkpoint(eager=True)
    counts = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__rows")).alias(
            "__offset"
        ),
    )
    out = positioned.join(F.broadcast(offsets), on="__part", how="inner").withColumn(
        key_col, (F.col("__offset") + F.col("__pos") + F.lit(1)).cast("long")
    )
    return out.select(key_col, *df.columns)


def sequence_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    key_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each group (NULL group values form a group).

    Rows get a global number over (group, order) from :func:`dense_sequence`,
    which splits even a group holding a third of all rows over many range
    partitions; a group's numbers are then relative to its first global
    number, found with a partial aggregate and joined back on the group.
    """
    global_col = f"__g_{key_col}"
    full_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    numbered = dense_sequence(df, full_order, global_col, partitions)
    firsts = numbered.groupBy(*[F.col(g).alias(f"__first_{g}") for g in group]).agg(F.min(global_col).alias("__first"))
    cond = None
    for g in group:
        c = numbered[g].eqNullSafe(firsts[f"__first_{g}"])
        cond = c if cond is None else cond & c
    joined = numbered.join(firsts, cond, "inner")
    return joined.select(
        *df.columns, (F.col(global_col) - F.col("__first") + F.lit(1)).cast("int").alias(key_col)
    )
