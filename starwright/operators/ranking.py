"""Ranking operators that avoid single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.keys import dense_sequence


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with their rank 1..k.

    ``row_number() <= k`` directly after the window lets Spark insert a
    partial group limit before the shuffle, so each group sends at most
    ``k`` rows per input partition however large it is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The global first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition move.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def equal_groups(df: DataFrame, order: Sequence[Column], groups: int, col_name: str) -> DataFrame:
    """Split rows into ``groups`` consecutive groups in ``order`` (like
    NTILE): sizes differ by at most one, larger groups first, numbered 1..g.

    Positions come from :func:`dense_sequence`, so no window spans all rows.
    """
    pos_col = f"__pos_{col_name}"
    numbered = dense_sequence(df, list(order), pos_col)
    n = numbered.count()
    q, r = divmod(n, groups)
    pos = F.col(pos_col)
    big = F.lit(r * (q + 1))
    if q == 0:
        group = pos
    else:
        group = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1).otherwise(
            F.lit(r) + F.floor((pos - big - 1) / F.lit(q)) + 1
        )
    return numbered.withColumn(col_name, group.cast("int")).drop(pos_col)
