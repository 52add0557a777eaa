"""Generic data-quality checks.

Each check returns the offending rows or observed values as a DataFrame so
it can be stored, compared between runs or gated on in a pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import conform_key, has_leading_space
from starwright.operators.dedup import exact_repeats


def _melt(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per input row and column: table_name, column_name, value.

    Each table is scanned once whatever the number of columns.
    """
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("__cell"),
    ).select("table_name", "__cell.column_name", "__cell.value")


def untrimmed_values(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], strict: bool = False) -> DataFrame:
    """Values with a stray leading space (trailing spaces alone are ignored,
    as the source system's comparison ignores them); ``strict`` reports any
    value that differs from its trimmed form.

    ``tables`` lists (table name, frame, columns to check). One row per
    offending row and column, repeats kept.
    """
    test = (lambda c: F.col(c) != F.trim(F.col(c))) if strict else has_leading_space
    parts = [_melt(df, name, cols).where(test("value")) for name, df, cols in tables]
    return _union(parts)


def column_domains(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Value domains: one row per column and conformed value.

    Values equal after removing trailing spaces and upper-casing are one
    value, shown by its smallest original spelling; NULL is its own value.
    """
    parts = []
    for name, df, cols in tables:
        cells = _melt(df, name, cols)
        parts.append(
            cells.groupBy("table_name", "column_name", conform_key("value").alias("__k")).agg(
                F.min("value").alias("value"), F.count(F.lit(1)).alias("row_count")
            ).drop("__k")
        )
    return _union(parts)


def value_counts(df: DataFrame, column: str, name: str, count_col: str = "row_count") -> DataFrame:
    """Distinct exact values of ``column`` with their row counts."""
    return df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias(count_col))


def key_coverage(left_keys: DataFrame, right_keys: DataFrame, key_name: str) -> DataFrame:
    """Label each conformed key as 'left_only', 'right_only' or 'both'.

    Both inputs have one key column; NULL keys are ignored.
    """
    lk = left_keys.select(conform_key(left_keys.columns[0]).alias(key_name)).where(F.col(key_name).isNotNull()).distinct()
    rk = right_keys.select(conform_key(right_keys.columns[0]).alias("__r")).where(F.col("__r").isNotNull()).distinct()
    joined = lk.withColumn("__l", F.lit(True)).join(
        rk.withColumn("__rr", F.lit(True)), F.col(key_name) == F.col("__r"), "full"
    )
    return joined.select(
        F.coalesce(F.col(key_name), F.col("__r")).alias(key_name),
        F.when(F.col("__l") & F.col("__rr"), F.lit("both"))
        .when(F.col("__l").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
        .alias("side"),
    )


def repeated_keys(df: DataFrame, key: str, conformed: bool = False, keep_null: bool = True) -> DataFrame:
    """Keys occurring on more than one row, with ``record_count``.

    With ``conformed`` keys are grouped by the comparison rule and shown by
    their smallest original spelling.
    """
    if conformed:
        grouped = df.groupBy(conform_key(key).alias("__k")).agg(
            F.min(key).alias(key), F.count(F.lit(1)).alias("record_count")
        )
        grouped = grouped.drop("__k")
    else:
        grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    out = grouped.where(F.col("record_count") > 1)
    if not keep_null:
        out = out.where(F.col(key).isNotNull())
    return out


def table_profile(name: str, df: DataFrame, first_column: str) -> DataFrame:
    """Row count, distinct rows, repeated rows and NULL first-column rows.

    Distinct rows are all rows but the surplus copies, so only rows that
    occur again are grouped on all columns.
    """
    rows = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(first_column).isNull()).alias("null_first_column"))
    surplus = exact_repeats(df, "__n").agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("repeated_rows"))
    return rows.crossJoin(surplus).select(
        F.lit(name).alias("table_name"),
        "row_count",
        (F.col("row_count") - F.col("repeated_rows")).alias("distinct_rows"),
        "repeated_rows",
        "null_first_column",
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
