"""Joins of the star schema.

* :func:`conformed_key_join` joins on the warehouse's key comparison rule.
* :func:`dimension_join` joins a large fact to a dimension: it broadcasts the
  dimension only after checking its size, and otherwise shuffles both sides
  with the fact's hot keys salted so that one key holding a large share of
  the fact is spread over many tasks.
* :func:`star_join` joins a fact to several dimensions and finds the hot keys of
  all of them in one pass over the fact.
* :func:`not_in` reproduces SQL ``NOT IN`` (null-aware) for large parents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.text import conform_key

# Largest dimension, in estimated bytes, that is broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 << 20

# Share of a dimension, in estimated bytes, that a task may hold as a hash table.
HASHED_BYTES_PER_TASK = 32 << 20

# A fact key holding at least this share of the fact's rows is salted.
DEFAULT_HOT_SHARE = 0.002

# Number of salt values a hot key is spread over, at least.
DEFAULT_SALTS = 32

# Fact rows of one key that a task may get. Keys with more are salted whatever
# their share, over as many values as that takes.
KEY_ROWS_PER_TASK = 5_000_000


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` as Spark's row format holds it, measured in one pass:
    eight bytes per field and row plus the bytes of every string value."""
    fixed = 8 * (len(df.columns) + 1)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.coalesce(F.sum(F.octet_length(F.col(c)) + F.lit(8)), F.lit(0)).alias(f"s{i}") for i, c in enumerate(strings)
    ]
    r = df.agg(*aggs).first()
    return int(r[0]) * fixed + sum(int(v) for v in r[1:])


def row_count(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is provably small enough to broadcast (measured, so
    best used on a stored table)."""
    return measured_bytes(df) <= max_bytes


def conformed_key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join where ``conform_key(left_key) == conform_key(right_key)``."""
    lk, rk = "__lkey", "__rkey"
    l2 = left.withColumn(lk, conform_key(left_key))
    r2 = right.withColumn(rk, conform_key(right_key))
    if broadcast_right:
        r2 = F.broadcast(r2)
    return l2.join(r2, l2[lk] == r2[rk], how).drop(lk, rk)


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: Column,
    dim_cols: Sequence[str],
    how: str = "left",
    broadcast: bool | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_share: float = DEFAULT_HOT_SHARE,
    salts: int = DEFAULT_SALTS,
    condition: Column | None = None,
    hot: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact_key == dim_key``, adding ``dim_cols``.

    Every matching dimension row yields one output row; with ``how='left'``
    unmatched fact rows keep NULL attributes. ``broadcast=None`` decides by
    counting the dimension (cheap for a stored table) against
    ``max_broadcast_bytes``. Without a broadcast, fact keys holding at least
    ``hot_share`` of the fact rows, or more than ``KEY_ROWS_PER_TASK`` rows,
    are salted over ``salts`` values or more and their dimension rows
    replicated, so no task receives a whole hot key.
    ``condition`` (over fact and dimension columns) narrows the matches,
    e.g. to a validity range. ``hot`` gives the hot keys and ``size`` the
    dimension's :func:`measured_bytes` where they are known.
    """
    d = dim.select(dim_key.alias("__dkey"), *[F.col(c) for c in dim_cols])
    f = fact.withColumn("__fkey", fact_key)
    if broadcast is None:
        size = measured_bytes(d) if size is None else size
        broadcast = size <= max_broadcast_bytes
    if broadcast:
        cond = f["__fkey"] == d["__dkey"]
        out = f.join(F.broadcast(d), cond if condition is None else cond & condition, how)
        return out.drop("__fkey", "__dkey")
    if hot is None:
        hot = hot_keys(f, "__fkey", hot_share, salts)
    return _salted_join(f, d, how, hot, condition, size)


@dataclass
class Dimension:
    """A dimension table, the keys it is joined by and the columns it adds."""

    table: DataFrame
    fact_key: Column
    key: Column
    columns: Sequence[str]


def star_join(fact: DataFrame, dimensions: Sequence[Dimension], broadcast: bool | None = None) -> DataFrame:
    """Left join ``fact`` to every dimension, each as :func:`dimension_join` does.

    The hot keys of all dimensions that are too large to broadcast are counted
    together on ``fact`` itself, before the first join. These dimensions are joined
    first, so that no attributes of the others are shuffled with the fact.
    """
    sizes = [measured_bytes(d.table.select(d.key.alias("__dkey"), *d.columns)) if broadcast is None else None for d in dimensions]
    small = [broadcast if size is None else size <= DEFAULT_BROADCAST_BYTES for size in sizes]
    large = [i for i, fits in enumerate(small) if not fits]
    hot = dict(zip(large, hot_keys_together(fact, [dimensions[i].fact_key for i in large]))) if large else {}
    for i in sorted(range(len(dimensions)), key=lambda i: (small[i], len(dimensions[i].columns))):
        d = dimensions[i]
        fact = dimension_join(fact, d.table, d.fact_key, d.key, d.columns, broadcast=small[i], hot=hot.get(i), size=sizes[i])
    return fact


def hot_keys_together(
    fact: DataFrame, keys: Sequence[Column], share: float = DEFAULT_HOT_SHARE, salts: int = DEFAULT_SALTS
) -> list[DataFrame]:
    """:func:`hot_keys` of several key expressions, counted in one aggregation.

    The driver holds the result, whose size :func:`hot_keys` bounds for each key.
    """
    types = [f.dataType for f in fact.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).schema]
    one_of = [
        F.struct(F.lit(i).alias("which"), *[(k if i == j else F.lit(None).cast(types[j])).alias(f"k{j}") for j, k in enumerate(keys)])
        for i in range(len(keys))
    ]
    each = fact.select(F.explode(F.array(*one_of)).alias("key")).select("key.*")
    each = each.where(reduce(or_, [F.col(f"k{i}").isNotNull() for i in range(len(keys))]))
    names = ["which", *[f"k{i}" for i in range(len(keys))]]
    counts = each.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    found = counts.where(F.col("__n") >= F.lit(_hot_rows(fact, share))).withColumn("__salts", _salts(salts)).collect()
    return [
        fact.sparkSession.createDataFrame(
            [(r[f"k{i}"], r["__salts"]) for r in found if r["which"] == i],
            T.StructType([T.StructField("__hot", types[i]), T.StructField("__salts", T.IntegerType())]),
        )
        for i in range(len(keys))
    ]


def _hot_rows(fact: DataFrame, share: float) -> int:
    """From how many rows on a key is hot."""
    return max(1, min(int(row_count(fact) * share), KEY_ROWS_PER_TASK))


def _salts(least: int) -> Column:
    """Salt values for a key with ``__n`` rows."""
    return F.greatest(F.lit(least), F.ceil(F.col("__n") / F.lit(KEY_ROWS_PER_TASK)).cast("int"))


def hot_keys(fact: DataFrame, key_col: str, share: float, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Keys of ``fact`` holding at least ``share`` of its rows or more than
    ``KEY_ROWS_PER_TASK``, with the number of salt values for each.

    There are at most ``1/share`` keys of the first kind and one of the second
    for every ``KEY_ROWS_PER_TASK`` rows of the fact (200,000 for 10**12 rows).
    """
    counts = fact.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= F.lit(_hot_rows(fact, share))).select(
        F.col(key_col).alias("__hot"), _salts(salts).alias("__salts")
    )


def _salted_join(
    f: DataFrame, d: DataFrame, how: str, hot: DataFrame, condition: Column | None = None, size: int | None = None
) -> DataFrame:
    hot = F.broadcast(hot)
    # The salt hashes the row with its position in the input, so copies of
    # one row are spread too. Spark treats the position as nondeterministic
    # and reruns dependent stages as a whole if a map task must be retried.
    row_hash = F.xxhash64(*[F.col(c) for c in f.columns], F.monotonically_increasing_id())
    # NULL keys match nothing, so they are simply spread over all tasks.
    salt = (
        F.when(F.col("__fkey").isNull(), F.pmod(row_hash, F.lit(1 << 20)))
        .when(F.col("__hot").isNotNull(), F.pmod(row_hash, F.col("__salts")))
        .otherwise(F.lit(0))
    )
    fs = f.join(hot, f["__fkey"] == hot["__hot"], "left").withColumn("__salt", salt.cast("int")).drop("__hot", "__salts")
    every = F.when(F.col("__hot").isNotNull(), F.sequence(F.lit(0), F.col("__salts") - 1)).otherwise(F.array(F.lit(0)))
    ds = d.join(hot, d["__dkey"] == hot["__hot"], "left").withColumn("__salt", F.explode(every)).drop("__hot", "__salts")
    cond = (fs["__fkey"] == ds["__dkey"]) & (fs["__salt"] == ds["__salt"])
    if size is not None:  # hashing the dimension saves sorting the fact, most of which would spill
        tasks = -(-size // HASHED_BYTES_PER_TASK)
        if tasks > int(f.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            fs, ds = (side.repartition(tasks, key, "__salt") for side, key in ((fs, "__fkey"), (ds, "__dkey")))
        ds = ds.hint("shuffle_hash")
    out = fs.join(ds, cond if condition is None else cond & condition, how)
    return out.drop("__fkey", "__dkey", "__salt")


def not_in(
    child: DataFrame,
    child_key: Column,
    parent_keys: DataFrame,
    parent_key: Column,
) -> DataFrame:
    """Rows of ``child`` whose key is NOT IN the parent's keys (SQL semantics).

    Child rows with a NULL key are never returned unless the parent is
    empty; if any parent key is NULL nothing is returned. Implemented as an
    anti join after a one-row summary of the parent, so a large parent is
    shuffled instead of broadcast.
    """
    p = parent_keys.select(parent_key.alias("__pkey"))
    # One-row summary of the parent: is it empty, does it hold a NULL?
    parents, null_parents = p.agg(
        F.count(F.lit(1)), F.count_if(F.col("__pkey").isNull())
    ).first()
    c = child.withColumn("__ckey", child_key)
    if parents == 0:
        return c.drop("__ckey")
    if null_parents > 0:
        return c.where(F.lit(False)).drop("__ckey")
    anti = c.where(F.col("__ckey").isNotNull()).join(
        p.where(F.col("__pkey").isNotNull()).distinct(), F.col("__ckey") == F.col("__pkey"), "left_anti"
    )
    return anti.drop("__ckey")
