"""Connected components of a link table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.tables import stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def _to_smallest(pairs: DataFrame, own: bool) -> DataFrame:
    """Re-link the neighbours of each ``u`` to the smallest id among them
    (and ``u`` itself if it is smaller or if ``own``)."""
    # Stored before the join, so both join sides have an exchange of their
    # own and a node with very many links can be split.
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = pairs.join(smallest, "u")
    out = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if own:
        out = out.unionByName(smallest.where("u != m").select("u", F.col("m").alias("v")))
    return out


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has the integer columns ``u`` and ``v``. Returns ``node`` and
    ``component``, the smallest id that links reach, for all nodes but those
    smallest ids themselves. Large-star and small-star steps alternate until
    every node points straight at its smallest id; the number of rounds grows
    with the logarithm of the longest chain and no node's links are gathered
    in one place.
    """
    edges = stored(
        links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: neighbours above u move to u's smallest neighbour.
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        # Small star: neighbours below u move to the smallest of them.
        edges = stored(_to_smallest(large, own=True).distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
