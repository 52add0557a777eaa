"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range. Sketches of parts merge to the sketch of the whole, and the share of a
small text's hashes that a large one has estimates how much of it the large
one contains. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.tables import read_table

SHINGLE_WORDS = 5
# Short texts need a large fraction: of n shingles none is below the limit with
# probability (1 - fraction) ** n, and a longer text then shows no likeness.
KEPT_FRACTION = 1 / 2
LIMIT = int(-(2**63) + KEPT_FRACTION * 2**64)


def sketch(text: Column) -> Column:
    """Sorted distinct shingle hashes below the limit.

    The smallest hash always stays, so that every text with a word has a
    sketch; that keeps sketches mergeable. A text without words has none.
    """
    # Lambda arguments are evaluated once; a column named inside a lambda
    # would be evaluated anew for every element.
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return _once(words, lambda w: _once(_shingle_hashes(w), _lowest))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingle_hashes(words: Column) -> Column:
    last = F.greatest(F.size(words) - F.lit(SHINGLE_WORDS - 1), F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _lowest(hashes: Column) -> Column:
    low = F.filter(hashes, lambda h: h < F.lit(LIMIT))
    smallest = F.array_compact(F.array(F.array_min(hashes)))
    return F.array_sort(F.array_distinct(F.concat(low, smallest)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that the other contains (two empty ones: 1)."""
    smaller = F.least(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(smaller > 0, both / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ``order``; the last
    row is followed by the first.

    Rows go to ranges of ``order`` and are sorted there; the first rows of
    each range are also sent to the range before, so no task sees more than
    one range.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    shares = [i / n for i in range(1, n)]
    cuts = docs.agg(F.percentile_approx(order, F.array(*map(F.lit, shares)), F.lit(20 * n))).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    ranged = docs.withColumn("range", F.coalesce(F.size(F.filter(bounds, lambda b: b < F.col(order))), F.lit(0)))
    firsts = ranged.groupBy("range").agg(F.min(F.coalesce(order, F.lit(-(2**63)))).alias("first")).orderBy("range").collect()
    before = [(r["first"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    sent = F.lit(None).cast("int")
    if before:
        before_of = F.create_map(*[F.lit(x) for pair in before for x in pair])
        sent = F.try_element_at(before_of, F.coalesce(order, F.lit(-(2**63))))
    places = F.array_compact(
        F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("copy")), F.when(sent.isNotNull(), F.struct(sent.alias("range"), F.lit(True).alias("copy"))))
    )
    spread = ranged.withColumn("place", F.explode(places))
    following = Window.partitionBy("place.range").orderBy("place.copy", F.col(order).asc_nulls_first(), *columns)
    led = spread.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return led.where("NOT place.copy").drop("range", "place")


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edited text ends with the beginning of the next document (by id)
    instead of its own last quarter. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited and to the
    next text. Null texts are empty; rows with one id follow each other by
    content, rows without an id come first.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    sketched = texts.withColumn("sketch", sketch(F.col("text")))
    paired = with_next(sketched, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - moved).cast("int")), F.substring("next_text", F.lit(1), moved)
    )
    done = paired.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return done.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def run_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint(read_table(spark, sf_dir, "documents"))
