"""Mixing sources to target weights by repeating or thinning their texts.

Each source gets a target number of words; its texts are then taken
floor(rate) times plus once more for a hash-seeded share of them. Everything
is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

# The hash seed of a text falls into one of so many bins.
BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.regexp_count(blanks, F.lit("[^ ]+")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from its size (``source``, ``source_size``).

    Sources in code point order (null last) weigh 3, 1, 2 and so on and share
    150% of all words by weight. No target exceeds twice its source; what a
    capped source leaves goes to the others by weight. The sources that reach
    their cap are those with the least size per weight, so one pass over the
    sources in that order finds the final shares.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1))
    weighted = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    # Words per unit of weight if exactly the sources before this one are
    # capped; the first source that this doesn't cap sets it for the rest.
    share = (
        F.sum("source_size").over(everything) * TOTAL_SHARE - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    shared = weighted.withColumn("share", share).withColumn("free", F.col("share") * F.col("weight") <= F.col("cap"))
    level = F.first(F.when(F.col("free"), F.col("share")), ignorenulls=True).over(
        by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return shared.select("source", "source_size", target.alias("target"))


def _seeded(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Add what decides about a text: ``mix_source``, ``mix_size`` and ``mix_bin``."""
    return docs.withColumns(
        {
            "mix_source": F.col(source_col).cast("string"),
            "mix_size": word_count(F.col(text_col).cast("string")),
            "mix_bin": F.pmod(F.xxhash64(F.lit("mix"), F.col(id_col), F.col(text_col)), F.lit(BINS)),
        }
    )


def _rates(seeded: DataFrame) -> DataFrame:
    """For each source its sizes, its whole copies, and the last hash bin
    whose texts are taken once more."""
    bins = stored(
        seeded.groupBy(F.col("mix_source").alias("source"), F.col("mix_bin").alias("bin")).agg(F.sum("mix_size").alias("words"))
    )
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole", whole))

    # The bins up to the last one hold the words that whole copies leave open.
    running = Window.partitionBy("source").orderBy("bin")
    summed = bins.withColumn("until", F.sum("words").over(running)).withColumnRenamed("source", "of")
    extra = F.col("target") - F.col("whole") * F.col("source_size")
    last = (
        summed.join(targets, F.col("of").eqNullSafe(F.col("source")))
        .where(F.col("until") - F.col("words") / 2 <= extra)
        .groupBy("of")
        .agg(F.max("bin").alias("last_bin"))
    )
    return stored(
        targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("last_bin", F.lit(-1)).alias("last_bin")
        )
    )


def _with_copies(seeded: DataFrame, rates: DataFrame) -> DataFrame:
    copies = F.col("whole") + F.when(F.col("mix_bin") <= F.col("last_bin"), 1).otherwise(0)
    copies = F.when(F.col("mix_size") > 0, F.least(copies, F.lit(MAX_REPEATS))).otherwise(0)
    return seeded.join(rates, F.col("mix_source").eqNullSafe(F.col("of"))).withColumn("copies", copies.cast("int"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each text.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (size times copies) and ``copies`` (0 to 2) for every row. A
    text's extra copy depends on a hash of its id and content only, so reruns
    agree and repeated rows are treated alike. The hash threshold is the
    source's fractional rate, adjusted so that the words below it, not just
    the number of texts, meet the target to within half a bin. Null and empty
    texts have size 0 and are not taken; a null source is a source.
    """
    needed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    seeded = stored(_seeded(needed, "doc_id", "text", "source").drop("text", "source"))
    return _with_copies(seeded, _rates(seeded)).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("mix_size") * F.col("copies")).alias("taken"),
        "copies",
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    # The rows travel as one value, so that no column name of theirs clashes.
    rows = docs.select(F.struct("*").alias("row"))
    seeded = _seeded(rows, f"row.{id_col}", f"row.{text_col}", f"row.{source_col}")
    rates = _rates(stored(seeded.select("mix_source", "mix_size", "mix_bin")))
    copied = _with_copies(seeded, rates).where("copies > 0")
    return copied.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def run_mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
