"""Surrogate keys that last: an id keeps its key across refreshes and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import MIN_VALID_DATE
from starwright.operators.keys import sequence_within_groups
from starwright.plans.ingest import read_extract_lines
from starwright.sources import extracts
from starwright.sources.bronze import read_bronze
from starwright.sources.feeds import feed
from starwright.sources.warehouse import Warehouse

LAYER, TABLE = "keys", "surrogate_keys"


def first_deliveries(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each id with the first delivery that holds it. Both inputs carry a
    ``delivery``, which sorts by time; customer rows without a valid record
    date and rows without an id don't count."""
    dated = customers.where(F.col("cst_create_date") >= F.lit(MIN_VALID_DATE))
    ids = dated.select(F.lit("customer").alias("entity"), F.col("cst_id").alias("source_id"), "delivery").unionByName(
        products.select(F.lit("product").alias("entity"), F.col("prd_id").alias("source_id"), "delivery")
    )
    return ids.where(F.col("source_id").isNotNull()).groupBy("entity", "source_id").agg(F.min("delivery").alias("delivery"))


def assign_keys(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Give ids without a stored key the next ones, by first delivery and id,
    and return the keys of ``ids``. Each run that assigns keys adds a part to
    their table. Of two runs at the same time the second fails and can be
    started again, so no key is given twice or lost."""
    if not wh.exists(LAYER, TABLE):
        none = wh.spark.createDataFrame([], "entity string, source_id int, surrogate_key bigint")
        wh.commit(wh.write(none, LAYER, TABLE), f"keys-{0:08d}")
    earlier = len(wh.parts(LAYER, TABLE))
    known = wh.read(LAYER, TABLE)
    new = ids.join(known, ["entity", "source_id"], "left_anti")
    if not new.isEmpty():
        numbered = sequence_within_groups(new, ["entity"], [F.asc("delivery"), F.asc("source_id")], "place")
        last = known.groupBy("entity").agg(F.max("surrogate_key").alias("last"))
        key = (F.coalesce("last", F.lit(0)) + F.col("place")).alias("surrogate_key")
        added = numbered.join(last, "entity", "left").select("entity", "source_id", key, F.lit(f"run {earlier + 1}").alias("part"))
        if not wh.commit(wh.write_parts(added, LAYER, TABLE), f"keys-{earlier + 1:08d}"):
            raise RuntimeError("Another run has assigned surrogate keys in the meantime. Run this one again.")
    return wh.read(LAYER, TABLE).join(ids, ["entity", "source_id"], "left_semi")


def run_lasting_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of all customers and products of the bronze tables and the extract
    drops: ``entity``, ``source_id`` and ``surrogate_key``."""
    lines = read_extract_lines(spark, source_dir)

    def deliveries(table: str) -> DataFrame:
        bronze = read_bronze(spark, source_dir, table).withColumn("delivery", F.lit(""))
        drops = extracts.parse_feed(lines, feed(table)).withColumn("delivery", F.col("file_name"))
        return bronze.unionByName(drops.select(*bronze.columns))

    ids = first_deliveries(deliveries("crm_cust_info"), deliveries("crm_prd_info"))
    return assign_keys(Warehouse.for_source(spark, source_dir), ids)
