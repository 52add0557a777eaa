"""Incremental loads of new extract drops into silver tables and on to gold.

A source's deliveries are its bronze tables, which come first, and then every
drop file in order of its name. The tables that hold all of them form a
warehouse of their own, beside the one that is built from bronze alone, so
neither undoes the other; its gold tables are built from its silver tables.
Each silver table remembers the drop files it holds and switches together with
that list, so a file is applied exactly once however often a load is repeated
or stopped. When a bronze table changes, merging starts again from it.

* Customers are merged by ``cst_id``: per id, the rows on the newest valid
  date win.
* Sales lines are appended, each drop file as a part of the table.
* Product versions are added, and a newer version closes those it replaces.
* Demographics, locations and categories carry no date: of each key the rows of
  its latest delivery stay.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.text import conform_key
from starwright.plans import refresh, silver
from starwright.plans.ingest import bronze_load, read_extract_lines
from starwright.sources import extracts
from starwright.sources.feeds import feed
from starwright.sources.warehouse import Warehouse, run_concurrently


LAYER = "silver"
# Where the lists of applied files and the rows as delivered are kept.
STATE = "deliveries"

# Tables without a date, and the key of their rows.
UNDATED = {"erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}


def delivered_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds a source's bronze tables and all its drops."""
    return Warehouse.for_source(spark, source_dir, variant="deliveries")


def merge_customers(current: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """Silver customers after merging raw drop rows by ``cst_id``.

    ``current`` holds cleaned rows. Equivalent to cleaning the union of all
    raw rows: only the newest valid date of an id matters.
    """
    known = drop_rows.where(F.col("cst_id").isNotNull())
    return silver.select_newest_customers(current.unionByName(known.select(*silver.clean_customer_columns(known))))


def _apply_drops(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse, table: str, apply) -> DataFrame:
    """Bring a merged table up to date with its bronze table and all files of
    ``lines``. ``apply`` gets the typed rows of the new files and the table's
    next key, and returns the change."""
    bronze, files = refresh.BronzeFiles(wh, source_dir), f"{table}_files"
    base = refresh.silver_key(bronze, table, silver.session_as_of(spark))
    if (wh.key(LAYER, table) or "").split("+")[0] != base:
        rows = refresh.SILVER_BUILDERS[table](bronze.read(table), silver.session_as_of(spark))
        none = spark.createDataFrame([], "file_name string")
        wh.commit(wh.write(rows, LAYER, table, base) | wh.write(none, STATE, files))
    applied = wh.read(STATE, files)
    new = extracts.parse_feed(lines, feed(table)).join(applied, "file_name", "left_anti")
    if not new.isEmpty():
        names = applied.unionByName(new.select("file_name").distinct())
        wh.commit(apply(new, f"{base}+{uuid.uuid4().hex[:8]}") | wh.write(names, STATE, files))
    wh.publish(LAYER, table)
    return wh.read(LAYER, table)


def upsert_customers(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge the customer rows of unapplied drop files into the merged table."""

    def apply(new: DataFrame, key: str) -> dict[str, dict]:
        merged = merge_customers(wh.read(LAYER, "crm_cust_info"), new.select(*feed("crm_cust_info").columns))
        return wh.write(merged, LAYER, "crm_cust_info", key)

    return _apply_drops(spark, source_dir, lines, wh, "crm_cust_info", apply)


def append_sales_drops(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Append cleaned sales lines of every drop file not yet in the table. A
    file that two runs append at the same time counts once."""

    def apply(new: DataFrame, key: str) -> dict[str, dict]:
        return wh.write_parts(new.select(*silver.clean_sales_columns(), F.col("file_name").alias("part")), LAYER, "crm_sales_details")

    return _apply_drops(spark, source_dir, lines, wh, "crm_sales_details", apply)


def latest_delivery(rows: DataFrame, key: str) -> DataFrame:
    """Rows of the latest ``delivery`` of each ``key``; rows without one all stay."""
    newest = rows.groupBy(conform_key(key).alias("__key")).agg(F.max("delivery").alias("__newest")).where("__key IS NOT NULL")
    joined = rows.join(newest, conform_key(key) == F.col("__key"), "left")
    return joined.where("__newest IS NULL OR delivery = __newest").select(*rows.columns)


def replace_by_delivery(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Let the rows of unapplied drop files replace earlier ones with their key."""
    delivered = f"{table}_rows"

    def apply(new: DataFrame, key: str) -> dict[str, dict]:
        known = wh.read(LAYER, table).withColumn("delivery", F.lit(""))
        if "+" in wh.key(LAYER, table):
            known = wh.read(STATE, delivered)
        new = new.withColumnRenamed("file_name", "delivery")
        cleaned = refresh.SILVER_BUILDERS[table](new, silver.session_as_of(spark), keep=["delivery"])
        rows = latest_delivery(known.unionByName(cleaned), UNDATED[table])
        change = wh.write(rows, STATE, delivered)
        return change | wh.write(rows.drop("delivery"), LAYER, table, key)

    return _apply_drops(spark, source_dir, lines, wh, table, apply)


def close_replaced_versions(versions: DataFrame) -> DataFrame:
    """End open product versions on the day before the next one starts.

    ``versions`` holds cleaned product rows and ``from_drop``. Only product
    numbers with a row from a drop change; a missing start comes before all
    dates, and versions that share the latest start stay open.
    """
    numbered = versions.withColumn("__number", F.nullif(conform_key("prd_key"), F.lit("")))
    starts = numbered.where("__number IS NOT NULL").groupBy("__number", "prd_start_dt").agg(F.max("from_drop").alias("__dropped"))
    product = Window.partitionBy("__number")
    following = starts.select(
        F.col("__number").alias("__same"),
        F.col("prd_start_dt").alias("__start"),
        F.lead("prd_start_dt").over(product.orderBy(F.col("prd_start_dt").asc_nulls_first())).alias("__next"),
        F.max("__dropped").over(product).alias("__dropped"),
    ).where("__dropped AND __next IS NOT NULL")
    joined = numbered.join(
        following, (F.col("__number") == F.col("__same")) & F.col("prd_start_dt").eqNullSafe(F.col("__start")), "left"
    )
    end = F.coalesce("prd_end_dt", F.date_sub("__next", 1)).alias("prd_end_dt")
    return joined.select(*[end if c == "prd_end_dt" else F.col(c) for c in versions.columns if c != "from_drop"])


def merge_product_drops(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Add the product versions of unapplied drop files to the merged table.

    The versions are also kept as delivered, in ``crm_prd_info_versions``, so
    the order in which files arrive doesn't change where a version ends.
    """
    table, delivered = "crm_prd_info", "crm_prd_info_versions"

    def apply(new: DataFrame, key: str) -> dict[str, dict]:
        if "+" in wh.key(LAYER, table):
            earlier = wh.read(STATE, delivered)
        else:
            earlier = wh.read(LAYER, table).withColumn("from_drop", F.lit(False))
        versions = earlier.unionByName(silver.silver_prd_info(new).withColumn("from_drop", F.lit(True)))
        return wh.write(versions, STATE, delivered) | wh.write(close_replaced_versions(versions), LAYER, table, key)

    return _apply_drops(spark, source_dir, lines, wh, table, apply)


def extracts_to_gold(spark: SparkSession, source_dir: str, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Carry the drop files of ``lines`` through all layers; returns the fact.

    New files are landed in typed bronze tables with a quarantine, merged into
    the six silver tables and published in gold. Without new files nothing is
    written.
    """
    names = lines.select("file_name").distinct()
    known = wh.read(STATE, "landed_files") if wh.exists(STATE, "landed_files") else spark.createDataFrame([], names.schema)
    new = names.join(known, "file_name", "left_anti")
    if not new.isEmpty():
        bronze_load(lines, wh)
        wh.replace(known.unionByName(new), STATE, "landed_files")
    merges = {
        "crm_cust_info": upsert_customers,
        "crm_prd_info": merge_product_drops,
        "crm_sales_details": append_sales_drops,
        **{table: partial(replace_by_delivery, table=table) for table in UNDATED},
    }
    run_concurrently({table: partial(merge, spark, source_dir, lines, wh) for table, merge in merges.items()})
    refresh.refresh_gold(wh)
    for table in refresh.GOLD_INPUTS:
        wh.publish("gold", table)
    return wh.read("gold", "fact_sales")


# -- entry points (spark, source_dir) --------------------------------------------

def run_customers_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customer updates of all extract drops into the silver customers."""
    wh = delivered_warehouse(spark, source_dir)
    return upsert_customers(spark, source_dir, read_extract_lines(spark, source_dir), wh)


def run_sales_drop_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the sales lines of all extract drops to silver sales."""
    wh = delivered_warehouse(spark, source_dir)
    return append_sales_drops(spark, source_dir, read_extract_lines(spark, source_dir), wh)


def run_products_drop_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the product versions of all extract drops into silver products,
    so that a sale meets one open version of its product."""
    wh = delivered_warehouse(spark, source_dir)
    return merge_product_drops(spark, source_dir, read_extract_lines(spark, source_dir), wh)


def run_extracts_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring all extract drops into the published star schema, so that reports
    include them; returns the sales fact."""
    wh = delivered_warehouse(spark, source_dir)
    return extracts_to_gold(spark, source_dir, read_extract_lines(spark, source_dir), wh)
