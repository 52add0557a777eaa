"""Refresh jobs: bronze tables to stored silver tables to published gold.

A refresh is restartable. Every stored table remembers the key it was built
from: for silver the listing of its bronze files (and the as-of date where the
rules use it), for gold the keys of its inputs. A run rebuilds exactly the
tables whose key has changed, and a table switches to its new contents only
when they are complete, so a failure leaves earlier tables readable.

The ``(spark, source_dir)`` functions at the bottom are the entry points a
scheduler calls; ``source_dir`` holds the bronze tables as
``<table>.parquet``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans import gold, silver
from starwright.sources.bronze import read_bronze
from starwright.sources.feeds import BRONZE_TABLES
from starwright.sources.warehouse import Warehouse, run_concurrently

SILVER_BUILDERS = {
    "crm_cust_info": lambda df, as_of: silver.silver_cust_info(df),
    "crm_prd_info": lambda df, as_of: silver.silver_prd_info(df),
    "crm_sales_details": lambda df, as_of: silver.silver_sales_details(df),
    "erp_cust_az12": lambda df, as_of, keep=(): silver.silver_cust_az12(df, as_of, keep),
    "erp_loc_a101": lambda df, as_of, keep=(): silver.silver_loc_a101(df, keep),
    "erp_px_cat_g1v2": lambda df, as_of, keep=(): silver.silver_px_cat_g1v2(df, keep),
}

# Gold tables and the stored tables that each is computed from.
GOLD_INPUTS = {
    "dim_customers": ["silver.crm_cust_info", "silver.erp_cust_az12", "silver.erp_loc_a101"],
    "dim_product": ["silver.crm_prd_info", "silver.erp_px_cat_g1v2"],
    "fact_sales": ["silver.crm_sales_details", "gold.dim_product", "gold.dim_customers"],
    "flat_sales": ["silver.crm_sales_details", "gold.dim_product", "gold.dim_customers"],
    "sales_by_country_category_month": ["gold.flat_sales"],
}
# Gold tables that hold one row per sales line and match, so new parts of the
# sales table can be joined and added alone.
BY_SALES_LINE = {"fact_sales", "flat_sales"}
SALES = ("silver", "crm_sales_details")
STAR_TABLES = ("dim_customers", "dim_product", "fact_sales")

# Silver tables whose rules depend on the as-of date.
DATED = {"erp_cust_az12"}


class BronzeFiles:
    """Bronze tables stored as ``<table>.parquet`` in a folder."""

    def __init__(self, wh: Warehouse, source_dir: str):
        self.wh, self.source_dir = wh, source_dir

    def read(self, table: str) -> DataFrame:
        return read_bronze(self.wh.spark, self.source_dir, table)

    def key(self, table: str) -> str:
        return hashlib.sha1(self.wh.listing(os.path.join(self.source_dir, f"{table}.parquet")).encode()).hexdigest()


class BronzeTables:
    """Bronze tables that a load stored in the warehouse itself."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def read(self, table: str) -> DataFrame:
        return self.wh.read("bronze", table)

    def key(self, table: str) -> str:
        return ",".join(self.wh.tables()[f"bronze.{table}"]["folders"])


# -- table builds --------------------------------------------------------------

def silver_key(bronze: BronzeFiles | BronzeTables, table: str, as_of: dt.date) -> str:
    return f"{bronze.key(table)}:{as_of.isoformat()}" if table in DATED else bronze.key(table)


def store_silver_table(wh: Warehouse, bronze: BronzeFiles | BronzeTables, table: str, as_of: dt.date) -> int:
    """Build one silver table from its bronze table and replace it."""
    return wh.replace(SILVER_BUILDERS[table](bronze.read(table), as_of), "silver", table, silver_key(bronze, table, as_of))


def build_gold_frame(wh: Warehouse, table: str) -> DataFrame:
    """A gold table computed from the stored tables it depends on."""
    inputs = [wh.read(*name.split(".")) for name in GOLD_INPUTS[table]]
    if table == "sales_by_country_category_month":
        from starwright.plans.reports import sales_by_country_category_month

        return sales_by_country_category_month(*inputs)
    return getattr(gold, table)(*inputs)


def gold_key(wh: Warehouse, table: str) -> str:
    """What a gold table is built from, but for the parts that it takes over one by one."""
    stored, inputs = wh.tables(), []
    for name in GOLD_INPUTS[table]:
        parts = stored[name]["parts"] if table not in BY_SALES_LINE else ()
        inputs.append(stored[name]["key"] + "".join(f"+{part}" for part in sorted(parts)))
    return hashlib.sha1("|".join(inputs).encode()).hexdigest()


def is_stale(wh: Warehouse, table: str) -> bool:
    """Whether a gold table lacks something of the tables it is built from."""
    new_sales = table in BY_SALES_LINE and wh.parts(*SALES).keys() - wh.parts("gold", table).keys()
    return bool(new_sales) or wh.key("gold", table) != gold_key(wh, table)


def build_sales_rows(wh: Warehouse, table: str, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of the fact or the flat table for the sales lines in ``parts``,
    by default for those in none.

    The flat table has all columns of the fact, row by row. If it is up to date,
    the fact's rows are taken from there, so the sales lines are joined once.
    """
    keep = [] if parts is None else ["part"]
    joined = table == "fact_sales" and wh.exists("gold", "flat_sales") and not is_stale(wh, "flat_sales")
    source = ("gold", "flat_sales") if joined else SALES
    lines = wh.read_base(*source) if parts is None else wh.read_parts(*source, list(parts))
    if joined:
        return lines.select(*gold.FACT_COLUMNS, *keep)
    dimensions = [wh.read(*dimension.split(".")) for dimension in GOLD_INPUTS[table][1:]]
    return getattr(gold, table)(lines, *dimensions, keep=keep)


def store_gold_table(wh: Warehouse, table: str) -> None:
    """Bring one gold table up to date. Where only new parts of the sales table
    are missing, only their lines are joined and written."""
    if table not in BY_SALES_LINE:
        wh.replace(build_gold_frame(wh, table), "gold", table, gold_key(wh, table))
        return
    name, key, parts = f"gold.{table}", gold_key(wh, table), wh.parts(*SALES)
    change = {}
    if wh.key("gold", table) != key:
        change = wh.write(build_sales_rows(wh, table), "gold", table, key)
    else:
        parts = {part: entry for part, entry in parts.items() if part not in wh.parts("gold", table)}
    if parts:
        lines = build_sales_rows(wh, table, parts)
        base = change.get(name)
        added = wh.write_parts(lines, "gold", table, base and base["folder"])
        change = {name: base | {"parts": added[name]["parts"]}} if base else added
    wh.commit(change)


def needed_for(tables: Iterable[str]) -> list[str]:
    """The given tables (``<layer>.<table>``) and all that they are built from."""
    needed: dict[str, None] = {}

    def add(name: str) -> None:
        layer, table = name.split(".")
        for source in GOLD_INPUTS[table] if layer == "gold" else []:
            add(source)
        needed[name] = None

    for name in tables:
        add(name)
    return list(needed)


EVERYTHING = [f"silver.{t}" for t in BRONZE_TABLES] + [f"gold.{t}" for t in GOLD_INPUTS]


def refresh(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] = EVERYTHING,
    as_of: dt.date | None = None,
    warehouse: Warehouse | None = None,
    bronze: BronzeFiles | BronzeTables | None = None,
    parallel: bool = True,
) -> dict[str, int]:
    """Bring ``tables`` and what they are built from up to date.

    Tables built from the same inputs before are kept. Independent tables are
    built concurrently. Returns the row count of every table by name, and
    points the catalog's names at this warehouse.
    """
    as_of = as_of or silver.session_as_of(spark)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    bronze = bronze or BronzeFiles(wh, source_dir)
    needed = needed_for(tables)

    stored = wh.tables()
    silver_jobs = {
        name: partial(store_silver_table, wh, bronze, name.split(".")[1], as_of)
        for name in needed
        if name.startswith("silver.") and stored.get(name, {}).get("key") != silver_key(bronze, name.split(".")[1], as_of)
    }
    run_concurrently(silver_jobs, parallel)
    refresh_gold(wh, needed, parallel)
    stored = wh.tables()
    for name in needed:
        wh.publish(*name.split("."))
    return {name: stored[name]["rows"] for name in needed}


def refresh_gold(wh: Warehouse, needed: Iterable[str] = tuple(f"gold.{t}" for t in GOLD_INPUTS), parallel: bool = True) -> None:
    """Bring the gold tables among ``needed`` up to date with the stored silver tables."""
    for group in (("dim_customers", "dim_product"), ("flat_sales",), ("fact_sales", "sales_by_country_category_month")):
        stale = [t for t in group if f"gold.{t}" in needed and is_stale(wh, t)]
        run_concurrently({t: partial(store_gold_table, wh, t) for t in stale}, parallel)


def stored_warehouse(spark: SparkSession, source_dir: str, tables: Iterable[str] = EVERYTHING) -> Warehouse:
    """The warehouse of ``source_dir`` with the given tables up to date."""
    wh = Warehouse.for_source(spark, source_dir)
    refresh(spark, source_dir, tables, warehouse=wh)
    return wh


# -- entry points (spark, source_dir) ------------------------------------------

def refresh_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six silver tables; one row per table with its row count."""
    counts = refresh(spark, source_dir, [f"silver.{t}" for t in BRONZE_TABLES])
    rows = [(name.split(".")[1], n) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def star_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    names = [f"silver.{t}" for t in BRONZE_TABLES] + [f"gold.{t}" for t in STAR_TABLES]
    rows = [(*name.split("."), counts[name]) for name in names]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver and publish gold, the flat and the monthly sales tables
    included; nine rows of counts for silver and the star schema."""
    return star_counts(spark, refresh(spark, source_dir))


def _silver_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = Warehouse.for_source(spark, source_dir)
        store_silver_table(wh, BronzeFiles(wh, source_dir), table, silver.session_as_of(spark))
        return wh.read("silver", table)

    job.__name__ = f"refresh_silver_{table}"
    job.__doc__ = f"Rebuild silver {table} from bronze, replace the stored table and return it."
    return job


refresh_silver_cust_info = _silver_job("crm_cust_info")
refresh_silver_prd_info = _silver_job("crm_prd_info")
refresh_silver_sales_details = _silver_job("crm_sales_details")
refresh_silver_cust_az12 = _silver_job("erp_cust_az12")
refresh_silver_loc_a101 = _silver_job("erp_loc_a101")
refresh_silver_px_cat_g1v2 = _silver_job("erp_px_cat_g1v2")


def _gold_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return stored_warehouse(spark, source_dir, [f"gold.{table}"]).read("gold", table)

    job.__name__ = f"publish_{table}"
    job.__doc__ = f"Bring gold {table} up to date with its inputs, publish it and return it."
    return job


publish_dim_customers = _gold_job("dim_customers")
publish_dim_product = _gold_job("dim_product")
publish_fact_sales = _gold_job("fact_sales")
publish_flat_sales = _gold_job("flat_sales")


def latest_loads(wh: Warehouse) -> DataFrame:
    """The most recent recorded load of every table: layer, table_name,
    row_count, started_at and seconds."""
    audit = wh.load_audit()
    newest = audit.groupBy("layer", "table_name").agg(F.max("started_at").alias("started_at"))
    return audit.join(newest, ["layer", "table_name", "started_at"]).select(
        "layer", "table_name", "row_count", "started_at", "seconds"
    ).dropDuplicates(["layer", "table_name"])


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the warehouse up to date and report the latest load of each
    silver and gold table with its row count and duration."""
    wh = stored_warehouse(spark, source_dir)
    return latest_loads(wh).where(F.col("layer").isin("silver", "gold"))
