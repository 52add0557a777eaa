"""Bronze load from raw extract lines.

The extract drops arrive as undecoded lines (file name, line number, text).
The load classifies every line once, writes the six typed bronze tables in
the feeds' column order and a quarantine table of refused lines (with file
name and line number), and reports loaded and refused counts per table.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans import refresh
from starwright.sources import extracts
from starwright.sources.bronze import read_csv_feed
from starwright.sources.feeds import FEED_BY_TABLE, FEEDS
from starwright.sources.warehouse import Warehouse, run_concurrently

QUARANTINE_TABLE = "extract_rejects"


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract lines stored as ``{source_dir}/extract_lines.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, "extract_lines.parquet")).select(*extracts.LINE_COLUMNS)


def bronze_load(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the six bronze tables and the quarantine from ``lines``.

    The lines are classified in one pass and stored once in a staging
    table partitioned by target table, so the six typed tables and the
    quarantine read only their own partition. All seven switch to their new
    contents together. Returns table_name, rows_loaded and rows_rejected for
    all six tables.
    """
    spark = lines.sparkSession
    classified = extracts.classify_lines(lines).withColumn(
        "target", F.coalesce(F.when(F.col("reason").isNull(), F.col("table_name")), F.lit(QUARANTINE_TABLE))
    )
    staging = wh.path("_staging", f"classified_{wh.run_id}")
    classified.write.partitionBy("target").parquet(staging)
    try:
        # The schema is given, as a load without lines leaves no file.
        stored = spark.read.schema(classified.schema).parquet(staging)
        frames = {
            spec.table: extracts.typed_rows(stored.where(F.col("target") == spec.table), spec).select(*spec.columns)
            for spec in FEEDS
        }
        frames[QUARANTINE_TABLE] = stored.where(F.col("target") == QUARANTINE_TABLE).select(
            "file_name", "line_no", "line", "table_name", "reason"
        )
        written = run_concurrently({t: partial(wh.write, df, "bronze", t, wh.run_id) for t, df in frames.items()})
    finally:
        wh._delete_own(staging)
    changes = {name: entry for change in written.values() for name, entry in change.items()}
    wh.commit(changes)
    known = wh.read("bronze", QUARANTINE_TABLE).where(F.col("table_name").isNotNull())
    refused = {r["table_name"]: r["count"] for r in known.groupBy("table_name").count().collect()}
    rows = [(t, changes[f"bronze.{t}"]["rows"], refused.get(t, 0)) for t in FEED_BY_TABLE]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_csv_feeds(spark: SparkSession, source_root: str, wh: Warehouse) -> DataFrame:
    """Land the six CSV extracts under ``source_root`` (``source_crm/...``
    and ``source_erp/...``) in typed bronze tables, CRM feeds first.

    Each feed is read with its declared schema, which validates every line; a
    malformed line fails the load before any table switches to its new
    contents. Returns table_name, rows_loaded and seconds per feed.
    """
    rows, changes = [], {}
    for spec in FEEDS:
        df = read_csv_feed(spark, f"{source_root.rstrip('/')}/{spec.relative_path}", spec.table)
        change = wh.write(df, "bronze", spec.table, wh.run_id)
        changes |= change
        rows.append((spec.table, *[change[f"bronze.{spec.table}"][c] for c in ("rows", "seconds")]))
    wh.commit(changes)
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, seconds double")


def csv_to_gold(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the six CSV extracts of a folder and build the whole warehouse
    from them, up to the published star schema; returns its row counts."""
    wh = Warehouse.for_source(spark, source_root)
    load_csv_feeds(spark, source_root, wh)
    counts = refresh.refresh(spark, source_root, warehouse=wh, bronze=refresh.BronzeTables(wh))
    return refresh.star_counts(spark, counts)


def lines_to_gold(lines: DataFrame, wh: Warehouse, source_dir: str) -> DataFrame:
    """Build the whole warehouse from the undecoded lines of complete extracts
    alone, replacing what it held; returns the sales fact. Refused lines go to
    the quarantine; a feed without lines is an empty table."""
    bronze_load(lines, wh)
    refresh.refresh(lines.sparkSession, source_dir, warehouse=wh, bronze=refresh.BronzeTables(wh))
    return wh.read("gold", "fact_sales")


# -- entry points (spark, source_dir) ---------------------------------------------

def _ingest_job(table: str):
    spec = FEED_BY_TABLE[table]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return extracts.parse_feed(read_extract_lines(spark, source_dir), spec)

    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Typed {table} rows parsed from the {spec.file} extract lines of every drop."
    return job


ingest_cust_info = _ingest_job("crm_cust_info")
ingest_prd_info = _ingest_job("crm_prd_info")
ingest_sales_details = _ingest_job("crm_sales_details")
ingest_cust_az12 = _ingest_job("erp_cust_az12")
ingest_loc_a101 = _ingest_job("erp_loc_a101")
ingest_px_cat_g1v2 = _ingest_job("erp_px_cat_g1v2")


def run_extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refused non-header extract line with its reason."""
    return extracts.extract_rejects(read_extract_lines(spark, source_dir))


def run_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all extract drops into the bronze tables of the source's
    warehouse and report counts per table."""
    wh = Warehouse.for_source(spark, source_dir)
    return bronze_load(read_extract_lines(spark, source_dir), wh)


def run_csv_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact built from the complete extracts in
    ``{source_dir}/csv_extracts.parquet``, without any other table."""
    lines = spark.read.parquet(os.path.join(source_dir, "csv_extracts.parquet")).select(*extracts.LINE_COLUMNS)
    return lines_to_gold(lines, Warehouse.for_source(spark, source_dir, variant="csv_extracts"), source_dir)
