"""Streaming jobs over the CRM sales feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.plans.silver import clean_sales_columns
from starwright.sources.feeds import feed
from starwright.sources.warehouse import Warehouse

SALES_COLUMNS = feed("crm_sales_details").columns


def sales_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales rows arriving as Parquet files under ``path`` (a folder or
    a glob), read with the feed's declared schema."""
    reader = spark.readStream.schema(feed("crm_sales_details").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def clean_sales_stream(raw: DataFrame) -> DataFrame:
    """Each arriving line cleaned exactly as the silver load cleans it."""
    return raw.select(*clean_sales_columns())


def daily_sales_totals(cleaned: DataFrame) -> DataFrame:
    """Lines, sales and quantity per order date (NULL dates left out).

    No watermark: a late line, however old its date, updates its own day.
    The state holds one row per calendar day.
    """
    return cleaned.where(F.col("sls_order_dt").isNotNull()).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("total_sales"),
        F.coalesce(F.sum(F.col("sls_quantity").cast("long")), F.lit(0)).alias("total_quantity"),
    )


def distinct_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with exact repeats removed (all nine columns equal, NULL
    equal to NULL), whatever their arrival order or distance."""
    return raw.dropDuplicates(SALES_COLUMNS)


def append_to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet file sink (exactly once via the sink's
    metadata log and the checkpoint)."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def replace_each_batch(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``sink`` equal to the complete result of an aggregating stream;
    each batch overwrites it, so replaying a batch is harmless."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- entry points (spark, source_dir) ----------------------------------------------

def _source(source_dir: str) -> str:
    # A glob naming exactly the sales table file or folder.
    return os.path.join(source_dir, "crm_sales_details[.]parquet")


def run_sales_stream_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sales lines into the streamed silver sales table; returns it."""
    wh = Warehouse.for_source(spark, source_dir)
    sink = wh.path("silver", "crm_sales_details_stream")
    q = append_to_files(clean_sales_stream(sales_stream(spark, _source(source_dir))), sink, wh.state_path("streams", "sales_to_silver"))
    q.awaitTermination()
    return spark.read.parquet(sink)


def run_sales_stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily totals from the sales stream; returns the totals."""
    wh = Warehouse.for_source(spark, source_dir)
    sink = wh.path("gold", "daily_sales_totals_stream")
    stream = daily_sales_totals(clean_sales_stream(sales_stream(spark, _source(source_dir))))
    q = replace_each_batch(stream, sink, wh.state_path("streams", "daily_totals"))
    q.awaitTermination()
    return spark.read.parquet(sink)


def run_sales_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats from the raw sales stream; returns distinct lines."""
    wh = Warehouse.for_source(spark, source_dir)
    sink = wh.path("bronze_stream", "crm_sales_details_distinct")
    q = append_to_files(distinct_raw_lines(sales_stream(spark, _source(source_dir))), sink, wh.state_path("streams", "sales_dedup"))
    q.awaitTermination()
    return spark.read.parquet(sink)
