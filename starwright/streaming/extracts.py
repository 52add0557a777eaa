"""Streaming ingest of extract drops into bronze tables with quarantine.

Lines are classified one by one (no state), and each micro-batch writes its
rows into a partition named after the batch id of the six bronze tables and
the quarantine. Dynamic partition overwrite makes a replayed batch replace
its own partition, so a restart never doubles or loses a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources import extracts
from starwright.sources.feeds import FEEDS
from starwright.sources.warehouse import Warehouse

LAYER = "bronze_stream"
BATCH_COLUMN = "_batch"
QUARANTINE = "extract_rejects"
FILES = "extract_files"

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def write_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of extract lines to the bronze tables."""
    tag = F.lit(int(batch_id)).cast("long").alias(BATCH_COLUMN)
    classified = extracts.classify_lines(batch).persist()
    try:
        for spec in FEEDS:
            rows = extracts.typed_rows(classified, spec).select("file_name", "line_no", *spec.columns, tag)
            wh.replace_partitions(rows, LAYER, spec.table, BATCH_COLUMN)
        rejects = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", tag)
        wh.replace_partitions(rejects, LAYER, QUARANTINE, BATCH_COLUMN)
        files = batch.select("file_name").distinct().select("file_name", tag)
        wh.replace_partitions(files, LAYER, FILES, BATCH_COLUMN)
    finally:
        classified.unpersist()


def ingest_stream(lines: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start the ingest of a stream of extract lines."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_batch(wh, df, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def file_counts(wh: Warehouse) -> DataFrame:
    """Per extract file: lines loaded into bronze and lines quarantined."""
    # Of a feed that no file has brought yet there are no rows.
    name = "file_name string"
    loaded = wh.read_partitions(LAYER, FEEDS[0].table, name)
    for spec in FEEDS[1:]:
        loaded = loaded.unionByName(wh.read_partitions(LAYER, spec.table, name), allowMissingColumns=True)
    refused = wh.read_partitions(LAYER, QUARANTINE, "file_name string, line_no long").where(F.col("line_no") != 1)
    files = wh.read_partitions(LAYER, FILES, name).select("file_name").distinct()
    return (
        files.join(loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")), "file_name", "left")
        .join(refused.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_rejected")), "file_name", "left")
        .select("file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "rows_rejected")])
    )


def run_extract_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the extract lines of ``source_dir`` as a stream; returns the
    per-file loaded and refused counts of everything ingested so far."""
    wh = Warehouse.for_source(spark, source_dir)
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(os.path.join(source_dir, "extract_lines[.]parquet"))
    q = ingest_stream(lines, wh, wh.state_path("streams", "extract_ingest"))
    q.awaitTermination()
    return file_counts(wh)
