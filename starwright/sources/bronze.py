"""Reading bronze tables and raw CSV extracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.feeds import BRONZE_TABLES, feed


def read_bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one bronze table stored as ``{source_dir}/{table}.parquet``.

    Columns are selected in the feed's declared order and cast to its types,
    so a reader never depends on the physical column order of the files.
    """
    spec = feed(table)
    df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six bronze tables of ``source_dir`` by table name."""
    return {t: read_bronze(spark, source_dir, t) for t in BRONZE_TABLES}


def read_csv_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw CSV extract of a feed.

    The header line is skipped, fields are split on every comma and bound by
    position to the declared schema. Quote characters are ordinary text,
    spaces are kept, an empty field is NULL and any malformed line fails the
    read (validate through the write; a plain count parses nothing).
    """
    spec = feed(table)
    return (
        spark.read.schema(spec.schema)
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )
