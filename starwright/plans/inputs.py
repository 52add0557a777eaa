"""Lazy access to the bronze, silver and gold frames of one source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import silver as silver_rules
from starwright.sources.bronze import read_bronze


class Inputs:
    """Frames of the warehouse fed by ``source_dir``.

    ``bronze`` reads the stored bronze tables; ``silver`` applies the
    cleansing rules to them lazily (nothing is written), so a check or
    report over silver data is one Catalyst plan from the bronze scan;
    ``gold`` returns the published gold tables, refreshing the warehouse
    first when its inputs changed.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._stored: dict[str, DataFrame] = {}
        self.as_of = as_of or silver_rules.session_as_of(spark)
        # Operators that checkpoint need the session's checkpoint folder;
        # one under the source's warehouse is set only when none is given.
        from starwright.sources.warehouse import Warehouse

        Warehouse.for_source(spark, source_dir)

    def bronze(self, table: str) -> DataFrame:
        return read_bronze(self.spark, self.source_dir, table)

    def silver(self, table: str) -> DataFrame:
        from starwright.plans.refresh import SILVER_BUILDERS

        return SILVER_BUILDERS[table](self.bronze(table), self.as_of)

    def gold(self, table: str) -> DataFrame:
        """A published gold table, or ``silver.<bronze name>`` for a stored
        silver table; only what it needs is refreshed, on first use."""
        name = table if "." in table else f"gold.{table}"
        if name not in self._stored:
            from starwright.plans.refresh import stored_warehouse

            self._stored[name] = stored_warehouse(self.spark, self.source_dir, [name]).read(*name.split("."))
        return self._stored[name]

    def flat_sales(self) -> DataFrame:
        """Fact lines with their customer and product attributes."""
        return self.gold("flat_sales")
