"""Run a warehouse job from the command line.

    spark-submit -m starwright refresh_warehouse /data/bronze
    python -m starwright sales_by_month /data/bronze --show 20
    python -m starwright sales_by_month /data/bronze --output /data/reports/sales_by_month

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
warehouse folder (``spark.starwright.warehouse.dir``) and as-of date
(``spark.starwright.as_of``) are set with the usual ``--conf`` options.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starwright.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starwright", description="Run a warehouse job over a folder of bronze tables.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("source_dir", help="folder holding the bronze tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this folder (replacing it)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starwright-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
