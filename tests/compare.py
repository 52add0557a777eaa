"""Helpers that compare a Spark result with a DuckDB query stating the expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "extract_lines",
]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows, cols=None) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, source_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark frame and the SQL give the same rows (as
    multisets, columns by name), else a short description of the difference."""
    cols, expected = duckdb_rows(source_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    a, b = as_multiset(got), as_multiset(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return f"rows spark={sum(a.values())} sql={sum(b.values())}; only in spark {extra}; only in sql {missing}"
