"""Silver layer: the six cleansed tables.

Each builder is a pure function of its bronze frame. Only the customer table
shuffles (once, on ``cst_id``); the other five are single-stage projections
that keep their bronze row counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.codes import (
    decode_country,
    decode_erp_gender,
    decode_gender,
    decode_marital_status,
    decode_product_line,
)
from starwright.functions.dates import (
    MIN_VALID_DATE,
    plausible_birth_date,
    repaired_end_date,
    repaired_start_date,
)
from starwright.functions.parse import parse_int_text, parse_sales_date
from starwright.functions.text import strip_spaces
from starwright.operators.dedup import latest_with_ties

# Where the as-of date for age screening and recency is set (yyyy-MM-dd).
AS_OF_CONF = "spark.starwright.as_of"
AS_OF_VARIABLE = "STARWRIGHT_AS_OF"


def session_as_of(spark) -> dt.date:
    """The run's as-of date: the session setting, else the environment
    variable, else today."""
    value = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    return dt.date.fromisoformat(value) if value else dt.date.today()


def clean_customer_columns(df: DataFrame) -> list:
    """Column rules of the CRM customer table (names trimmed, codes decoded)."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def select_newest_customers(df: DataFrame) -> DataFrame:
    """Per ``cst_id`` the rows on its newest valid record date, ties kept."""
    return latest_with_ties(df, "cst_id", "cst_create_date", min_ts=MIN_VALID_DATE)


def silver_cust_info(bronze: DataFrame) -> DataFrame:
    """CRM customers: each id's rows on its newest valid date, cleaned.

    Rows without an id are dropped; ids whose newest date is NULL or before
    1753 disappear; all rows tied on the newest date stay.
    """
    return select_newest_customers(bronze).select(*clean_customer_columns(bronze))


def silver_prd_info(bronze: DataFrame) -> DataFrame:
    """CRM product versions: key split into category id and product number,
    name trimmed, cost defaulted, line decoded, validity dates repaired."""
    k = F.col("prd_key")
    return bronze.select(
        F.col("prd_id"),
        F.translate(F.substring(F.trim(k), 1, 5), "-", "_").alias("cat_id"),
        # From the 7th character of the untrimmed key, at most the key's
        # length without trailing spaces.
        k.substr(F.lit(7), F.length(F.rtrim(k))).alias("prd_key"),
        strip_spaces("prd_nm").alias("prd_nm"),
        F.when(F.col("prd_cost") > 0, F.col("prd_cost")).otherwise(F.lit(0)).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        repaired_start_date("prd_start_dt", "prd_end_dt").alias("prd_start_dt"),
        repaired_end_date("prd_start_dt", "prd_end_dt").alias("prd_end_dt"),
    )


def clean_sales_columns() -> list:
    """Column rules of the CRM sales lines."""
    sales = F.greatest(F.coalesce(parse_int_text("sls_sales"), F.lit(0)), F.lit(0))
    qty = F.greatest(F.coalesce(parse_int_text("sls_quantity"), F.lit(0)), F.lit(0))
    # Price is recomputed as sales times quantity; an int overflow is an
    # error whatever the session's ANSI setting.
    price = F.coalesce(F.try_multiply(sales, qty), F.raise_error(F.lit("sls_price overflows int")).cast("int"))
    return [
        strip_spaces("sls_ord_num").alias("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_sales_date("sls_order_dt").alias("sls_order_dt"),
        parse_sales_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_sales_date("sls_due_dt").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        qty.alias("sls_quantity"),
        price.alias("sls_price"),
    ]


def silver_sales_details(bronze: DataFrame) -> DataFrame:
    """CRM sales lines typed and cleaned; no row is dropped."""
    return bronze.select(*clean_sales_columns())


def silver_cust_az12(bronze: DataFrame, as_of: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """ERP demographics: 'NAS' prefix removed, implausible birth dates
    screened out, gender normalised."""
    cid = F.col("cid")
    return bronze.select(
        F.when(F.upper(cid).startswith("NAS"), F.substring(cid, 4, 1 << 30)).otherwise(cid).alias("cid"),
        plausible_birth_date("bdate", as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
        *keep,
    )


def silver_loc_a101(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ERP locations: dashes removed from the customer number, country
    names normalised."""
    return bronze.select(
        F.trim(F.replace(F.col("cid"), F.lit("-"), F.lit(""))).alias("cid"),
        decode_country("cntry").alias("cntry"),
        *keep,
    )


def silver_px_cat_g1v2(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ERP categories with all four columns trimmed."""
    return bronze.select(*[strip_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")], *keep)


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """All six silver frames from the six bronze frames, by bronze name."""
    return {
        "crm_cust_info": silver_cust_info(bronze["crm_cust_info"]),
        "crm_prd_info": silver_prd_info(bronze["crm_prd_info"]),
        "crm_sales_details": silver_sales_details(bronze["crm_sales_details"]),
        "erp_cust_az12": silver_cust_az12(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_loc_a101(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_px_cat_g1v2(bronze["erp_px_cat_g1v2"]),
    }
