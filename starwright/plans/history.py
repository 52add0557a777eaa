"""Version histories: product validity, customer type-2 history, and the
sales fact linked to the product version valid on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import MIN_VALID_DATE
from starwright.functions.parse import parse_int_text
from starwright.functions.text import conform_key
from starwright.operators.joins import dimension_join
from starwright.operators.keys import sequence_within_groups
from starwright.plans import silver
from starwright.plans.inputs import Inputs


def product_version_history(products: DataFrame) -> DataFrame:
    """Every cleaned product version with its order among versions of the
    same product number and a current flag.

    Versions are numbered per product number without a per-key window, so
    a product number with a very large history is numbered by many tasks.
    """
    order = [
        F.col("valid_from").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("valid_to").asc_nulls_last(),
        F.col("cat_id").asc_nulls_first(),
    ]
    rows = products.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        "cat_id",
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
    return sequence_within_groups(rows, ["product_number"], order, "version_no")


def product_cost_history(products: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of a product number.

    Repeated rows of one version count once; a missing cost counts as the 0
    that cleaning gives it. The first version of a product has no row.
    """
    versions = products.where(F.col("prd_key") != "").select(
        F.col("prd_key").alias("product_number"),
        "prd_id",
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_cost").alias("product_cost"),
    )
    order = [F.col("valid_from").asc_nulls_first(), F.col("prd_id").asc_nulls_first(), F.col("valid_to").asc_nulls_last(), F.col("product_cost").asc()]
    before = F.lag("product_cost").over(Window.partitionBy("product_number").orderBy(*order))
    changed = versions.distinct().withColumn("previous_cost", before).where("product_cost != previous_cost")
    change = F.col("product_cost") - F.col("previous_cost")
    return changed.withColumn("cost_change", change).withColumn(
        "change_ratio", F.when(F.col("previous_cost") != 0, change / F.col("previous_cost"))
    )


def run_product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost changes of all products; run over the tables in ``source_dir``."""
    return product_cost_history(Inputs(spark, source_dir).silver("crm_prd_info"))


def customer_history(customers: DataFrame) -> DataFrame:
    """Type-2 history of CRM customers: every validly dated version, valid
    until the day before the id's next later record date.

    The next date is found over distinct (id, date) pairs, then joined back,
    so repeated rows of one date never enlarge the window.
    """
    d = F.col("cst_create_date")
    valid = customers.where(F.col("cst_id").isNotNull() & d.isNotNull() & (d >= F.lit(MIN_VALID_DATE)))
    dates = valid.select("cst_id", "cst_create_date").distinct()
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    spans = dates.select(
        "cst_id",
        "cst_create_date",
        F.date_sub(F.lead("cst_create_date").over(w), 1).alias("valid_to"),
    )
    cleaned = valid.select(*silver.clean_customer_columns(valid))
    out = cleaned.join(spans, ["cst_id", "cst_create_date"])
    return out.select(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def fact_sales_as_of(sales: DataFrame, products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines linked to the product version valid on their order date.

    A version matches on the conformed product number when its start is on
    or before the order date and its end is NULL or on or after it. The
    version table is joined as a dimension (broadcast when measured small,
    else salted shuffle) with the date range as an extra join condition.
    """
    versions = products.where(F.col("prd_start_dt").isNotNull()).select(
        "prd_id", "prd_key", F.col("prd_start_dt").alias("__from"), F.col("prd_end_dt").alias("__to")
    )
    within = (F.col("sls_order_dt") >= F.col("__from")) & (
        F.col("__to").isNull() | (F.col("sls_order_dt") <= F.col("__to"))
    )
    with_version = dimension_join(
        sales, versions, conform_key("sls_prd_key"), conform_key("prd_key"), ["prd_id", "__from", "__to"], condition=within
    )
    with_customer = dimension_join(
        with_version, dim_customers, parse_int_text("sls_cust_id"), F.col("customer_id"), ["customer_id"]
    )
    return with_customer.select(
        "sls_ord_num",
        "prd_id",
        "customer_id",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )


# -- entry points (spark, source_dir) --------------------------------------------

def run_product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned product version with its order among versions of the same product number and a current flag; run over the tables in ``source_dir``."""
    return product_version_history(Inputs(spark, source_dir).silver("crm_prd_info"))


def run_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of CRM customers: every validly dated version, valid until the day before the id's next later record date; run over the tables in ``source_dir``."""
    return customer_history(Inputs(spark, source_dir).bronze("crm_cust_info"))


def run_fact_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines linked to the product version valid on their order date; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return fact_sales_as_of(inp.gold("silver.crm_sales_details"), inp.gold("silver.crm_prd_info"), inp.gold("dim_customers"))
