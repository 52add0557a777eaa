"""Gold layer: the customer and product dimensions and the sales fact.

The dimensions carry gap-free surrogate keys computed without a
single-partition window (see :mod:`starwright.operators.keys`). The fact
joins sales lines to the dimensions through :func:`star_join`, which
broadcasts a dimension only after checking its size and otherwise salts the
fact's hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.parse import parse_int_text
from starwright.functions.text import conform_key
from starwright.operators.joins import Dimension, conformed_key_join, star_join
from starwright.operators.keys import dense_sequence

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "creation_date",
    "birth_date",
    "country",
]

DIM_PRODUCT_COLUMNS = [
    "product_id",
    "category_id",
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "maintenance",
    "product_cost",
    "product_line",
    "start_date",
    "prd_end_dt",
]

FACT_COLUMNS = [
    "sls_ord_num",
    "product_key",
    "customer_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]

FLAT_CUSTOMER_ATTRIBUTES = ["customer_number", "country", "gender", "marital_status", "birth_date"]
FLAT_PRODUCT_ATTRIBUTES = ["product_number", "product_name", "category", "subcategory", "product_line", "product_cost"]


def resolve_gender(crm_gender, erp_gender):
    """CRM gender unless 'Unknown', then the ERP gender, then 'Unknown'."""
    return F.when(crm_gender != F.lit("Unknown"), crm_gender).otherwise(F.coalesce(erp_gender, F.lit("Unknown")))


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to demographics and then locations on
    the conformed customer number. Each matching row multiplies; no match
    gives NULLs. Keeps the source columns, prefixed by origin."""
    # One key for both joins, so that the customers are partitioned once.
    keyed = customers.withColumn("__key", conform_key("cst_key"))
    demo = demographics.select(conform_key("cid").alias("__demo_key"), F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = locations.select(conform_key("cid").alias("__loc_key"), F.col("cid").alias("loc_cid"), "cntry")
    joined = keyed.join(demo, F.col("__key") == F.col("__demo_key"), "left").join(loc, F.col("__key") == F.col("__loc_key"), "left")
    return joined.drop("__key", "__demo_key", "__loc_key")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The dimension's rows before numbering, under business names."""
    e = enrich_customers(customers, demographics, locations)
    return e.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("cst_create_date").alias("creation_date"),
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Ten-column customer dimension; ``customer_key`` numbers rows 1..N by
    customer id, ties broken by the other columns ascending, NULLs first."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS]
    return dense_sequence(rows, order, "customer_key")


def current_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with their categories, under
    business names, before numbering."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("cat_ref"), "cat", "subcat", "maintenance")
    joined = conformed_key_join(current, cats, "cat_id", "cat_ref", broadcast_right=False)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt"),
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Twelve-column dimension of current products; ``product_key`` numbers
    rows 1..N by start date (NULLs first), then product id, then the other
    columns."""
    rows = current_product_rows(products, categories)
    order = [F.col("start_date").asc_nulls_first(), F.col("product_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_id")
    ]
    return dense_sequence(rows, order, "product_key")


def sales_with_dimensions(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_cols: list[str] | None = None,
    customer_cols: list[str] | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Silver sales lines left-joined to both dimensions.

    Product: conformed ``sls_prd_key`` equals conformed ``product_number``.
    Customer: ``sls_cust_id`` read as int equals ``customer_id``. Each
    matching dimension row yields a row; no sales line is dropped.
    """
    product_cols = ["product_key"] + [c for c in (product_cols or []) if c != "product_key"]
    customer_cols = ["customer_id"] + [c for c in (customer_cols or []) if c != "customer_id"]
    dimensions = [
        Dimension(products, conform_key("sls_prd_key"), conform_key("product_number"), product_cols),
        Dimension(customers, parse_int_text("sls_cust_id"), F.col("customer_id"), customer_cols),
    ]
    return star_join(sales, dimensions, broadcast)


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, broadcast: bool | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Nine-column sales fact at sales-line grain, and columns of ``sales`` to ``keep``."""
    return sales_with_dimensions(sales, products, customers, broadcast=broadcast).select(*FACT_COLUMNS, *keep)


def flat_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, broadcast: bool | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The fact's rows with customer and product attributes alongside."""
    joined = sales_with_dimensions(
        sales, products, customers, FLAT_PRODUCT_ATTRIBUTES, FLAT_CUSTOMER_ATTRIBUTES, broadcast=broadcast
    )
    return joined.select(*FACT_COLUMNS, *FLAT_CUSTOMER_ATTRIBUTES, *FLAT_PRODUCT_ATTRIBUTES, *keep)
