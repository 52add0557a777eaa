"""Data-quality checks over the bronze, silver and gold layers.

Each check is a function of DataFrames returning the offending rows or
observed values; the ``(spark, source_dir)`` functions at the bottom run a
check over a source folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import MIN_VALID_DATE, plausible_birth_date, repaired_end_date, repaired_start_date
from starwright.functions.parse import parse_int_text, parse_sales_date
from starwright.functions.text import conform_key
from starwright.operators import quality
from starwright.operators.dedup import exact_repeats, latest_per_key, max_per_key, surplus_occurrences
from starwright.operators.joins import not_in
from starwright.plans import gold
from starwright.plans.inputs import Inputs
from starwright.plans.silver import clean_sales_columns
from starwright.sources.feeds import FEEDS

# Text columns checked for stray leading spaces, by bronze table.
UNTRIMMED_CHECKED = [
    ("crm_cust_info", ["cst_firstname", "cst_lastname"]),
    ("crm_sales_details", ["sls_ord_num"]),
    ("erp_loc_a101", ["cid"]),
    ("erp_px_cat_g1v2", ["id", "cat", "subcat", "maintenance"]),
]

# Coded columns whose value domains are listed, by bronze table.
DOMAIN_COLUMNS = [
    ("crm_cust_info", ["cst_marital_status", "cst_gndr"]),
    ("erp_loc_a101", ["cntry"]),
    ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
]

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


# -- bronze checks -------------------------------------------------------------

def customer_id_duplicates(customers: DataFrame) -> DataFrame:
    """Surplus occurrences of CRM customer ids: (cst_id, ordinal 2..n)."""
    return surplus_occurrences(customers, "cst_id", "cst_id")


def location_key_duplicates(locations: DataFrame) -> DataFrame:
    """Surplus occurrences of conformed ERP location numbers."""
    return surplus_occurrences(locations, conform_key("cid"), "cid_key")


def customer_latest_preview(customers: DataFrame) -> DataFrame:
    """Exactly one newest raw record per customer id (NULL dates last)."""
    return latest_per_key(customers, "cst_id", "cst_create_date")


def latest_create_date_per_customer(customers: DataFrame) -> DataFrame:
    """Newest record date per customer id (NULL ids form one group)."""
    return max_per_key(customers, "cst_id", "cst_create_date", alias="max_create_date")


def invalid_create_dates(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose record date is NULL or before 1753."""
    d = F.col("cst_create_date")
    return customers.where(d.isNull() | (d < F.lit(MIN_VALID_DATE)))


def untrimmed_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Values with stray leading spaces in the checked columns."""
    return quality.untrimmed_values([(t, bronze[t], cols) for t, cols in UNTRIMMED_CHECKED])


def column_domains(bronze: dict[str, DataFrame]) -> DataFrame:
    """Value domains of the coded columns with row counts."""
    return quality.column_domains([(t, bronze[t], cols) for t, cols in DOMAIN_COLUMNS])


def data_quality_scorecard(bronze: dict[str, DataFrame]) -> DataFrame:
    """Row counts, exact repeats and NULL first columns per bronze table."""
    parts = [quality.table_profile(f.table, bronze[f.table], f.first_column) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_date_repairs(products: DataFrame) -> DataFrame:
    """Product versions whose validity dates the silver repair changes."""
    s, e = F.col("prd_start_dt"), F.col("prd_end_dt")
    out = products.select(
        "prd_id",
        "prd_start_dt",
        "prd_end_dt",
        repaired_start_date(s, e).alias("new_start_dt"),
        repaired_end_date(s, e).alias("new_end_dt"),
    )
    return out.where(~s.eqNullSafe(F.col("new_start_dt")) | ~e.eqNullSafe(F.col("new_end_dt")))


def sales_date_rejects(sales: DataFrame) -> DataFrame:
    """Non-blank sales date texts that the cleaning rule turns into NULL."""
    def rejected(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.trim(c) != F.lit("")) & parse_sales_date(c).isNull()

    cells = [
        F.when(rejected(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in SALES_DATE_COLUMNS
    ]
    # Only lines with a rejected text are taken apart.
    lines = sales.where(reduce(or_, [rejected(c) for c in SALES_DATE_COLUMNS]))
    return lines.select("sls_ord_num", F.explode(F.array_compact(F.array(*cells))).alias("__c")).select("sls_ord_num", "__c.*")


def sales_measure_repairs(sales: DataFrame) -> DataFrame:
    """Sales lines whose sales, quantity or price the silver rules change."""
    cols = clean_sales_columns()
    cleaned = sales.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        cols[6].alias("clean_sales"),
        cols[7].alias("clean_quantity"),
        cols[8].alias("clean_price"),
    )

    def differs(raw: str, clean: str):
        return F.col(raw).isNull() | (F.col(raw) != F.col(clean).cast("string"))

    return cleaned.where(
        differs("sls_sales", "clean_sales") | differs("sls_quantity", "clean_quantity") | differs("sls_price", "clean_price")
    )


def birth_date_screening(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Birth dates the plausibility screen removes."""
    b = F.col("bdate")
    return demographics.where(b.isNotNull() & plausible_birth_date(b, as_of).isNull()).select("cid", "bdate")


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Raw sales lines delivered more than once, with their copy count."""
    return exact_repeats(sales, "copies")


# -- checks across tables --------------------------------------------------------

def country_domain_after_cleaning(silver_locations: DataFrame) -> DataFrame:
    """Cleaned country values with their row counts."""
    return quality.value_counts(silver_locations, "cntry", "country")


def gender_conflict_matrix(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations."""
    e = gold.enrich_customers(customers, demographics, locations)
    return (
        e.select(
            F.col("cst_gndr").alias("crm_gender"),
            F.col("gen").alias("erp_gender"),
            gold.resolve_gender(F.col("cst_gndr"), F.col("gen")).alias("resolved_gender"),
        )
        .distinct()
        .orderBy(F.col("crm_gender").asc_nulls_first(), F.col("erp_gender").asc_nulls_first())
    )


def customer_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers occurring on several enriched rows."""
    e = gold.enrich_customers(customers, demographics, locations)
    return quality.repeated_keys(e.select("cst_key"), "cst_key", conformed=True, keep_null=False)


def product_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product ids occurring on several rows after the category join."""
    rows = gold.current_product_rows(products, categories)
    return quality.repeated_keys(rows.select(F.col("product_id").alias("prd_id")), "prd_id")


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id is unreadable or matches no customer."""
    raw = F.col("sls_cust_id")
    parsed = sales.select("sls_cust_id").withColumn("__id", parse_int_text(raw))
    unreadable = parsed.where(raw.isNotNull() & F.col("__id").isNull()).select("sls_cust_id")
    readable = parsed.where(F.col("__id").isNotNull())
    missing = not_in(readable, F.col("__id"), customers, F.col("cst_id")).select("sls_cust_id")
    return unreadable.unionByName(missing)


def orphan_location_keys(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Dash-stripped location numbers that match no cleaned customer number
    (SQL NOT IN: a NULL customer number suppresses every row)."""
    v = F.replace(F.col("cid"), F.lit("-"), F.lit(""))
    child = locations.select(v.alias("cid_clean")).where(F.col("cid_clean").isNotNull())
    return not_in(child, conform_key("cid_clean"), customers, conform_key("cst_key"))


def category_key_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids used by products versus those the category list has."""
    return quality.key_coverage(products.select("cat_id"), categories.select("id"), "category_key")


def location_key_coverage(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned location numbers versus cleaned CRM customer numbers."""
    return quality.key_coverage(locations.select("cid"), customers.select("cst_key"), "customer_key")


def _integrity(name: str, child: DataFrame, child_key, parent: DataFrame, parent_key) -> DataFrame:
    # Child keys are counted first (map-side combined), so a key carried by
    # a large share of the child rows reaches the join as one row.
    keys = child.groupBy(child_key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(parent_key.alias("__p")).where(F.col("__p").isNotNull()).distinct()
    joined = keys.join(parents.withColumn("__found", F.lit(True)), F.col("__k") == F.col("__p"), "left")
    is_null = F.col("__k").isNull()
    return joined.agg(
        F.lit(name).alias("relationship"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(~is_null & F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def referential_integrity_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Child rows without a parent for the five source relationships."""
    cust = silver["crm_cust_info"]
    parts = [
        _integrity("demographics_customer", silver["erp_cust_az12"], conform_key("cid"), cust, conform_key("cst_key")),
        _integrity("location_customer", silver["erp_loc_a101"], conform_key("cid"), cust, conform_key("cst_key")),
        _integrity("product_category", silver["crm_prd_info"], conform_key("cat_id"), silver["erp_px_cat_g1v2"], conform_key("id")),
        _integrity(
            "sales_product", silver["crm_sales_details"], conform_key("sls_prd_key"), silver["crm_prd_info"], conform_key("prd_key")
        ),
        _integrity("sales_customer", silver["crm_sales_details"], parse_int_text("sls_cust_id"), cust, F.col("cst_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retired_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of product numbers that exist only as closed versions."""
    status = products.groupBy(conform_key("prd_key").alias("__k")).agg(
        F.max(F.col("prd_end_dt").isNull()).alias("__has_current")
    )
    retired = status.where(~F.col("__has_current")).select("__k")
    s = sales.withColumn("__k", conform_key("sls_prd_key"))
    return s.join(retired, "__k", "left_semi").select("sls_ord_num", "sls_prd_key", "sls_order_dt")


def fact_sales_fanout(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose line count differs between silver sales and the fact."""
    s = sales.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("silver_lines"))
    f = fact.groupBy(F.col("sls_ord_num").alias("__o")).agg(F.count(F.lit(1)).alias("fact_lines"))
    joined = s.join(f, s["sls_ord_num"].eqNullSafe(f["__o"]), "full")
    return joined.select(
        F.coalesce("sls_ord_num", "__o").alias("sls_ord_num"),
        F.coalesce("silver_lines", F.lit(0)).cast("long").alias("silver_lines"),
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
    ).where(F.col("silver_lines") != F.col("fact_lines"))


def customers_without_sales(dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension customers with no fact line."""
    ids = dim_customers.groupBy("customer_id").agg(F.min("customer_number").alias("customer_number"))
    # Distinct sold ids: a customer with many lines becomes one row per
    # partition before the shuffle.
    sold = fact.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(sold, "customer_id", "left_anti")


def products_never_sold(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Current products no sales line refers to."""
    sold = fact.where(F.col("product_key").isNotNull()).select("product_key").distinct()
    return dim_product.select("product_key", "product_number", "product_name").join(sold, "product_key", "left_anti")


# -- entry points (spark, source_dir) ----------------------------------------------

def _bronze_all(inp: Inputs) -> dict[str, DataFrame]:
    return {f.table: inp.bronze(f.table) for f in FEEDS}


def _silver_all(inp: Inputs) -> dict[str, DataFrame]:
    return {f.table: inp.silver(f.table) for f in FEEDS}


def run_customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus occurrences of CRM customer ids: (cst_id, ordinal 2..n); run over the tables in ``source_dir``."""
    return customer_id_duplicates(Inputs(spark, source_dir).bronze("crm_cust_info"))


def run_location_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus occurrences of conformed ERP location numbers; run over the tables in ``source_dir``."""
    return location_key_duplicates(Inputs(spark, source_dir).bronze("erp_loc_a101"))


def run_customer_latest_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly one newest raw record per customer id (NULL dates last); run over the tables in ``source_dir``."""
    return customer_latest_preview(Inputs(spark, source_dir).bronze("crm_cust_info"))


def run_latest_create_date_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest record date per customer id (NULL ids form one group); run over the tables in ``source_dir``."""
    return latest_create_date_per_customer(Inputs(spark, source_dir).bronze("crm_cust_info"))


def run_invalid_create_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows whose record date is NULL or before 1753; run over the tables in ``source_dir``."""
    return invalid_create_dates(Inputs(spark, source_dir).bronze("crm_cust_info"))


def run_untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values with stray leading spaces in the checked columns; run over the tables in ``source_dir``."""
    return untrimmed_values(_bronze_all(Inputs(spark, source_dir)))


def run_column_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value domains of the coded columns with row counts; run over the tables in ``source_dir``."""
    return column_domains(_bronze_all(Inputs(spark, source_dir)))


def run_data_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, exact repeats and NULL first columns per bronze table; run over the tables in ``source_dir``."""
    return data_quality_scorecard(_bronze_all(Inputs(spark, source_dir)))


def run_product_date_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose validity dates the silver repair changes; run over the tables in ``source_dir``."""
    return product_date_repairs(Inputs(spark, source_dir).bronze("crm_prd_info"))


def run_sales_date_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank sales date texts that the cleaning rule turns into NULL; run over the tables in ``source_dir``."""
    return sales_date_rejects(Inputs(spark, source_dir).bronze("crm_sales_details"))


def run_sales_measure_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose sales, quantity or price the silver rules change; run over the tables in ``source_dir``."""
    return sales_measure_repairs(Inputs(spark, source_dir).bronze("crm_sales_details"))


def run_birth_date_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth dates the plausibility screen removes; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return birth_date_screening(inp.bronze("erp_cust_az12"), inp.as_of)


def run_duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines delivered more than once, with their copy count; run over the tables in ``source_dir``."""
    return duplicate_sales_lines(Inputs(spark, source_dir).bronze("crm_sales_details"))


def run_country_domain_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned country values with their row counts; run over the tables in ``source_dir``."""
    return country_domain_after_cleaning(Inputs(spark, source_dir).silver("erp_loc_a101"))


def run_gender_conflict_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return gender_conflict_matrix(inp.silver("crm_cust_info"), inp.silver("erp_cust_az12"), inp.silver("erp_loc_a101"))


def run_customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers occurring on several enriched rows; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return customer_fanout(inp.silver("crm_cust_info"), inp.silver("erp_cust_az12"), inp.silver("erp_loc_a101"))


def run_product_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product ids occurring on several rows after the category join; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return product_fanout(inp.silver("crm_prd_info"), inp.silver("erp_px_cat_g1v2"))


def run_orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer id is unreadable or matches no customer; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return orphan_sales_customers(inp.bronze("crm_sales_details"), inp.silver("crm_cust_info"))


def run_orphan_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dash-stripped location numbers that match no cleaned customer number (SQL NOT IN: a NULL customer number suppresses every row); run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return orphan_location_keys(inp.bronze("erp_loc_a101"), inp.silver("crm_cust_info"))


def run_category_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids used by products versus those the category list has; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return category_key_coverage(inp.silver("crm_prd_info"), inp.silver("erp_px_cat_g1v2"))


def run_location_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned location numbers versus cleaned CRM customer numbers; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return location_key_coverage(inp.silver("erp_loc_a101"), inp.silver("crm_cust_info"))


def run_referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows without a parent for the five source relationships; run over the tables in ``source_dir``."""
    return referential_integrity_report(_silver_all(Inputs(spark, source_dir)))


def run_retired_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of product numbers that exist only as closed versions; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return retired_product_sales(inp.silver("crm_sales_details"), inp.silver("crm_prd_info"))


def run_fact_sales_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose line count differs between silver sales and the fact; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return fact_sales_fanout(inp.gold("silver.crm_sales_details"), inp.gold("fact_sales"))


def run_customers_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers with no fact line; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return customers_without_sales(inp.gold("dim_customers"), inp.gold("fact_sales"))


def run_products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products no sales line refers to; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return products_never_sold(inp.gold("dim_product"), inp.gold("fact_sales"))
