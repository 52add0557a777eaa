"""Sales analytics over the gold star schema.

Every report is an aggregate over the fact (or its flat, denormalised
form) computed with partial aggregation, so hot customers or products are
pre-reduced map-side. Ranking uses group limits instead of global windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import age_in_years, month_start
from starwright.operators.ranking import equal_groups, top_k, top_k_per_group
from starwright.plans.inputs import Inputs


def SUM_LONG(c: str) -> F.Column:
    """Sum of an int column as bigint, 0 for no rows."""
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


# -- silver sales reports ------------------------------------------------------

def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean and max days to ship, late lines."""
    s = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return s.groupBy(month_start("sls_order_dt").alias("month")).agg(
        _count().alias("line_count"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).alias("max_ship_days"),
        F.count_if(late).cast("long").alias("late_lines"),
    )


def late_shipments(sales: DataFrame) -> DataFrame:
    """Lines shipped after their due date ('late') or before their order
    date ('before_order'); a line with both issues gives two rows."""
    ship = F.col("sls_ship_dt")
    issues = F.filter(
        F.array(
            F.when(ship > F.col("sls_due_dt"), F.lit("late")),
            F.when(ship < F.col("sls_order_dt"), F.lit("before_order")),
        ),
        lambda x: x.isNotNull(),
    )
    return sales.where(ship.isNotNull()).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt", F.explode(issues).alias("issue")
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Sales lines rolled up to orders."""
    return sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        _count().alias("line_count"),
        SUM_LONG("sls_quantity").alias("total_quantity"),
        SUM_LONG("sls_sales").alias("total_sales"),
        F.min("sls_order_dt").alias("order_dt"),
        F.count_distinct("sls_cust_id").cast("long").alias("customer_count"),
    )


def sampled_sales_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each line kept with ``fraction``."""
    return sales.sample(withReplacement=False, fraction=fraction, seed=seed)


# -- fact reports ----------------------------------------------------------------

def sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly orders, lines, sales and quantity."""
    return fact.where(F.col("sls_order_dt").isNotNull()).groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count_distinct("sls_ord_num").cast("long").alias("order_count"),
        _count().alias("line_count"),
        SUM_LONG("sls_sales").alias("total_sales"),
        SUM_LONG("sls_quantity").alias("total_quantity"),
    )


def running_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Monthly sales with a year-to-date running total (one small window
    partition per calendar year)."""
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "total_sales", F.sum("total_sales").over(w).cast("long").alias("ytd_sales"))


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Exact distinct buying customers per month."""
    f = fact.where(F.col("customer_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return f.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count_distinct("customer_id").cast("long").alias("active_customers")
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month."""
    f = fact.where(F.col("customer_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return f.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, spend, quantity, first and last order."""
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("sls_ord_num").cast("long").alias("order_count"),
        _count().alias("line_count"),
        SUM_LONG("sls_sales").alias("total_sales"),
        SUM_LONG("sls_quantity").alias("total_quantity"),
        F.min("sls_order_dt").alias("first_order_dt"),
        F.max("sls_order_dt").alias("last_order_dt"),
    )


def rfm_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days since last order), frequency (orders) and monetary
    value (sales) of every customer with a dated order."""
    s = customer_order_summary(fact).where(F.col("last_order_dt").isNotNull())
    return s.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_dt")).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_sales").alias("monetary"),
    )


def rfm_segments(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Quintile scores 1..5 for recency (most recent highest), frequency
    and monetary value; ties broken by customer id."""
    f = rfm_features(fact, as_of)
    cid = F.col("customer_id").asc()
    f = equal_groups(f, [F.col("recency_days").desc(), cid], 5, "r_score")
    f = equal_groups(f, [F.col("frequency").asc(), cid], 5, "f_score")
    f = equal_groups(f, [F.col("monetary").asc(), cid], 5, "m_score")
    return f.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    f = fact.where(F.col("customer_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    active = f.select("customer_id", month_start("sls_order_dt").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    offsets = joined.select(
        "cohort_month",
        "customer_id",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(_count().alias("active_customers"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_customers", "cohort_size")


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates.

    The window runs over distinct (customer, date) pairs, at most one row
    per customer and calendar day.
    """
    f = fact.where(F.col("customer_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    dates = f.select("customer_id", "sls_order_dt").distinct()
    w = Window.partitionBy("customer_id").orderBy("sls_order_dt")
    gaps = dates.select("customer_id", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w)).alias("gap"))
    return gaps.where(F.col("gap").isNotNull()).groupBy("customer_id").agg(
        _count().alias("gap_count"), F.avg("gap").alias("avg_gap_days"), F.max("gap").alias("max_gap_days")
    )


def approx_heavy_customers(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the lines with a customer.

    Counts are exact: a per-customer count is map-side combined, so even a
    customer with a third of the lines costs one row per partition.
    """
    f = fact.where(F.col("customer_id").isNotNull())
    counts = f.groupBy("customer_id").agg(_count().alias("__n"))
    total = f.count()
    if total == 0:
        return counts.select("customer_id", F.lit(0.0).alias("share")).where(F.lit(False))
    return counts.select("customer_id", (F.col("__n") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )


def product_margin(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per sold current product."""
    per_product = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        SUM_LONG("sls_quantity").alias("units"), SUM_LONG("sls_sales").alias("revenue")
    )
    costs = dim_product.select("product_key", "product_cost")
    out = per_product.join(costs, "product_key")
    cost = F.col("units") * F.col("product_cost").cast("long")
    return out.select("product_key", "units", "revenue", cost.alias("cost"), (F.col("revenue") - cost).alias("margin"))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` current products with the highest total sales."""
    totals = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        SUM_LONG("sls_sales").alias("total_sales")
    )
    ranked = top_k(totals, [F.col("total_sales").desc(), F.col("product_key").asc()], k)
    names = dim_product.select("product_key", "product_number")
    return ranked.join(names, "product_key", "left").select("rank", "product_key", "product_number", "total_sales")


def product_pairs_bought_together(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Unordered pairs of products found together in at least
    ``min_orders`` orders, with each product's own order count.

    Products in fewer than ``min_orders`` orders cannot be in a frequent
    pair, so they are removed before orders are paired with themselves.
    """
    f = fact.where(F.col("sls_ord_num").isNotNull() & F.col("product_key").isNotNull())
    baskets = f.select("sls_ord_num", "product_key").distinct()
    per_product = baskets.groupBy("product_key").agg(_count().alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_key"), "product_key", "left_semi")
    a = kept.select("sls_ord_num", F.col("product_key").alias("product_a"))
    b = kept.select("sls_ord_num", F.col("product_key").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(_count().alias("orders_together")).where(
        F.col("orders_together") >= min_orders
    )
    fa = frequent.select(F.col("product_key").alias("product_a"), F.col("orders").alias("orders_a"))
    fb = frequent.select(F.col("product_key").alias("product_b"), F.col("orders").alias("orders_b"))
    return counted.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


# -- flat sales reports ---------------------------------------------------------------

AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age: F.Column) -> F.Column:
    """The reporting age band of an age in years."""
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age < upper, F.lit(label)) if expr is None else expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def customer_age_band_sales(flat: DataFrame) -> DataFrame:
    """Lines, customers and sales by the customer's age at the order."""
    f = flat.where(F.col("birth_date").isNotNull() & F.col("sls_order_dt").isNotNull())
    band = age_band(age_in_years("birth_date", "sls_order_dt"))
    return f.groupBy(band.alias("age_band")).agg(
        _count().alias("line_count"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
        SUM_LONG("sls_sales").alias("total_sales"),
    )


def demographic_sales(flat: DataFrame) -> DataFrame:
    """Lines, customers and sales by gender and marital status."""
    return flat.groupBy("gender", "marital_status").agg(
        _count().alias("line_count"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
        SUM_LONG("sls_sales").alias("total_sales"),
    )


def sales_by_country_category_month(flat: DataFrame) -> DataFrame:
    """The aggregated gold table: sales by month, country and category."""
    f = flat.where(F.col("sls_order_dt").isNotNull())
    return f.groupBy(month_start("sls_order_dt").alias("month"), "country", "category").agg(
        _count().alias("line_count"), SUM_LONG("sls_sales").alias("total_sales"), SUM_LONG("sls_quantity").alias("total_quantity")
    )


def sales_by_product_line(flat: DataFrame) -> DataFrame:
    """Lines, sales and quantity per product line over all time."""
    return flat.groupBy("product_line").agg(
        _count().alias("line_count"), SUM_LONG("sls_sales").alias("total_sales"), SUM_LONG("sls_quantity").alias("total_quantity")
    )


def top_customers_per_country(flat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest sales in each country."""
    totals = flat.where(F.col("customer_id").isNotNull()).groupBy("country", "customer_id").agg(
        SUM_LONG("sls_sales").alias("total_sales")
    )
    ranked = top_k_per_group(totals, ["country"], [F.col("total_sales").desc(), F.col("customer_id").asc()], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "customer_id", "total_sales")


def category_yoy_growth(flat: DataFrame) -> DataFrame:
    """Yearly sales per category against the previous year."""
    f = flat.where(F.col("sls_order_dt").isNotNull())
    yearly = f.groupBy("category", F.year("sls_order_dt").alias("year")).agg(SUM_LONG("sls_sales").alias("total_sales"))
    prev = yearly.select(
        F.col("category").alias("__c"), (F.col("year") + 1).alias("__y"), F.col("total_sales").alias("prev_year_sales")
    )
    joined = yearly.join(prev, yearly["category"].eqNullSafe(prev["__c"]) & (yearly["year"] == prev["__y"]), "left")
    growth = F.when(
        F.col("prev_year_sales").isNotNull() & (F.col("prev_year_sales") != 0),
        (F.col("total_sales") - F.col("prev_year_sales")) / F.col("prev_year_sales"),
    )
    return joined.select("category", "year", "total_sales", "prev_year_sales", growth.cast("double").alias("growth"))


def approx_distinct_products_per_country(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products bought per country."""
    f = flat.where(F.col("product_key").isNotNull())
    return f.groupBy("country").agg(F.approx_count_distinct("product_key", rsd).cast("double").alias("approx_products"))


def approx_sales_quantiles_by_category(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile line
    value per category (rank error at most 1/accuracy of the count)."""
    q = F.percentile_approx("sls_sales", [0.5, 0.9], accuracy)
    return flat.groupBy("category").agg(_count().alias("line_count"), q.alias("__q")).select(
        "category", "line_count", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")
    )


# -- entry points (spark, source_dir) -------------------------------------------------------

def _silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).silver("crm_sales_details")


def run_shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: lines, mean and max days to ship, late lines; run over the tables in ``source_dir``."""
    return shipping_lead_times(_silver_sales(spark, source_dir))


def run_late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date ('late') or before their order date ('before_order'); a line with both issues gives two rows; run over the tables in ``source_dir``."""
    return late_shipments(_silver_sales(spark, source_dir))


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines rolled up to orders; run over the tables in ``source_dir``."""
    return order_totals(_silver_sales(spark, source_dir))


def run_sampled_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of silver sales lines;
    run over the tables in ``source_dir``.

    A line is drawn by a hash of its file's name, its place in the file and
    the seed, so the sample doesn't depend on how the files are split.
    """
    from starwright.plans.silver import silver_sales_details

    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(42)]
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/crm_sales_details.parquet")
    return silver_sales_details(raw.where(F.pmod(F.xxhash64(*place), F.lit(100)) == 0))


def run_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, lines, sales and quantity; run over the tables in ``source_dir``."""
    return sales_by_month(Inputs(spark, source_dir).gold("fact_sales"))


def run_running_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a year-to-date running total (one small window partition per calendar year); run over the tables in ``source_dir``."""
    return running_monthly_sales(sales_by_month(Inputs(spark, source_dir).gold("fact_sales")))


def run_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buying customers per month; run over the tables in ``source_dir``."""
    return monthly_active_customers(Inputs(spark, source_dir).gold("fact_sales"))


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month; run over the tables in ``source_dir``."""
    return approx_distinct_customers_by_month(Inputs(spark, source_dir).gold("fact_sales"))


def run_customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, lines, spend, quantity, first and last order; run over the tables in ``source_dir``."""
    return customer_order_summary(Inputs(spark, source_dir).gold("fact_sales"))


def run_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quintile scores 1..5 for recency (most recent highest), frequency and monetary value; ties broken by customer id; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return rfm_segments(inp.gold("fact_sales"), inp.as_of)


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since; run over the tables in ``source_dir``."""
    return cohort_retention(Inputs(spark, source_dir).gold("fact_sales"))


def run_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates; run over the tables in ``source_dir``."""
    return purchase_gaps(Inputs(spark, source_dir).gold("fact_sales"))


def run_approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least ``min_share`` of the lines with a customer; run over the tables in ``source_dir``."""
    return approx_heavy_customers(Inputs(spark, source_dir).gold("fact_sales"))


def run_product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, cost and margin per sold current product; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return product_margin(inp.gold("fact_sales"), inp.gold("dim_product"))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` current products with the highest total sales; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return top_products_by_revenue(inp.gold("fact_sales"), inp.gold("dim_product"))


def run_product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered pairs of products found together in at least ``min_orders`` orders, with each product's own order count; run over the tables in ``source_dir``."""
    return product_pairs_bought_together(Inputs(spark, source_dir).gold("fact_sales"))


def run_customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, customers and sales by the customer's age at the order; run over the tables in ``source_dir``."""
    return customer_age_band_sales(Inputs(spark, source_dir).flat_sales())


def run_demographic_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, customers and sales by gender and marital status; run over the tables in ``source_dir``."""
    return demographic_sales(Inputs(spark, source_dir).flat_sales())


def run_sales_by_country_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregated gold table: sales by month, country and category; run over the tables in ``source_dir``."""
    return sales_by_country_category_month(Inputs(spark, source_dir).flat_sales())


def run_sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and quantity per product line over all time; run over the tables in ``source_dir``."""
    return sales_by_product_line(Inputs(spark, source_dir).flat_sales())


def run_top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` customers with the highest sales in each country; run over the tables in ``source_dir``."""
    return top_customers_per_country(Inputs(spark, source_dir).flat_sales())


def run_category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per category against the previous year; run over the tables in ``source_dir``."""
    return category_yoy_growth(Inputs(spark, source_dir).flat_sales())


def run_approx_distinct_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct products bought per country; run over the tables in ``source_dir``."""
    return approx_distinct_products_per_country(Inputs(spark, source_dir).flat_sales())


def run_approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile line value per category (rank error at most 1/accuracy of the count); run over the tables in ``source_dir``."""
    return approx_sales_quantiles_by_category(Inputs(spark, source_dir).flat_sales())


# -- segmentation and forecasting ------------------------------------------------------

def customer_segments_kmeans(fact: DataFrame, as_of: dt.date, k: int = 4) -> DataFrame:
    """Four customer segments by k-means over standardised recency,
    frequency and monetary value."""
    from starwright.operators.segment import kmeans, standardise

    features = ["recency_days", "frequency", "monetary"]
    # Persisted before they are measured, so the fact is read once.
    points = standardise(rfm_features(fact, as_of).persist(), features)
    return kmeans(points, features, k=k).select("customer_id", F.col("segment").cast("int").alias("segment"))


def sales_by_customer_segment(fact: DataFrame, as_of: dt.date, k: int = 4) -> DataFrame:
    """Sales totals per customer segment and month. A customer has one
    segment for all months, that of :func:`customer_segments_kmeans`."""
    segments = customer_segments_kmeans(fact, as_of, k)
    rows = fact.where(F.col("customer_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    # First to one row per customer and month, so no segment is a hot key.
    monthly = rows.groupBy("customer_id", month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), SUM_LONG("sls_sales").alias("sales"), SUM_LONG("sls_quantity").alias("quantity")
    )
    return monthly.join(segments, "customer_id").groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
    )


def run_sales_by_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals per customer segment and month; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return sales_by_customer_segment(inp.gold("fact_sales"), inp.as_of)


def monthly_sales_forecast(flat: DataFrame, horizon_months: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Forecast monthly sales per product category for the months after the
    last month with sales: a least-squares trend per category fitted on its
    monthly totals (months without sales count as 0 once the category has
    started selling). Columns: category, month, forecast_sales, history_months."""
    from starwright.operators.forecast import linear_trend_forecast

    f = flat.where(F.col("sls_order_dt").isNotNull())
    if as_of is not None:  # a mistyped future date must not move the forecast
        f = f.where(F.col("sls_order_dt") <= F.lit(as_of))
    monthly = f.groupBy("category", month_start("sls_order_dt").alias("month")).agg(SUM_LONG("sls_sales").alias("sales"))
    bounds = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if bounds["first"] is None:
        return monthly.select(
            "category", "month", F.lit(0.0).alias("forecast_sales"), F.lit(0).cast("long").alias("history_months")
        ).where(F.lit(False))
    first, last = bounds["first"], bounds["last"]
    idx = F.months_between(F.col("month"), F.lit(first)).cast("int")
    # Fill empty months after each category's first sale with zero.
    starts = monthly.groupBy("category").agg(F.min("month").alias("start"))
    grid = starts.select(
        "category",
        F.explode(F.sequence(F.col("start"), F.lit(last), F.expr("interval 1 month"))).alias("month"),
    )
    observed = monthly.select(F.col("category").alias("__c"), F.col("month").alias("__m"), F.col("sales").alias("__s"))
    filled = grid.join(
        observed, F.col("category").eqNullSafe(F.col("__c")) & (F.col("month") == F.col("__m")), "left"
    ).select("category", "month", F.coalesce(F.col("__s"), F.lit(0)).alias("sales"))
    last_idx = (last.year - first.year) * 12 + (last.month - first.month)
    horizon = [last_idx + h for h in range(1, horizon_months + 1)]
    fc = linear_trend_forecast(filled.withColumn("t", idx), ["category"], "t", "sales", horizon)
    return fc.select(
        "category",
        F.add_months(F.lit(first), F.col("t")).alias("month"),
        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast_sales"),
        F.col("n").cast("long").alias("history_months"),
    )


def run_customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four customer segments by k-means over standardised recency, frequency and monetary value; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return customer_segments_kmeans(inp.gold("fact_sales"), inp.as_of)


def run_monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast monthly sales per product category for the months after the last month with sales: a least-squares trend per category fitted on its monthly totals (months without sales count as 0 once the category has started selling). Columns: category, month, forecast_sales, history_months; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return monthly_sales_forecast(inp.flat_sales(), as_of=inp.as_of)


def customer_segment_profile(fact: DataFrame, as_of: dt.date, k: int = 4) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each k-means
    customer segment, so analysts can name the segments."""
    features = rfm_features(fact, as_of)
    segments = customer_segments_kmeans(fact, as_of, k)
    joined = features.join(segments, "customer_id")
    return joined.groupBy("segment").agg(
        _count().alias("customer_count"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        SUM_LONG("monetary").alias("total_sales"),
    )


def run_customer_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each k-means customer segment, so analysts can name the segments; run over the tables in ``source_dir``."""
    inp = Inputs(spark, source_dir)
    return customer_segment_profile(inp.gold("fact_sales"), inp.as_of)
