"""Each query against its DuckDB expected SQL, on the smallest scale and
on the tables with nulls, repeats and repeated keys."""

import pytest
from compare import data_dir, diff

from starwright.plans import checks, history, incremental, ingest, refresh, reports
from starwright.streaming import extracts as extract_streams
from starwright.streaming import sales as sales_streams
from starwright.plans import expected_sql as X

CASES = {
    "silver_cust_info": (refresh.refresh_silver_cust_info, X.SILVER_CUST_INFO),
    "silver_prd_info": (refresh.refresh_silver_prd_info, X.SILVER_PRD_INFO),
    "silver_sales_details": (refresh.refresh_silver_sales_details, X.SILVER_SALES_DETAILS),
    "silver_cust_az12": (refresh.refresh_silver_cust_az12, X.SILVER_CUST_AZ12),
    "silver_loc_a101": (refresh.refresh_silver_loc_a101, X.SILVER_LOC_A101),
    "silver_px_cat_g1v2": (refresh.refresh_silver_px_cat_g1v2, X.SILVER_PX_CAT_G1V2),
    "silver_refresh": (refresh.refresh_silver, X.SILVER_ROW_COUNTS),
    "dim_customers": (refresh.publish_dim_customers, X.DIM_CUSTOMERS),
    "dim_product": (refresh.publish_dim_product, X.DIM_PRODUCT),
    "fact_sales": (refresh.publish_fact_sales, X.FACT_SALES),
    "flat_sales": (refresh.publish_flat_sales, X.FLAT_SALES),
    "warehouse_refresh": (refresh.refresh_warehouse, X.WAREHOUSE_ROW_COUNTS),
    "customer_id_duplicates": (checks.run_customer_id_duplicates, X.CUSTOMER_ID_DUPLICATES),
    "location_key_duplicates": (checks.run_location_key_duplicates, X.LOCATION_KEY_DUPLICATES),
    "latest_create_date_per_customer": (checks.run_latest_create_date_per_customer, X.LATEST_CREATE_DATE_PER_CUSTOMER),
    "invalid_create_dates": (checks.run_invalid_create_dates, X.INVALID_CREATE_DATES),
    "untrimmed_values": (checks.run_untrimmed_values, X.UNTRIMMED_VALUES),
    "column_domains": (checks.run_column_domains, X.COLUMN_DOMAINS),
    "country_domain_after_cleaning": (checks.run_country_domain_after_cleaning, X.COUNTRY_DOMAIN_AFTER_CLEANING),
    "gender_conflict_matrix": (checks.run_gender_conflict_matrix, X.GENDER_CONFLICT_MATRIX),
    "customer_fanout": (checks.run_customer_fanout, X.CUSTOMER_FANOUT),
    "data_quality_scorecard": (checks.run_data_quality_scorecard, X.DATA_QUALITY_SCORECARD),
    "referential_integrity_report": (checks.run_referential_integrity_report, X.REFERENTIAL_INTEGRITY_REPORT),
    "retired_product_sales": (checks.run_retired_product_sales, X.RETIRED_PRODUCT_SALES),
    "fact_sales_fanout": (checks.run_fact_sales_fanout, X.FACT_SALES_FANOUT),
    "customers_without_sales": (checks.run_customers_without_sales, X.CUSTOMERS_WITHOUT_SALES),
    "products_never_sold": (checks.run_products_never_sold, X.PRODUCTS_NEVER_SOLD),
    "product_fanout": (checks.run_product_fanout, X.PRODUCT_FANOUT),
    "orphan_sales_customers": (checks.run_orphan_sales_customers, X.ORPHAN_SALES_CUSTOMERS),
    "orphan_location_keys": (checks.run_orphan_location_keys, X.ORPHAN_LOCATION_KEYS),
    "category_key_coverage": (checks.run_category_key_coverage, X.CATEGORY_KEY_COVERAGE),
    "location_key_coverage": (checks.run_location_key_coverage, X.LOCATION_KEY_COVERAGE),
    "product_date_repairs": (checks.run_product_date_repairs, X.PRODUCT_DATE_REPAIRS),
    "sales_date_rejects": (checks.run_sales_date_rejects, X.SALES_DATE_REJECTS),
    "sales_measure_repairs": (checks.run_sales_measure_repairs, X.SALES_MEASURE_REPAIRS),
    "birth_date_screening": (checks.run_birth_date_screening, X.BIRTH_DATE_SCREENING),
    "duplicate_sales_lines": (checks.run_duplicate_sales_lines, X.DUPLICATE_SALES_LINES),
    "shipping_lead_times": (reports.run_shipping_lead_times, X.SHIPPING_LEAD_TIMES),
    "late_shipments": (reports.run_late_shipments, X.LATE_SHIPMENTS),
    "order_totals": (reports.run_order_totals, X.ORDER_TOTALS),
    "sales_by_month": (reports.run_sales_by_month, X.SALES_BY_MONTH),
    "running_monthly_sales": (reports.run_running_monthly_sales, X.RUNNING_MONTHLY_SALES),
    "monthly_active_customers": (reports.run_monthly_active_customers, X.MONTHLY_ACTIVE_CUSTOMERS),
    "customer_order_summary": (reports.run_customer_order_summary, X.CUSTOMER_ORDER_SUMMARY),
    "rfm_segments": (reports.run_rfm_segments, X.RFM_SEGMENTS),
    "cohort_retention": (reports.run_cohort_retention, X.COHORT_RETENTION),
    "purchase_gaps": (reports.run_purchase_gaps, X.PURCHASE_GAPS),
    "product_margin": (reports.run_product_margin, X.PRODUCT_MARGIN),
    "top_products_by_revenue": (reports.run_top_products_by_revenue, X.TOP_PRODUCTS_BY_REVENUE),
    "product_pairs_bought_together": (reports.run_product_pairs_bought_together, X.PRODUCT_PAIRS_BOUGHT_TOGETHER),
    "customer_age_band_sales": (reports.run_customer_age_band_sales, X.CUSTOMER_AGE_BAND_SALES),
    "demographic_sales": (reports.run_demographic_sales, X.DEMOGRAPHIC_SALES),
    "sales_by_country_category_month": (reports.run_sales_by_country_category_month, X.SALES_BY_COUNTRY_CATEGORY_MONTH),
    "sales_by_product_line": (reports.run_sales_by_product_line, X.SALES_BY_PRODUCT_LINE),
    "top_customers_per_country": (reports.run_top_customers_per_country, X.TOP_CUSTOMERS_PER_COUNTRY),
    "category_yoy_growth": (reports.run_category_yoy_growth, X.CATEGORY_YOY_GROWTH),
    "product_version_history": (history.run_product_version_history, X.PRODUCT_VERSION_HISTORY),
    "customer_history": (history.run_customer_history, X.CUSTOMER_HISTORY),
    "fact_sales_as_of": (history.run_fact_sales_as_of, X.FACT_SALES_AS_OF),
    "ingest_cust_info_extract": (ingest.ingest_cust_info, X.INGEST_CUST_INFO),
    "ingest_prd_info_extract": (ingest.ingest_prd_info, X.INGEST_PRD_INFO),
    "ingest_sales_details_extract": (ingest.ingest_sales_details, X.INGEST_SALES_DETAILS),
    "ingest_cust_az12_extract": (ingest.ingest_cust_az12, X.INGEST_CUST_AZ12),
    "ingest_loc_a101_extract": (ingest.ingest_loc_a101, X.INGEST_LOC_A101),
    "ingest_px_cat_extract": (ingest.ingest_px_cat_g1v2, X.INGEST_PX_CAT),
    "bronze_load": (ingest.run_bronze_load, X.BRONZE_LOAD_COUNTS),
    "extract_stream_ingest": (extract_streams.run_extract_stream_ingest, X.EXTRACT_FILE_COUNTS),
    "customers_upsert": (incremental.run_customers_upsert, X.CUSTOMERS_UPSERT),
    "products_drop_merge": (incremental.run_products_drop_merge, X.PRODUCTS_DROP_MERGE),
    "sales_drop_append": (incremental.run_sales_drop_append, X.SALES_DROP_APPEND),
    "sales_stream_to_silver": (sales_streams.run_sales_stream_to_silver, X.SILVER_SALES_DETAILS),
    "sales_stream_daily_totals": (sales_streams.run_sales_stream_daily_totals, X.SALES_DAILY_TOTALS),
    "sales_stream_dedup": (sales_streams.run_sales_stream_dedup, X.DISTINCT_SALES_LINES),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, scale):
    fn, sql = CASES[name]
    source = data_dir(scale)
    result = diff(fn(spark, source), source, sql)
    assert result is None, f"{name} at {scale}: {result}"
