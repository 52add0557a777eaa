"""Every job of the warehouse by name, each a function ``(spark, source_dir)``."""

from __future__ import annotations

from starwright.plans import checks, history, incremental, ingest, refresh, repurchase, reports, surrogates
from starwright.streaming import extracts as extract_streams
from starwright.streaming import sales as sales_streams


def _collect() -> dict:
    jobs = {
        "refresh_silver": refresh.refresh_silver,
        "refresh_warehouse": refresh.refresh_warehouse,
        "load_audit": refresh.run_load_audit,
        "silver_cust_info": refresh.refresh_silver_cust_info,
        "silver_prd_info": refresh.refresh_silver_prd_info,
        "silver_sales_details": refresh.refresh_silver_sales_details,
        "silver_cust_az12": refresh.refresh_silver_cust_az12,
        "silver_loc_a101": refresh.refresh_silver_loc_a101,
        "silver_px_cat_g1v2": refresh.refresh_silver_px_cat_g1v2,
        "dim_customers": refresh.publish_dim_customers,
        "dim_product": refresh.publish_dim_product,
        "fact_sales": refresh.publish_fact_sales,
        "flat_sales": refresh.publish_flat_sales,
        "bronze_load": ingest.run_bronze_load,
        "csv_to_gold": ingest.csv_to_gold,
        "extract_rejects": ingest.run_extract_rejects,
        "ingest_cust_info_extract": ingest.ingest_cust_info,
        "ingest_prd_info_extract": ingest.ingest_prd_info,
        "ingest_sales_details_extract": ingest.ingest_sales_details,
        "ingest_cust_az12_extract": ingest.ingest_cust_az12,
        "ingest_loc_a101_extract": ingest.ingest_loc_a101,
        "ingest_px_cat_extract": ingest.ingest_px_cat_g1v2,
        "lasting_surrogate_keys": surrogates.run_lasting_surrogate_keys,
        "extracts_to_gold": incremental.run_extracts_to_gold,
        "customers_upsert": incremental.run_customers_upsert,
        "products_drop_merge": incremental.run_products_drop_merge,
        "sales_drop_append": incremental.run_sales_drop_append,
        "sales_stream_to_silver": sales_streams.run_sales_stream_to_silver,
        "sales_stream_daily_totals": sales_streams.run_sales_stream_daily_totals,
        "sales_stream_dedup": sales_streams.run_sales_stream_dedup,
        "extract_stream_ingest": extract_streams.run_extract_stream_ingest,
    }
    for module in (checks, reports, history, repurchase):
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[len("run_"):]] = getattr(module, name)
    return jobs


JOBS = _collect()
