"""Stored tables: safe replacement, restartable refresh, incremental loads
and streaming restarts."""

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from starwright.plans import gold, incremental, ingest, refresh, surrogates
from starwright.plans.inputs import Inputs
from starwright.sources import extracts
from starwright.sources.feeds import FEEDS
from starwright.sources.warehouse import Warehouse
from starwright.streaming import extracts as extract_streams
from starwright.streaming import sales as sales_streams


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_replace_keeps_previous_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = spark.createDataFrame([(1,), (2,)], "v int")
    assert wh.replace(good, "silver", "t") == 2
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("int").alias("v"))
    with pytest.raises(Exception):
        wh.replace(bad, "silver", "t")
    assert sorted(r.v for r in wh.read("silver", "t").collect()) == [1, 2]
    assert spark.table("silver.t").count() == 2


def test_refresh_is_idempotent_and_skips_finished_tables(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    first = _sorted_rows(refresh.refresh_warehouse(spark, src))
    calls = []
    original = refresh.store_silver_table
    refresh.store_silver_table = lambda *a, **k: calls.append(a) or original(*a, **k)
    try:
        second = _sorted_rows(refresh.refresh_warehouse(spark, src))
    finally:
        refresh.store_silver_table = original
    assert first == second and calls == []
    assert spark.table("gold.fact_sales").count() == dict(((r[0], r[1]), r[2]) for r in first)[("gold", "fact_sales")]


def test_dimension_keys_are_gap_free(spark, fresh_warehouse):
    src = data_dir("odd")
    for fn, col in ((refresh.publish_dim_customers, "customer_key"), (refresh.publish_dim_product, "product_key")):
        keys = sorted(r[0] for r in fn(spark, src).select(col).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_customer_upsert_applies_each_drop_once(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    first = _sorted_rows(incremental.run_customers_upsert(spark, src))
    again = _sorted_rows(incremental.run_customers_upsert(spark, src))
    assert first == again
    # The merge equals cleaning bronze and all drop rows together.
    from starwright.plans import silver

    inp = Inputs(spark, src)
    drops = extracts.parse_feed(ingest.read_extract_lines(spark, src), FEEDS[0]).select(*FEEDS[0].columns)
    expected = silver.silver_cust_info(inp.bronze("crm_cust_info").unionByName(drops))
    assert first == _sorted_rows(expected)


def test_sales_drop_append_is_exactly_once(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    once = incremental.run_sales_drop_append(spark, src).count()
    twice = incremental.run_sales_drop_append(spark, src).count()
    lines = ingest.read_extract_lines(spark, src)
    drops = extracts.parse_feed(lines, [f for f in FEEDS if f.table == "crm_sales_details"][0]).count()
    bronze = Inputs(spark, src).bronze("crm_sales_details").count()
    assert once == twice == bronze + drops


def test_sales_streams_match_batch_and_survive_restarts(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    inp = Inputs(spark, src)
    batch = _sorted_rows(inp.silver("crm_sales_details"))
    assert _sorted_rows(sales_streams.run_sales_stream_to_silver(spark, src)) == batch
    assert _sorted_rows(sales_streams.run_sales_stream_to_silver(spark, src)) == batch
    totals = sales_streams.run_sales_stream_daily_totals(spark, src)
    totals = sales_streams.run_sales_stream_daily_totals(spark, src)
    expected = (
        inp.silver("crm_sales_details")
        .where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(F.count("*").alias("line_count"), F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"))
    )
    assert _sorted_rows(totals.select("order_date", "line_count", "total_sales", "total_quantity")) == _sorted_rows(expected)
    distinct = sales_streams.run_sales_stream_dedup(spark, src)
    assert _sorted_rows(distinct) == _sorted_rows(inp.bronze("crm_sales_details").distinct())


def test_extract_stream_counts_match_batch(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    got = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in extract_streams.run_extract_stream_ingest(spark, src).collect()}
    again = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in extract_streams.run_extract_stream_ingest(spark, src).collect()}
    lines = ingest.read_extract_lines(spark, src)
    classified = extracts.classify_lines(lines)
    expected = {
        r.file_name: (r.loaded, r.rejected)
        for r in classified.groupBy("file_name")
        .agg(F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        .collect()
    }
    assert got == expected == again


def test_bronze_load_counts(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    out = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in ingest.run_bronze_load(spark, src).collect()}
    lines = ingest.read_extract_lines(spark, src)
    for spec in FEEDS:
        body = extracts.feed_lines(lines, spec).count()
        assert sum(out[spec.table]) == body
        assert out[spec.table][0] == extracts.parse_feed(lines, spec).count()


def test_csv_feeds_land_in_bronze(spark, tmp_path):
    # Made-up extract files in the feeds' column order.
    files = {
        "source_crm/cust_info.csv": "cst_id,cst_key,a,b,c,d,e\n1, CK1,\"Ann\",,S,F,2024-01-02\n",
        "source_crm/prd_info.csv": "h\n10,AA-BB-P-1,Frame,5,R,2020-01-01,\n",
        "source_crm/sales_details.csv": "h\nSO1,P-1,1,20240105,20240107,20240110,10,3,30\n",
        "source_erp/CUST_AZ12.csv": "h\nNASCK1,1980-05-05,Male\n",
        "source_erp/LOC_A101.csv": "h\nCK-1,US\n",
        "source_erp/PX_CAT_G1V2.csv": "h\nAA_BB,Parts,Frames,Yes\n",
    }
    root = tmp_path / "extracts"
    for rel, text in files.items():
        (root / rel).parent.mkdir(parents=True, exist_ok=True)
        (root / rel).write_text(text)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r.table_name: r.rows_loaded for r in ingest.load_csv_feeds(spark, str(root), wh).collect()}
    assert counts == {f.table: 1 for f in FEEDS}
    row = wh.read("bronze", "crm_cust_info").first()
    assert (row.cst_key, row.cst_firstname, row.cst_lastname) == (" CK1", '"Ann"', None)
    assert wh.load_audit().count() == 6


def test_customer_merge_survives_a_stop_before_its_commit(spark, fresh_warehouse, monkeypatch):
    src = data_dir("sf0.001")
    wh = Warehouse.for_source(spark, src)
    lines = ingest.read_extract_lines(spark, src)
    incremental.upsert_customers(spark, src, lines.limit(0), wh)
    before = _sorted_rows(wh.read("silver", "crm_cust_info"))

    def stop(changes):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "commit", stop)
        with pytest.raises(RuntimeError):
            incremental.upsert_customers(spark, src, lines, wh)
    assert _sorted_rows(wh.read("silver", "crm_cust_info")) == before
    merged = _sorted_rows(incremental.upsert_customers(spark, src, lines, wh))
    drops = extracts.parse_feed(lines, FEEDS[0]).select(*FEEDS[0].columns)
    from starwright.plans import silver

    assert merged == _sorted_rows(silver.silver_cust_info(Inputs(spark, src).bronze("crm_cust_info").unionByName(drops)))


def test_customer_merge_takes_updates_and_new_ids(spark):
    # Made-up customer rows: one update with a newer date, one new id.
    from starwright.plans import silver

    known = spark.createDataFrame([(1, "K1", "Ann", "Old", "S", "F", dt.date(2024, 1, 1))], FEEDS[0].schema)
    drops = [
        (1, "K1", "Ann", "New", "M", "F", dt.date(2025, 1, 1)),
        (2, "K2", "Bo", "Ray", "S", "M", dt.date(2025, 1, 2)),
    ]
    merged = incremental.merge_customers(silver.silver_cust_info(known), spark.createDataFrame(drops, FEEDS[0].schema))
    assert sorted((r.cst_id, r.cst_lastname) for r in merged.collect()) == [(1, "New"), (2, "Ray")]


def test_streams_resume_across_arrivals(spark, tmp_path):
    src = data_dir("sf0.001")
    raw = Inputs(spark, src).bronze("crm_sales_details")
    inbox = str(tmp_path / "inbox")
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    # Repeat some lines of the first part in the last one, far apart.
    parts[3] = parts[3].unionByName(parts[0].limit(25))
    sinks = {k: str(tmp_path / k) for k in ("silver", "totals", "distinct")}
    checkpoints = {k: str(tmp_path / f"ckpt_{k}") for k in sinks}

    def run_all():
        stream = sales_streams.sales_stream(spark, inbox, files_per_batch=1)
        sales_streams.append_to_files(
            sales_streams.clean_sales_stream(stream), sinks["silver"], checkpoints["silver"]
        ).awaitTermination()
        sales_streams.replace_each_batch(
            sales_streams.daily_sales_totals(sales_streams.clean_sales_stream(stream)), sinks["totals"], checkpoints["totals"]
        ).awaitTermination()
        sales_streams.append_to_files(
            sales_streams.distinct_raw_lines(stream), sinks["distinct"], checkpoints["distinct"]
        ).awaitTermination()

    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")
    # Files must sit directly in the watched folder.
    def flatten():
        for f in glob.glob(f"{inbox}/part*/*.parquet"):
            shutil.move(f, f"{inbox}/{os.path.basename(os.path.dirname(f))}-{os.path.basename(f)}")

    flatten()
    run_all()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")
    flatten()
    run_all()
    run_all()

    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    from starwright.plans import silver

    expected_silver = silver.silver_sales_details(everything)
    assert _sorted_rows(spark.read.parquet(sinks["silver"])) == _sorted_rows(expected_silver)
    expected_totals = (
        expected_silver.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(F.count("*").alias("line_count"), F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"))
    )
    assert _sorted_rows(spark.read.parquet(sinks["totals"]).select("order_date", "line_count", "total_sales", "total_quantity")) == _sorted_rows(
        expected_totals
    )
    assert _sorted_rows(spark.read.parquet(sinks["distinct"])) == _sorted_rows(everything.distinct())


def test_malformed_csv_keeps_previous_bronze_table(spark, tmp_path):
    # Made-up extract files; the second drop has text in an int column.
    root = tmp_path / "extracts"
    good = {
        "source_crm/cust_info.csv": "h\n1,CK1,Ann,Lee,S,F,2024-01-02\n",
        "source_crm/prd_info.csv": "h\n10,AA-BB-P-1,Frame,5,R,2020-01-01,\n",
        "source_crm/sales_details.csv": "h\nSO1,P-1,1,20240105,20240107,20240110,10,3,30\n",
        "source_erp/CUST_AZ12.csv": "h\nNASCK1,1980-05-05,Male\n",
        "source_erp/LOC_A101.csv": "h\nCK-1,US\n",
        "source_erp/PX_CAT_G1V2.csv": "h\nAA_BB,Parts,Frames,Yes\n",
    }
    for rel, text in good.items():
        (root / rel).parent.mkdir(parents=True, exist_ok=True)
        (root / rel).write_text(text)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest.load_csv_feeds(spark, str(root), wh)
    (root / "source_crm/cust_info.csv").write_text("h\nx,CK2,Bo,Ray,S,M,2024-01-03\n")
    with pytest.raises(Exception):
        ingest.load_csv_feeds(spark, str(root), wh)
    assert [r.cst_key for r in wh.read("bronze", "crm_cust_info").collect()] == ["CK1"]


def test_an_empty_table_replaces_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace(spark.createDataFrame([(1,)], "v int"), "silver", "t")
    earlier = wh.read("silver", "t")
    assert wh.replace(spark.createDataFrame([], "v int, w string"), "silver", "t") == 0
    assert wh.read("silver", "t").columns == ["v", "w"] and wh.read("silver", "t").count() == 0
    assert spark.table("silver.t").count() == 0
    # A result that was returned before stays readable.
    assert earlier.count() == 1


def test_several_tables_switch_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = lambda v: spark.createDataFrame([(v,)], "v int")
    wh.commit(wh.write(rows(1), "silver", "a") | wh.write(rows(1), "silver", "b"))
    change = wh.write(rows(2), "silver", "a")
    assert [wh.read("silver", t).first().v for t in "ab"] == [1, 1]
    wh.commit(change | wh.write(rows(2), "silver", "b"))
    assert [wh.read("silver", t).first().v for t in "ab"] == [2, 2]


def test_overlapping_loads_keep_all_rows(spark, tmp_path):
    wh, other = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "wh"))
    rows = lambda part, *values: spark.createDataFrame([(v, part) for v in values], "v int, part string")
    wh.replace(rows("", 1, 2).drop("part"), "silver", "t")
    # Both write before either is entered; then the first file comes again.
    one, two = wh.write_parts(rows("drop/a.csv", 3, 4), "silver", "t"), other.write_parts(rows("drop b", 5), "silver", "t")
    assert other.commit(two) and wh.commit(one)
    other.commit(other.write_parts(rows("drop/a.csv", 3, 4), "silver", "t"))
    assert sorted(r.v for r in spark.table("silver.t").collect()) == [1, 2, 3, 4, 5]
    assert wh.tables()["silver.t"]["rows"] == 5 and set(wh.parts("silver", "t")) == {"drop/a.csv", "drop b"}
    assert not wh.replace(rows("").drop("part"), "silver", "t") and wh.read("silver", "t").count() == 0


def test_the_second_of_two_key_runs_fails(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ids = lambda *own: spark.createDataFrame([("customer", i, "") for i in own], "entity string, source_id int, delivery string")
    surrogates.assign_keys(wh, ids(1))
    write = wh.write_parts

    def meanwhile(*args):
        monkeypatch.setattr(wh, "write_parts", write)
        change = write(*args)
        surrogates.assign_keys(wh, ids(5))
        return change

    monkeypatch.setattr(wh, "write_parts", meanwhile)
    with pytest.raises(RuntimeError):
        surrogates.assign_keys(wh, ids(7))
    keys = {r.source_id: r.surrogate_key for r in surrogates.assign_keys(wh, ids(1, 5, 7)).collect()}
    assert keys == {1: 1, 5: 2, 7: 3}


def test_each_table_has_its_own_load_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    slow = F.udf(lambda v: time.sleep(1.5) or v, "long")
    fast = wh.write(spark.range(1), "bronze", "fast")
    wh.commit(fast | wh.write(spark.range(1).select(slow("id")), "bronze", "slow"))
    audit = {r.table_name: r for r in wh.load_audit().collect()}
    assert audit["slow"].seconds >= 1.5 and audit["slow"].seconds > audit["fast"].seconds
    assert audit["slow"].started_at > audit["fast"].started_at


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drops_reach_the_fact(spark, fresh_warehouse, folder):
    src = data_dir(folder)
    lines, wh = ingest.read_extract_lines(spark, src), incremental.delivered_warehouse(spark, src)
    assert _sorted_rows(incremental.extracts_to_gold(spark, src, lines.limit(0), wh)) == _sorted_rows(refresh.publish_fact_sales(spark, src))
    # All files at once, and in two runs, of which the second brings the earlier files.
    everything = _sorted_rows(incremental.extracts_to_gold(spark, src, lines, wh))
    loads = len(wh.loads())
    assert _sorted_rows(incremental.run_extracts_to_gold(spark, src)) == everything and len(wh.loads()) == loads
    again = Warehouse(spark, f"{fresh_warehouse}/again")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    late = F.col("file_name") > files[len(files) // 2]
    incremental.extracts_to_gold(spark, src, lines.where(late), again)
    assert _sorted_rows(incremental.extracts_to_gold(spark, src, lines.where(~late), again)) == everything

    # The silver tables in one step from all rows.
    bronze, as_of = Inputs(spark, src), dt.date(2026, 1, 1)
    for table, key in incremental.UNDATED.items():
        spec = [f for f in FEEDS if f.table == table][0]
        rows = bronze.bronze(table).withColumn("delivery", F.lit("")).unionByName(
            extracts.parse_feed(lines, spec).withColumnRenamed("file_name", "delivery").drop("line_no")
        )
        cleaned = refresh.SILVER_BUILDERS[table](rows, as_of, keep=["delivery"]).collect()
        newest = {}
        for r in cleaned:
            if r[key] is not None:
                k = r[key].rstrip(" ").upper()
                newest[k] = max(newest.get(k, ""), r.delivery)
        expected = [tuple(r)[:-1] for r in cleaned if r[key] is None or r.delivery == newest[r[key].rstrip(" ").upper()]]
        assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in wh.read("silver", table).collect())
    full = gold.fact_sales(wh.read("silver", "crm_sales_details"), wh.read("gold", "dim_product"), wh.read("gold", "dim_customers"))
    assert _sorted_rows(full) == everything


def test_new_sales_alone_are_added_to_the_fact(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    wh = incremental.delivered_warehouse(spark, src)
    before = incremental.run_extracts_to_gold(spark, src).count()
    folder, lines = wh.tables()["gold.fact_sales"]["folder"], ingest.read_extract_lines(spark, src)
    # A made-up file with one sale.
    sale = [("drop_999/source_crm/sales_details.csv", i, t) for i, t in ((1, "h"), (2, "SO9,P-1,1,20260105,,,10,3,30"))]
    more = lines.unionByName(spark.createDataFrame(sale, "file_name string, line_no long, line string"))
    assert incremental.extracts_to_gold(spark, src, more, wh).count() == before + 1
    assert wh.tables()["gold.fact_sales"]["folder"] == folder
    assert wh.load_audit().where("layer = 'gold' AND table_name = 'fact_sales'").orderBy(F.desc("started_at")).first().row_count == 1


def test_sales_lines_are_joined_once_for_fact_and_flat_table(spark, fresh_warehouse, monkeypatch):
    src = data_dir("odd")
    alone = _sorted_rows(refresh.publish_fact_sales(spark, src))

    def joined_again(*args, **kwargs):
        raise AssertionError("the fact's rows are in the flat table")

    monkeypatch.setattr(gold, "fact_sales", joined_again)
    lines = ingest.read_extract_lines(spark, src)
    assert _sorted_rows(incremental.extracts_to_gold(spark, src, lines.limit(0), incremental.delivered_warehouse(spark, src))) == alone
    incremental.run_extracts_to_gold(spark, src)


def test_complete_extracts_build_the_warehouse(spark, fresh_warehouse):
    src = data_dir("odd")
    fact = _sorted_rows(ingest.run_csv_to_gold(spark, src))
    lines = spark.read.parquet(f"{src}/csv_extracts.parquet")
    sales = extracts.parse_feed(lines, [f for f in FEEDS if f.table == "crm_sales_details"][0])
    assert len(fact) >= sales.count() > 0
    assert _sorted_rows(ingest.run_csv_to_gold(spark, src)) == fact
    wh = Warehouse(spark, f"{fresh_warehouse}/no-products")
    alone = ingest.lines_to_gold(lines.where("file_name NOT LIKE '%/prd_info.csv'"), wh, src)
    assert alone.count() >= sales.count() and alone.where("product_key IS NOT NULL").isEmpty()


def test_loads_without_lines_or_refusals(spark, fresh_warehouse):
    """Made-up lines: a dirty load, a clean one, then one without any line."""
    wh = Warehouse(spark, fresh_warehouse)
    name = "drop_1/source_erp/LOC_A101.csv"
    lines = lambda *texts: spark.createDataFrame([(name, i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no long, line string")
    load = lambda df: {r.table_name: (r.rows_loaded, r.rows_rejected) for r in ingest.bronze_load(df, wh).collect()}["erp_loc_a101"]
    assert load(lines("h", "CK-1,US", "one field")) == (1, 1)
    assert load(lines("h", "CK-2,US", "CK-3,DE")) == (2, 0)
    assert load(lines()) == (0, 0)


def test_changing_as_of_dates_rebuild_silver(spark, fresh_warehouse):
    src, table = data_dir("sf0.001"), "silver.erp_cust_az12"
    wh = Warehouse.for_source(spark, src)
    births = lambda year: refresh.refresh(spark, src, [table], dt.date(year, 1, 1), wh) and wh.read(*table.split(".")).where("bdate IS NOT NULL").count()
    first, early = births(2026), births(2000)
    assert early < first == births(2026)


def test_names_follow_the_refreshed_source(spark, fresh_warehouse):
    a, b = data_dir("sf0.001"), data_dir("odd")
    counts = [(refresh.refresh(spark, s)["gold.fact_sales"], spark.table("gold.fact_sales").count()) for s in (a, b, a)]
    assert all(n == named for n, named in counts) and counts[0] == counts[2]


def test_product_versions_close_in_any_order_of_drops(spark, fresh_warehouse, tmp_path):
    # Made-up versions of one product; the middle one arrives last.
    src, spec = str(tmp_path / "bronze"), [f for f in FEEDS if f.table == "crm_prd_info"][0]
    known = [(1, "AA-BB-P-1", "Frame", 5, "R", dt.date(2020, 1, 1), None), (2, "AA-BB-P-2", "Fork", 5, "R", None, None)]
    spark.createDataFrame(known, spec.schema).write.parquet(f"{src}/crm_prd_info.parquet")

    def merge(*drops):
        lines = [(f"{d}/source_crm/prd_info.csv", 2, f"3,AA-BB-p-1 ,Frame,6,R,{start},") for d, start in drops]
        lines = spark.createDataFrame(lines, "file_name string, line_no int, line string")
        wh = Warehouse.for_source(spark, src)
        return sorted((r.prd_key, str(r.prd_start_dt), str(r.prd_end_dt)) for r in incremental.merge_product_drops(spark, src, lines, wh).collect())

    first = merge(("drop_2", "2024-01-01"))
    assert first == [("P-1", "2020-01-01", "2023-12-31"), ("P-2", "None", "None"), ("p-1 ", "2024-01-01", "None")]
    expected = [
        ("P-1", "2020-01-01", "2021-12-31"),
        ("P-2", "None", "None"),
        ("p-1 ", "2022-01-01", "2023-12-31"),
        ("p-1 ", "2024-01-01", "None"),
    ]
    assert merge(("drop_1", "2022-01-01")) == expected == merge(("drop_1", "2022-01-01"), ("drop_2", "2024-01-01"))


def test_reports_leave_merged_customers_alone(spark, fresh_warehouse):
    src = data_dir("sf0.001")
    merged = incremental.run_customers_upsert(spark, src).count()
    refresh.refresh_warehouse(spark, src)
    assert incremental.delivered_warehouse(spark, src).read("silver", "crm_cust_info").count() == merged


def test_csv_files_to_the_star_schema(spark, fresh_warehouse, tmp_path):
    # Made-up extract files of one customer, product and sale.
    files = {
        "source_crm/cust_info.csv": "h\n1,CK1,Ann,Lee,S,F,2024-01-02\n",
        "source_crm/prd_info.csv": "h\n10,AA-BB-P-1,Frame,5,R,2020-01-01,\n",
        "source_crm/sales_details.csv": "h\nSO1,P-1,1,20240105,20240107,20240110,10,3,30\n",
        "source_erp/CUST_AZ12.csv": "h\nNASCK1,1980-05-05,Male\n",
        "source_erp/LOC_A101.csv": "h\nCK-1,US\n",
        "source_erp/PX_CAT_G1V2.csv": "h\nAA_BB,Parts,Frames,Yes\n",
    }
    for rel, text in files.items():
        (tmp_path / rel).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / rel).write_text(text)
    assert {r.row_count for r in ingest.csv_to_gold(spark, str(tmp_path)).collect()} == {1}
    sale = spark.table("gold.fact_sales").first()
    assert (sale.sls_ord_num, sale.product_key, sale.customer_id, sale.sls_price) == ("SO1", 1, 1, 30)
    assert spark.table("gold.flat_sales").first().country == "United States"


def test_a_stream_may_start_with_one_feed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [("d/source_erp/LOC_A101.csv", 1, "h"), ("d/source_erp/LOC_A101.csv", 2, "CK-1,US")]
    extract_streams.write_batch(wh, spark.createDataFrame(rows, extract_streams.LINE_SCHEMA), 0)
    assert [tuple(r) for r in extract_streams.file_counts(wh).collect()] == [("d/source_erp/LOC_A101.csv", 1, 0)]


def test_surrogate_keys_last(spark, tmp_path):
    # Made-up ids by first delivery; a later run brings one new and one earlier id.
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ids = lambda *rows: spark.createDataFrame(rows, "entity string, source_id int, delivery string")
    keys = lambda df: {(r.entity, r.source_id): r.surrogate_key for r in surrogates.assign_keys(wh, df).collect()}
    first = [("customer", 9, ""), ("customer", 3, "drop_2"), ("customer", 5, "drop_1"), ("product", 7, "")]
    expected = {("customer", 9): 1, ("customer", 5): 2, ("customer", 3): 3, ("product", 7): 1}
    assert keys(ids(*first)) == expected == keys(ids(*first))
    assert keys(ids(*first, ("customer", 1, "drop_3"), ("product", 2, "drop_0"))) == expected | {("customer", 1): 4, ("product", 2): 2}


def test_surrogate_keys_of_all_deliveries(spark, fresh_warehouse):
    src = data_dir("odd")
    got = sorted(map(tuple, surrogates.run_lasting_surrogate_keys(spark, src).collect()))
    assert got == sorted(map(tuple, surrogates.run_lasting_surrogate_keys(spark, src).collect()))
    lines, seen = ingest.read_extract_lines(spark, src), {}
    for entity, table, column in (("customer", "crm_cust_info", "cst_id"), ("product", "crm_prd_info", "prd_id")):
        spec = [f for f in FEEDS if f.table == table][0]
        rows = [("", r) for r in Inputs(spark, src).bronze(table).collect()]
        rows += [(r.file_name, r) for r in extracts.parse_feed(lines, spec).collect()]
        for delivery, r in rows:
            if r[column] is not None and (entity == "product" or (r.cst_create_date and r.cst_create_date >= dt.date(1753, 1, 1))):
                seen[entity, r[column]] = min(delivery, seen.get((entity, r[column]), delivery))
    expected = []
    for entity in ("customer", "product"):
        order = sorted((d, i) for (e, i), d in seen.items() if e == entity)
        expected += [(entity, i, k) for k, (_, i) in enumerate(order, 1)]
    assert got == sorted(expected)
