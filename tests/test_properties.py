"""Properties of the operators, checked against brute-force versions on
small rows the tests build (odd rows included)."""

import datetime as dt
import random
from collections import Counter

import pytest
from compare import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.functions import parse
from starwright.operators import dedup, joins, keys, quality, ranking
from starwright.operators.forecast import linear_trend_forecast
from starwright.plans import checks, gold, history, ingest, reports
from starwright.plans.inputs import Inputs
from starwright.sources import extracts


def _rand_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.choice([None, 1, 2, 2, 3, 5, 8])
        b = rnd.choice([None, "x", "y", "z", "x "])
        rows.append((a, b, rnd.randint(0, 3)))
    return rows


def test_dense_sequence_equals_global_numbering(spark):
    df = spark.createDataFrame(_rand_rows(500), "a int, b string, c int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    for parts in (1, 3, 16):
        got = keys.dense_sequence(df, order, "k", partitions=parts)
        ref = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
        g = sorted((r.k, r.a, r.b, r.c) for r in got.collect())
        e = sorted((r.k, r.a, r.b, r.c) for r in ref.collect())
        assert g == e
        assert [r.k for r in got.orderBy("k").collect()] == list(range(1, 501))


def test_surplus_occurrences_with_small_chunks(spark):
    df = spark.createDataFrame(_rand_rows(300), "a int, b string, c int")
    counts = df.groupBy(F.col("a").alias("a")).agg(F.count(F.lit(1)).alias("n"))
    got = [tuple(r) for r in dedup.expand_ordinals(counts, ["a"], "n", chunk=7).collect()]
    expected = []
    for r in counts.collect():
        expected += [(r.a, i) for i in range(2, r.n + 1)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_latest_per_key_prefers_dated_rows(spark):
    rows = [(1, None, "a"), (1, dt.date(2020, 1, 1), "b"), (2, None, "c"), (None, dt.date(2021, 1, 1), "d")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    got = {r.k: r.v for r in dedup.latest_per_key(df, "k", "d").collect()}
    assert got == {1: "b", 2: "c"}


def test_salted_join_equals_broadcast_join(spark):
    rnd = random.Random(3)
    fact = spark.createDataFrame([(rnd.choice([1, 1, 1, 1, 2, 3, None, 9]), i) for i in range(400)], "k int, i int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "n")], "k int, label string")
    b = joins.dimension_join(fact, dim, F.col("k"), F.col("k"), ["label"], broadcast=True)
    s = joins.dimension_join(fact, dim, F.col("k"), F.col("k"), ["label"], broadcast=False, hot_share=0.1, salts=5)
    assert sorted(map(tuple, b.select("i", "label").collect()), key=str) == sorted(
        map(tuple, s.select("i", "label").collect()), key=str
    )
    assert s.count() == b.count()


def test_keys_with_many_rows_are_salted_whatever_their_share(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_ROWS_PER_TASK", 10)
    fact = spark.createDataFrame([(1,)] * 95 + [(2,)] * 30 + [(3,)] * 5 + [(None,)] * 50, "k int")
    hot = joins.hot_keys(fact, "k", share=0.9, salts=4)
    assert {r["__hot"]: r["__salts"] for r in hot.collect()} == {1: 10, 2: 4}
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, label string")
    joined = joins.dimension_join(fact, dim, F.col("k"), F.col("k"), ["label"], broadcast=False, hot_share=0.9, salts=4)
    counts = {(r["k"], r["label"]): r["count"] for r in joined.groupBy("k", "label").count().collect()}
    assert counts == {(1, "a"): 95, (2, "b"): 30, (2, "c"): 30, (3, None): 5, (None, None): 50}


def test_equal_groups_matches_ntile(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(53)], "id int, v int")
    got = ranking.equal_groups(df, [F.col("v").asc(), F.col("id").asc()], 5, "g")
    ref = df.withColumn("g", F.ntile(5).over(Window.orderBy("v", "id")))
    assert sorted(map(tuple, got.select("id", "g").collect())) == sorted(map(tuple, ref.select("id", "g").collect()))


def test_every_extract_line_lands_once(spark):
    lines = ingest.read_extract_lines(spark, data_dir("sf0.01"))
    body = lines.where(F.col("line_no") != 1).select("file_name", "line_no")
    kept = None
    for spec in extracts.FEEDS:
        part = extracts.parse_feed(lines, spec).select("file_name", "line_no")
        kept = part if kept is None else kept.unionByName(part)
    rejected = extracts.extract_rejects(lines).select("file_name", "line_no")
    placed = kept.unionByName(rejected)
    assert placed.count() == body.count()
    assert placed.distinct().count() == body.count()
    assert placed.join(body, ["file_name", "line_no"], "left_anti").count() == 0


def test_approximate_reports_within_bounds(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    fact = inp.gold("fact_sales")
    exact = {r.month: r.active_customers for r in reports.monthly_active_customers(fact).collect()}
    approx = {r.month: r.approx_customers for r in reports.approx_distinct_customers_by_month(fact).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    f = fact.where(F.col("customer_id").isNotNull())
    n = f.count()
    true_share = {r.customer_id: r.c / n for r in f.groupBy("customer_id").agg(F.count("*").alias("c")).collect()}
    heavy = {r.customer_id: r.share for r in reports.approx_heavy_customers(fact).collect()}
    assert {c for c, s in true_share.items() if s >= 0.01} <= set(heavy)
    assert all(true_share[c] >= 0.009 and abs(true_share[c] - s) <= 0.001 for c, s in heavy.items())

    flat = inp.flat_sales()
    q = {r.category: (r.line_count, r.p50, r.p90) for r in reports.approx_sales_quantiles_by_category(flat).collect()}
    values = {}
    for r in flat.select("category", "sls_sales").collect():
        values.setdefault(r.category, []).append(r.sls_sales)
    for cat, (count, p50, p90) in q.items():
        vals = sorted(values[cat])
        assert count == len(vals)
        for p, target in ((p50, 0.5), (p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert any(abs(rk - target * len(vals)) <= 0.01 * len(vals) + 1 for rk in ranks)


def test_sample_is_reproducible_and_sized(spark):
    sales = Inputs(spark, data_dir("sf0.01")).silver("crm_sales_details")
    a = reports.sampled_sales_lines(sales, 0.01, seed=11)
    b = reports.sampled_sales_lines(sales, 0.01, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    n = sales.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5


def test_linear_trend_recovers_a_line(spark):
    df = spark.createDataFrame([("a", t, 5.0 + 2.0 * t) for t in range(10)] + [("b", 0, 7.0)], "k string, t int, y double")
    got = {(r.k, r.t): r.forecast for r in linear_trend_forecast(df, ["k"], "t", "y", [10, 11]).collect()}
    assert abs(got[("a", 10)] - 25.0) < 1e-9 and abs(got[("a", 11)] - 27.0) < 1e-9
    assert got[("b", 10)] == 7.0


def test_top_customers_per_country_matches_brute_force(spark):
    rows = [("X", 1, 5), ("X", 2, 9), ("X", 3, 9), ("Y", 4, 1), (None, 5, 3), ("X", 6, 1), ("X", 7, 2), ("X", 8, 0)]
    flat = spark.createDataFrame(rows, "country string, customer_id int, sls_sales int")
    got = sorted((r.country or "", r.rank, r.customer_id) for r in reports.top_customers_per_country(flat).collect())
    assert got == [("", 1, 5), ("X", 1, 2), ("X", 2, 3), ("X", 3, 1), ("X", 4, 7), ("X", 5, 6), ("Y", 1, 4)]


def test_segment_profile_covers_every_customer(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    fact = inp.gold("fact_sales")
    profile = reports.customer_segment_profile(fact, inp.as_of).collect()
    assert sum(r.customer_count for r in profile) == reports.rfm_features(fact, inp.as_of).count()
    assert {r.segment for r in profile} <= {0, 1, 2, 3}


def test_load_audit_matches_refresh_counts(spark):
    from starwright.plans import refresh

    src = data_dir("sf0.001")
    counts = {(r.layer, r.table_name): r.row_count for r in refresh.refresh_warehouse(spark, src).collect()}
    audit = {(r.layer, r.table_name): r.row_count for r in refresh.run_load_audit(spark, src).collect()}
    assert {k: audit.get(k) for k in counts} == counts


def test_sequence_within_groups_matches_row_number(spark):
    rows = [(g, i % 5, i) for i, g in enumerate([None, "a", "a", "b"] * 40 + ["hot"] * 200)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    order = [F.col("v").asc(), F.col("i").asc()]
    got = keys.sequence_within_groups(df, ["g"], order, "n", partitions=7)
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("i", "n").collect())) == sorted(map(tuple, ref.select("i", "n").collect()))


def test_sampled_sales_lines_job(spark):
    src = data_dir("sf0.01")
    a = reports.run_sampled_sales_lines(spark, src)
    b = reports.run_sampled_sales_lines(spark, src)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    silver_rows = Inputs(spark, src).silver("crm_sales_details")
    n = silver_rows.count()
    assert abs(len(rows_a) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    assert a.exceptAll(silver_rows).count() == 0


def test_monthly_forecast_covers_the_next_months(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    flat = inp.flat_sales()
    out = reports.monthly_sales_forecast(flat, horizon_months=3).collect()
    last = flat.where(F.col("sls_order_dt").isNotNull()).select(F.max(F.trunc("sls_order_dt", "month"))).first()[0]
    categories = {r[0] for r in flat.where(F.col("sls_order_dt").isNotNull()).select("category").distinct().collect()}
    assert {r.category for r in out} == categories
    months = sorted({r.month for r in out})
    assert len(months) == 3 and months[0] > last
    assert all(r.forecast_sales >= 0 for r in out)


def test_monthly_forecast_held_out_accuracy(spark):
    flat = Inputs(spark, data_dir("sf0.01")).flat_sales().where(F.col("sls_order_dt").isNotNull())
    last = flat.select(F.max(F.trunc("sls_order_dt", "month"))).first()[0]
    cutoff = F.add_months(F.lit(last), -2)
    history = flat.where(F.trunc("sls_order_dt", "month") < cutoff)
    held_out = flat.where(F.trunc("sls_order_dt", "month") >= cutoff)
    forecast = {(r.category, r.month): r.forecast_sales for r in reports.monthly_sales_forecast(history, 3).collect()}
    actual = {
        (r.category, r.month): r.total
        for r in held_out.groupBy("category", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum("sls_sales").alias("total"))
        .collect()
    }
    monthly = history.groupBy("category", F.trunc("sls_order_dt", "month").alias("month")).agg(F.sum("sls_sales").alias("s"))
    mean = {r.category: r.m for r in monthly.groupBy("category").agg(F.avg("s").alias("m")).collect()}
    keys = [k for k in actual if k in forecast]
    assert len(keys) >= len(mean)
    err_model = sum(abs(forecast[k] - actual[k]) for k in keys) / len(keys)
    err_mean = sum(abs(mean[k[0]] - actual[k]) for k in keys) / len(keys)
    assert err_model <= 1.5 * err_mean


def test_customer_latest_preview_picks_a_newest_row(spark):
    from starwright.plans import checks

    raw = Inputs(spark, data_dir("odd")).bronze("crm_cust_info")
    rows = [tuple(r) for r in raw.collect()]
    picked = [tuple(r) for r in checks.customer_latest_preview(raw).collect()]
    ids = [r[0] for r in picked]
    assert sorted(ids) == sorted({r[0] for r in rows if r[0] is not None})
    by_id = {}
    for r in rows:
        if r[0] is not None:
            by_id.setdefault(r[0], []).append(r)
    for p in picked:
        candidates = by_id[p[0]]
        dated = [r[6] for r in candidates if r[6] is not None]
        newest = max(dated) if dated else None
        assert p in candidates and p[6] == newest


def test_numbering_splits_a_group_of_copies(spark):
    # A third of the rows are copies of one row.
    rows = [(1, "same")] * 300 + [(i, f"v{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc(), F.col("b").asc()]
    got = keys.dense_sequence(df, order, "k", partitions=6)
    assert sorted(r.k for r in got.collect()) == list(range(1, 901))
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("k", "a", "b").collect())) == sorted(map(tuple, ref.select("k", "a", "b").collect()))
    copies = spark.createDataFrame([(7, "x")] * 200 + [(8, "y")] * 10, "k int, v string")
    dim = spark.createDataFrame([(7, "seven"), (8, "eight")], "k int, label string")
    salted = joins.dimension_join(copies, dim, F.col("k"), F.col("k"), ["label"], broadcast=False, hot_share=0.1, salts=4)
    assert sorted((r.k, r.label) for r in salted.collect()) == sorted([(7, "seven")] * 200 + [(8, "eight")] * 10)


def test_product_cost_history(spark):
    # Made-up versions: a repeat, an unchanged cost and a start from 0.
    rows = [
        (1, "P", "2020-01-01", "2020-12-31", 0),
        (2, "P", "2021-01-01", "2021-12-31", 5),
        (2, "P", "2021-01-01", "2021-12-31", 5),
        (3, "P", "2022-01-01", None, 5),
        (4, "P", "2023-01-01", None, 4),
        (5, "Q", "2020-01-01", None, 9),
        (6, None, "2020-01-01", None, 1),
        (7, "", "2021-01-01", None, 2),
    ]
    products = spark.createDataFrame(rows, "prd_id int, prd_key string, start string, end string, prd_cost int").selectExpr(
        "prd_id", "prd_key", "date(start) prd_start_dt", "date(end) prd_end_dt", "prd_cost"
    )
    got = history.product_cost_history(products).orderBy("prd_id").collect()
    assert [(r.product_number, r.prd_id, r.previous_cost, r.cost_change, r.change_ratio) for r in got] == [
        ("P", 2, 0, 5, None),
        ("P", 4, 5, -1, -0.2),
    ]


def test_segments_read_the_fact_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i % 40, f"SO{i}", dt.date(2025, 1, 1 + i % 28), i, 1) for i in range(200)]
    fact = spark.createDataFrame(rows, "customer_id int, sls_ord_num string, sls_order_dt date, sls_sales int, sls_quantity int")
    segments = reports.customer_segments_kmeans(fact.mapInArrow(counted, fact.schema), dt.date(2026, 1, 1))
    assert segments.count() == 40 and read.value == 200


def test_segment_sales_add_up(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    fact = inp.gold("fact_sales").where("customer_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    total = lambda df: {
        r[0]: tuple(r[1:]) for r in df.groupBy("month").agg(F.sum("line_count"), F.sum("total_sales"), F.sum("customer_count")).collect()
    }
    months = fact.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count("*").alias("line_count"), F.sum("sls_sales").alias("total_sales"), F.countDistinct("customer_id").alias("customer_count")
    )
    assert total(reports.sales_by_customer_segment(fact, inp.as_of)) == total(months)


def test_numbers_and_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12\n", "2024-01-02\n", "2024011\n")], "n string, d string, s string")
    got = df.select(parse.parse_extract_int("n"), parse.parse_extract_date("d"), parse.parse_sales_date("s")).first()
    assert tuple(got) == (None, None, None)


def test_orphan_locations_without_customers_leave_nulls_out(spark):
    locations = spark.createDataFrame([("CK-1",), (None,)], "cid string")
    none = spark.createDataFrame([], "cst_key string")
    assert [r[0] for r in checks.orphan_location_keys(locations, none).collect()] == ["CK1"]


def test_a_future_order_does_not_move_the_forecast(spark):
    flat = [("A", dt.date(2025, m, 1), 10) for m in range(1, 13)] + [("A", dt.date(2099, 1, 1), 1)]
    df = spark.createDataFrame(flat, "category string, sls_order_dt date, sls_sales int")
    got = reports.monthly_sales_forecast(df, as_of=dt.date(2026, 1, 1)).orderBy("month").collect()
    assert [(str(r.month), round(r.forecast_sales)) for r in got] == [("2026-01-01", 10), ("2026-02-01", 10), ("2026-03-01", 10)]


def test_rows_of_a_hot_key_are_spread(spark):
    # One id holds a third of the rows, all on its newest date but a few.
    rows = [(i if i % 3 else 0, dt.date(2024, 1, 1 + i % 2 * (i % 3 > 0)), i) for i in range(3_000)]
    rows += [(0, dt.date(2023, 5, 5), -1), (None, dt.date(2024, 1, 1), -2), (7, None, -3)]
    df = spark.createDataFrame(rows, "id int, day date, v int").repartition(4)
    newest = {}
    for key, day, _ in rows:
        if key is not None and day:
            newest[key] = max(day, newest.get(key, day))
    expected = sorted(r for r in rows if r[0] is not None and r[1] == newest[r[0]])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for key_rows in (100, 10_000):
            kept = dedup.latest_with_ties(df, "id", "day", key_rows=key_rows)
            assert sorted(map(tuple, kept.collect())) == expected
            tasks = kept.where("id = 0").select(F.spark_partition_id()).distinct().count()
            assert (tasks > 4) == (key_rows == 100)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_hot_keys_of_two_dimensions_are_found_together(spark):
    """Made-up sales in which one product and one customer hold most lines."""
    lines = [("hot" if i % 3 else f"p{i}", 7 if i % 2 else i, i) for i in range(300)] + [(None, None, 300), (None, 7, 301)]
    fact = spark.createDataFrame(lines, "p string, c int, line int")
    products, customers = joins.hot_keys_together(fact, [F.col("p"), F.col("c")], share=0.1, salts=4)
    assert [tuple(r) for r in products.collect()] == [("hot", 4)]
    assert [tuple(r) for r in customers.collect()] == [(7, 4)]

    names = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("p0", "c")], "k string, product string")
    people = spark.createDataFrame([(7, "x"), (8, "y"), (None, "z")], "k int, customer string")
    dimensions = [joins.Dimension(names, F.col("p"), F.col("k"), ["product"]), joins.Dimension(people, F.col("c"), F.col("k"), ["customer"])]
    key = lambda r: [str(v) for v in r]
    small, large = (sorted(joins.star_join(fact, dimensions, broadcast=b).collect(), key=key) for b in (True, False))
    assert small == large and len(large) == 302 + 200


def test_customers_are_partitioned_once_for_both_joins(spark):
    customers = spark.createDataFrame([(1, "AW1"), (2, None), (3, "aw3 ")], "cst_id int, cst_key string")
    demographics = spark.createDataFrame([("aw1", None, "Male"), ("AW3", None, "Female"), (None, None, "Male")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("AW1", "France"), ("AW1", "Spain")], "cid string, cntry string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = gold.enrich_customers(customers, demographics, locations)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.select("cst_id", "gen", "cntry").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3
    assert sorted(map(tuple, rows), key=str) == [(1, "Male", "France"), (1, "Male", "Spain"), (2, None, None), (3, "Female", None)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_sales_date_is_matched_against_one_pattern(spark):
    df = spark.createDataFrame([("20240102",), ("2024-01-02",), ("240102",), ("2024-1-2 x",)], "v string")
    parsed = df.repartition(1).select(parse.parse_sales_date("v").alias("d"))
    assert [str(r["d"]) for r in parsed.collect()].count("2024-01-02") == 3
    plan = _plan(parsed).lower()
    assert plan.count("regexp_extract") + plan.count("rlike") == 0


def test_only_lines_with_a_rejected_date_are_taken_apart(spark):
    rows = [("a", "20240102", " ", None), ("b", "20241301", "0", "20240102"), ("c", "20240102", "20240102", "20240102")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_order_dt string, sls_ship_dt string, sls_due_dt string")
    found = checks.sales_date_rejects(sales.repartition(2))
    assert {tuple(r) for r in found.collect()} == {("b", "sls_order_dt", "20241301"), ("b", "sls_ship_dt", "0")}
    assert "Filter" in _plan(found).split("Generate", 1)[1]


def test_large_dimensions_are_joined_first_and_the_fact_is_not_sorted(spark, monkeypatch):
    fact = spark.createDataFrame([(i % 7, i % 50 if i % 9 else None, i) for i in range(500)], "p int, c int, n int")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(5)], "p_id int, name string")
    customers = spark.createDataFrame([(i, f"c{i}") for i in range(45)], "c_id int, country string")
    dimensions = [
        joins.Dimension(products, F.col("p"), F.col("p_id"), ["name"]),
        joins.Dimension(customers, F.col("c"), F.col("c_id"), ["country"]),
    ]
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_BYTES", 1000)
    joined = joins.star_join(fact, dimensions)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.index("BroadcastHashJoin") < plan.index("ShuffledHashJoin")
    got = {(r["p"], r["c"], r["n"], r["name"], r["country"]) for r in joined.collect()}
    assert got == {
        (i % 7, c, i, f"p{i % 7}" if i % 7 < 5 else None, f"c{c}" if c is not None and c < 45 else None)
        for i in range(500)
        for c in [i % 50 if i % 9 else None]
    }


def test_a_dimension_beyond_the_shuffle_partitions_is_hashed_in_more_tasks(spark, monkeypatch):
    fact = spark.createDataFrame([(i % 60 if i % 9 else None, i) for i in range(500)], "c int, n int")
    customers = spark.createDataFrame([(i % 45, f"c{i}") for i in range(50)], "c_id int, country string")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = joins.measured_bytes(customers.select(F.col("c_id").alias("k"), "country"))
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", size // (2 * partitions))

    def join(broadcast):
        return joins.dimension_join(fact, customers, F.col("c"), F.col("c_id"), ["country"], broadcast=broadcast, size=size)

    joined = join(False)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    salted = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "__salt" in line]
    assert len(salted) == 2 and all("REPARTITION_BY_NUM" in line for line in salted)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, join(True).collect()))


@pytest.mark.parametrize("task_rows", [1_000_000, 3])
def test_repeated_rows_are_found_by_digests(spark, task_rows):
    rows = [(i % 40, None if i % 3 else "x") for i in range(100)] + [(None, "x"), (None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    expected = {row: n for row, n in Counter(rows).items() if n > 1}
    assert {(r["a"], r["b"]): r["copies"] for r in dedup.exact_repeats(df, task_rows=task_rows).collect()} == expected


def test_a_table_profile_groups_only_rows_that_occur_again(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "k int, v string")
    profile = quality.table_profile("t", df, "k")
    assert [tuple(r) for r in profile.collect()] == [("t", 6, 3, 3, 2)]
    assert "LeftSemi" in _plan(profile)
