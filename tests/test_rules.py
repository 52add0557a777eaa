"""Column rules on hand-picked cases, odd values included (all values are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.functions import codes, dates, parse, text
from starwright.plans import silver

D = dt.date.fromisoformat
AS_OF = dt.date(2026, 1, 1)


def _apply(spark, values, expr_fn, ddl="v string"):
    rows = [(v,) if not isinstance(v, tuple) else v for v in values]
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr_fn(df)).collect()]


def _check(spark, cases, fn, ddl="v string"):
    inputs = [c[0] for c in cases]
    got = _apply(spark, inputs, fn, ddl)
    assert got == [c[1] for c in cases]


def test_strip_spaces(spark):
    _check(spark, [(" Ada ", "Ada"), ("\tAda", "\tAda"), (None, None)], lambda df: text.strip_spaces("v"))


def test_decoders(spark):
    _check(spark, [(" m ", "Male"), ("F", "Female"), ("Male", "Unknown"), (None, "Unknown")], lambda df: codes.decode_gender("v"))
    _check(
        spark, [("s", "Single"), (" M", "Married"), ("D", "Unknown"), (None, "Unknown")], lambda df: codes.decode_marital_status("v")
    )
    _check(
        spark,
        [("M ", "Mountain"), ("r", "Road"), ("S", "Other Sales"), ("T", "Touring"), (None, "Unknown")],
        lambda df: codes.decode_product_line("v"),
    )
    _check(
        spark,
        [("M ", "Male"), ("female", "Female"), (" M", "Unknown"), (" ", "Unknown"), (None, "Unknown")],
        lambda df: codes.decode_erp_gender("v"),
    )
    _check(
        spark,
        [
            ("US", "United States"),
            (" usa", "United States"),
            ("DE", "Germany"),
            (" France ", "France"),
            ("UK", "UK"),
            (" ", "Unknown"),
            (None, "Unknown"),
        ],
        lambda df: codes.decode_country("v"),
    )


def test_product_key_split(spark):
    df = spark.createDataFrame(
        [(1, k, "n", 1, "M", None, None) for k in ["AA-BB-P-1", " AA-BB-P-1", "A-B", None]],
        "prd_id int, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    rows = silver.silver_prd_info(df).select("cat_id", "prd_key").collect()
    assert [tuple(r) for r in rows] == [("AA_BB", "P-1"), ("AA_BB", "-P-1"), ("A_B", ""), (None, None)]


def test_prefix_and_separator(spark):
    df = spark.createDataFrame([(c, None, None) for c in ["NASK1", "nasK1", "NASNASK1", " NASK1", None]], "cid string, bdate date, gen string")
    assert [r.cid for r in silver.silver_cust_az12(df, AS_OF).collect()] == ["K1", "K1", "NASK1", " NASK1", None]
    loc = spark.createDataFrame([(" K-0-1 ", "x"), (None, "y")], "cid string, cntry string")
    assert [r.cid for r in silver.silver_loc_a101(loc).collect()] == ["K01", None]


def test_cost_default(spark):
    df = spark.createDataFrame(
        [(1, "AA-BB-P", "n", c, "M", None, None) for c in [12, -3, None, 0]],
        "prd_id int, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    assert [r.prd_cost for r in silver.silver_prd_info(df).collect()] == [12, 0, 0, 0]


@pytest.mark.parametrize(
    "start,end,new_start,new_end",
    [
        ("2020-06-01", "2019-01-01", "2021-05-31", "2021-05-31"),
        ("2020-02-29", "2019-01-01", "2021-02-27", "2021-02-27"),
        (None, "2020-12-31", "2020-01-01", "2020-12-31"),
        ("2020-06-01", None, "2020-06-01", None),
        (None, None, None, None),
        ("2020-06-01", "2020-06-01", "2020-06-01", "2020-06-01"),
    ],
)
def test_date_repairs(spark, start, end, new_start, new_end):
    df = spark.createDataFrame([(D(start) if start else None, D(end) if end else None)], "s date, e date")
    r = df.select(dates.repaired_start_date("s", "e").alias("a"), dates.repaired_end_date("s", "e").alias("b")).first()
    assert (r.a, r.b) == (D(new_start) if new_start else None, D(new_end) if new_end else None)


def test_sales_dates(spark):
    cases = [
        ("20240105", D("2024-01-05")),
        ("2024-01-05", D("2024-01-05")),
        ("490105", D("2049-01-05")),
        ("500105", D("1950-01-05")),
        ("2024", D("2024-01-01")),
        (" 20240105 ", D("2024-01-05")),
        ("20240230", None),
        ("17000101", None),
        ("32154", None),
        ("0", None),
        ("00000000", None),
        ("", None),
        ("2024/01/05", None),
        (None, None),
    ]
    _check(spark, cases, lambda df: parse.parse_sales_date("v"))


def test_sales_dates_hold_nothing_but_digits_and_dashes(spark):
    # Made-up texts that a plain cast to a date would accept in part.
    broken = ["2010121T", "2010121\t", "2010-12-1T", "2010-1-11T", "+2010-1-11", "12010-1-11", "\t2010-1-11", "10121T", "-201", "17521231"]
    _check(spark, [(text, None) for text in broken] + [("17530101", D("1753-01-01"))], lambda df: parse.parse_sales_date("v"))


def test_only_whole_numbers_are_read(spark):
    cases = [("42", 42), ("4.2", None), ("12.0", None), ("4 2", None), ("\x0012", None), ("12\x1c", None), ("\t12\n", 12), ("2147483647", 2147483647)]
    _check(spark, cases, lambda df: parse.parse_int_text("v"))


def test_int_text_and_measures(spark):
    cases = [(" 12 ", 12), ("-5", -5), ("+7", 7), ("007", 7), ("1.5", None), ("1e2", None), ("2147483648", None), ("", None), ("x", None), (None, None)]
    _check(spark, cases, lambda df: parse.parse_int_text("v"))
    rows = [("O", "P", "1", None, None, None, s, q, "0") for s, q in [("10", "3"), ("-10", "-3"), ("10", None), ("x", "3"), (" 12 ", "2")]]
    df = spark.createDataFrame(
        rows,
        "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, sls_ship_dt string, "
        "sls_due_dt string, sls_sales string, sls_quantity string, sls_price string",
    )
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in silver.silver_sales_details(df).collect()]
    assert got == [(10, 3, 30), (0, 0, 0), (10, 0, 0), (0, 3, 0), (12, 2, 24)]


def test_price_overflow_is_an_error(spark):
    df = spark.createDataFrame(
        [("O", "P", "1", None, None, None, "2147483647", "2", "0")],
        "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, sls_ship_dt string, "
        "sls_due_dt string, sls_sales string, sls_quantity string, sls_price string",
    )
    with pytest.raises(Exception):
        silver.silver_sales_details(df).collect()


def test_birth_dates(spark):
    cases = [
        (D("2008-12-31"), D("2008-12-31")),
        (D("2009-01-01"), None),
        (D("1900-01-01"), D("1900-01-01")),
        (D("1899-12-31"), None),
        (D("2090-01-01"), None),
        (None, None),
    ]
    _check(spark, cases, lambda df: dates.plausible_birth_date("v", AS_OF), "v date")


def test_gender_resolution(spark):
    from starwright.plans.gold import resolve_gender

    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(resolve_gender(F.col("a"), F.col("b"))).collect()] == ["Male", "Female", "Unknown", "Male"]


def test_leading_space_check(spark):
    _check(spark, [(" a", True), ("a ", False), (" ", False), (None, None)], lambda df: text.has_leading_space("v"))


def test_extract_fields(spark):
    _check(spark, [("12", 12), ("-3", -3), ("+3", None), (" 1", None), ("2147483648", None)], lambda df: parse.parse_extract_int("v"))
    _check(
        spark,
        [("2024-02-29", D("2024-02-29")), ("2023-02-29", None), ("20240105", None), ("2024-1-05", None)],
        lambda df: parse.parse_extract_date("v"),
    )


def test_age_in_years(spark):
    df = spark.createDataFrame(
        [(D("2000-05-10"), D("2025-05-10")), (D("2000-05-10"), D("2025-05-09")), (D("2000-02-29"), D("2023-02-28"))],
        "b date, d date",
    )
    assert [r[0] for r in df.select(dates.age_in_years("b", "d")).collect()] == [25, 24, 22]
