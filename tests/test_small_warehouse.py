"""A small hand-built warehouse run end to end through silver and gold.

All names, keys and values are made up for the test.
"""

import datetime as dt

import pytest

from starwright.operators import quality
from starwright.plans import checks, gold, silver
from starwright.sources.feeds import feed

D = dt.date.fromisoformat

BRONZE = {
    "crm_cust_info": [
        [1, "K1", "Old", "Row", "S", "F", "2023-01-01"],
        [1, "K1", " Ada", "Lin ", "M", "F", "2024-01-01"],
        [2, "K2", "Bo", "Ray", "S", None, "2024-01-02"],
        [3, "K3", "Cy", "One", None, "M", "2024-01-03"],
        [3, "K3", "Cy", "Two", None, "M", "2024-01-03"],
        [4, "K4", "No", "Date", "S", "M", None],
        [None, "K5", "No", "Id", "S", "M", "2024-01-05"],
    ],
    "erp_cust_az12": [["NASK1", "1980-05-05", "Male"], ["K2", "2090-01-01", "F"]],
    "erp_loc_a101": [["K-1", "USA"], ["K-2", " "], ["K-9", "DE"]],
    "crm_prd_info": [
        [10, "AA-BB-P-1", "Frame v1", 8, "R", "2020-01-01", "2021-12-31"],
        [11, "AA-BB-P-1", " Frame v2", 9, "R", "2022-01-01", None],
        [12, "ZZ-ZZ-P-2", "Bell", None, "x", None, None],
        [13, "AA-BB-P-3", "Pump", -1, "T", "2020-06-01", "2019-01-01"],
    ],
    "erp_px_cat_g1v2": [["AA_BB", " Parts", "Frames", "Yes"]],
    "crm_sales_details": [
        [" O1", "P-1", "1", "20240105", "20240107", "20240110", "10", "3", "99"],
        ["O2", "P-2", "002", "0", "20240107", "20240110", "-5", "1", "5"],
        ["O3", "P-3", "3", "20240105", "20240107", "20240110", "7", "1", "7"],
        ["O4", "P-1", "4", "20240105", "20240107", "20240110", "4", None, "4"],
    ],
}


def _typed(row, spec):
    out = []
    for v, f in zip(row, spec.schema.fields):
        out.append(D(v) if (v is not None and f.dataType.simpleString() == "date") else v)
    return tuple(out)


@pytest.fixture(scope="module")
def bronze(spark):
    out = {}
    for t, rows in BRONZE.items():
        spec = feed(t)
        out[t] = spark.createDataFrame([_typed(r, spec) for r in rows], spec.schema)
    return out


@pytest.fixture(scope="module")
def layers(bronze):
    s = silver.build_silver(bronze, dt.date(2026, 1, 1))
    dc = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    dp = gold.dim_product(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    fact = gold.fact_sales(s["crm_sales_details"], dp, dc)
    return s, dc, dp, fact


def _rows(df):
    return sorted(
        [tuple(x.isoformat() if isinstance(x, dt.date) else x for x in r) for r in df.collect()],
        key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r),
    )


def test_dim_customers(layers):
    _, dc, _, _ = layers
    assert _rows(dc) == [
        (1, 1, "K1", "Ada", "Lin", "Married", "Female", "2024-01-01", "1980-05-05", "United States"),
        (2, 2, "K2", "Bo", "Ray", "Single", "Female", "2024-01-02", None, "Unknown"),
        (3, 3, "K3", "Cy", "One", "Unknown", "Male", "2024-01-03", None, None),
        (4, 3, "K3", "Cy", "Two", "Unknown", "Male", "2024-01-03", None, None),
    ]


def test_dim_product(layers):
    _, _, dp, _ = layers
    assert _rows(dp) == [
        (1, 12, "ZZ_ZZ", "P-2", "Bell", None, None, None, 0, "Unknown", None, None),
        (2, 11, "AA_BB", "P-1", "Frame v2", "Parts", "Frames", "Yes", 9, "Road", "2022-01-01", None),
    ]


def test_fact_sales(layers):
    _, _, _, fact = layers
    assert sorted(_rows(fact), key=str) == sorted(
        [
            ("O1", 2, 1, "2024-01-05", "2024-01-07", "2024-01-10", 10, 3, 30),
            ("O2", 1, 2, None, "2024-01-07", "2024-01-10", 0, 1, 0),
            ("O3", None, 3, "2024-01-05", "2024-01-07", "2024-01-10", 7, 1, 7),
            ("O3", None, 3, "2024-01-05", "2024-01-07", "2024-01-10", 7, 1, 7),
            ("O4", 2, None, "2024-01-05", "2024-01-07", "2024-01-10", 4, 0, 0),
        ],
        key=str,
    )


def test_checks_find_planted_defects(bronze, layers):
    s, _, _, _ = layers
    assert _rows(checks.customer_id_duplicates(bronze["crm_cust_info"])) == [(1, 2), (3, 2)]
    preview = checks.customer_latest_preview(bronze["crm_cust_info"])
    assert sorted(r.cst_id for r in preview.collect()) == [1, 2, 3, 4]
    assert [r.sls_cust_id for r in checks.orphan_sales_customers(bronze["crm_sales_details"], s["crm_cust_info"]).collect()] == ["4"]
    assert [r.cid_clean for r in checks.orphan_location_keys(bronze["erp_loc_a101"], s["crm_cust_info"]).collect()] == ["K9"]
    fan = checks.customer_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    assert _rows(fan) == [("K3", 2)]
    assert checks.product_fanout(s["crm_prd_info"], s["erp_px_cat_g1v2"]).count() == 0
    cov = {r.category_key: r.side for r in checks.category_key_coverage(s["crm_prd_info"], s["erp_px_cat_g1v2"]).collect()}
    assert cov == {"AA_BB": "both", "ZZ_ZZ": "left_only"}


def test_not_in_null_semantics(spark):
    from pyspark.sql import functions as F

    from starwright.operators.joins import not_in

    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "p int")
    plain = spark.createDataFrame([(1,)], "p int")
    empty = spark.createDataFrame([], "p int")
    assert not_in(child, F.col("k"), with_null, F.col("p")).count() == 0
    assert [r.k for r in not_in(child, F.col("k"), plain, F.col("p")).collect()] == [2]
    assert not_in(child, F.col("k"), empty, F.col("p")).count() == 3


def test_key_coverage_ignores_case_and_trailing_spaces(spark):
    left = spark.createDataFrame([("ab ",), ("CD",), (None,)], "k string")
    right = spark.createDataFrame([("AB",), ("ef",)], "k string")
    got = {r.key: r.side for r in quality.key_coverage(left, right, "key").collect()}
    assert got == {"AB": "both", "CD": "left_only", "EF": "right_only"}
