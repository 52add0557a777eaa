"""Expected results as SQL (DuckDB dialect) for the warehouse queries.

Each constant is a self-contained query over the bronze tables registered
as views under their own names (``crm_cust_info``, ``crm_sales_details``,
...). They restate the cleansing and modelling rules independently of the
Spark code and serve as its tests. As-of dates are fixed to 2026-01-01.
"""

from __future__ import annotations

# White space allowed around numbers in text columns (RE2 class).
_WS = r"[ \t\n\r\f\x0B]"


def _int_text(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '^{_WS}*([+-]?[0-9]+){_WS}*$', 1), '') AS INTEGER)"


def _sales_date(c: str) -> str:
    t = f"trim({c}, ' ')"
    ymd = (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN replace({t}, '-', '') "
        f"WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN {t} "
        f"WHEN regexp_matches({t}, '^[0-9]{{6}}$') THEN (CASE WHEN substr({t}, 1, 2) < '50' THEN '20' ELSE '19' END) || {t} "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}$') THEN {t} || '0101' END"
    )
    d = f"CAST(try_strptime({ymd}, '%Y%m%d') AS DATE)"
    return f"CASE WHEN year({d}) >= 1753 THEN {d} END"


def _key(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


_SILVER_CUST_INFO_FROM = """
SELECT b.cst_id, b.cst_key,
       trim(b.cst_firstname, ' ') AS cst_firstname,
       trim(b.cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(b.cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(b.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gndr,
       b.cst_create_date
FROM __SRC__ b
JOIN (SELECT cst_id, max(cst_create_date) AS mx FROM __SRC__ WHERE cst_id IS NOT NULL GROUP BY cst_id) m
  ON b.cst_id = m.cst_id AND b.cst_create_date = m.mx
WHERE m.mx >= DATE '1753-01-01'
"""

_SILVER_CUST_INFO = _SILVER_CUST_INFO_FROM.replace("__SRC__", "crm_cust_info")

_SILVER_PRD_INFO = """
SELECT prd_id,
       replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7, length(rtrim(prd_key, ' '))) AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       CASE WHEN prd_cost > 0 THEN prd_cost ELSE 0 END AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
       CASE WHEN prd_start_dt > prd_end_dt THEN CAST(prd_start_dt + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)
            WHEN prd_start_dt IS NULL THEN CAST(prd_end_dt - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE)
            ELSE prd_start_dt END AS prd_start_dt,
       CASE WHEN prd_start_dt > prd_end_dt THEN CAST(prd_start_dt + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)
            ELSE prd_end_dt END AS prd_end_dt
FROM crm_prd_info
"""

_CLEAN_SALES = f"""
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, sls_prd_key, sls_cust_id,
       {_sales_date('sls_order_dt')} AS sls_order_dt,
       {_sales_date('sls_ship_dt')} AS sls_ship_dt,
       {_sales_date('sls_due_dt')} AS sls_due_dt,
       greatest(coalesce({_int_text('sls_sales')}, 0), 0) AS sls_sales,
       greatest(coalesce({_int_text('sls_quantity')}, 0), 0) AS sls_quantity
FROM __SRC__
"""

_SILVER_SALES_DETAILS_FROM = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, CAST(sls_sales * sls_quantity AS INTEGER) AS sls_price
FROM ({_CLEAN_SALES}) c
"""

_SILVER_SALES_DETAILS = _SILVER_SALES_DETAILS_FROM.replace("__SRC__", "crm_sales_details")

_SILVER_CUST_AZ12 = """
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate >= DATE '1900-01-01' AND 2026 - year(bdate) >= 18 THEN bdate END AS bdate,
       CASE WHEN upper(rtrim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(rtrim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gen
FROM erp_cust_az12
"""

_SILVER_LOC_A101 = """
SELECT trim(replace(cid, '-', ''), ' ') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') <> '' THEN trim(cntry, ' ') ELSE 'Unknown' END AS cntry
FROM erp_loc_a101
"""

_SILVER_PX_CAT = """
SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance
FROM erp_px_cat_g1v2
"""

_SILVER_CTES = f"""
s_cust AS ({_SILVER_CUST_INFO}),
s_prd AS ({_SILVER_PRD_INFO}),
s_sales AS ({_SILVER_SALES_DETAILS}),
s_az12 AS ({_SILVER_CUST_AZ12}),
s_loc AS ({_SILVER_LOC_A101}),
s_cat AS ({_SILVER_PX_CAT})
"""

_CUSTOMER_ROWS = f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(a.gen, 'Unknown') END AS gender,
       c.cst_create_date AS creation_date, a.bdate AS birth_date, l.cntry AS country
FROM s_cust c
LEFT JOIN s_az12 a ON {_key('c.cst_key')} = {_key('a.cid')}
LEFT JOIN s_loc l ON {_key('c.cst_key')} = {_key('l.cid')}
"""

_DIM_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
           last_name NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, creation_date NULLS FIRST,
           birth_date NULLS FIRST, country NULLS FIRST) AS BIGINT) AS customer_key, *
FROM ({_CUSTOMER_ROWS}) r
"""

_PRODUCT_ROWS = f"""
SELECT p.prd_id AS product_id, p.cat_id AS category_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS product_cost,
       p.prd_line AS product_line, p.prd_start_dt AS start_date, p.prd_end_dt
FROM s_prd p LEFT JOIN s_cat g ON {_key('p.cat_id')} = {_key('g.id')}
WHERE p.prd_end_dt IS NULL
"""

_DIM_PRODUCT = f"""
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_id NULLS FIRST, category_id NULLS FIRST,
           product_number NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
           maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST, prd_end_dt NULLS FIRST) AS BIGINT)
       AS product_key, *
FROM ({_PRODUCT_ROWS}) r
"""

_GOLD_CTES = f"""{_SILVER_CTES},
d_cust AS ({_DIM_CUSTOMERS}),
d_prd AS ({_DIM_PRODUCT}),
flat AS (
  SELECT s.sls_ord_num, p.product_key, c.customer_id, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt,
         s.sls_sales, s.sls_quantity, s.sls_price,
         c.customer_number, c.country, c.gender, c.marital_status, c.birth_date,
         p.product_number, p.product_name, p.category, p.subcategory, p.product_line, p.product_cost
  FROM s_sales s
  LEFT JOIN d_prd p ON {_key('s.sls_prd_key')} = {_key('p.product_number')}
  LEFT JOIN d_cust c ON {_int_text('s.sls_cust_id')} = c.customer_id
),
fact AS (
  SELECT sls_ord_num, product_key, customer_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM flat
)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SILVER_CUST_INFO = _SILVER_CUST_INFO
SILVER_PRD_INFO = _SILVER_PRD_INFO
SILVER_SALES_DETAILS = _SILVER_SALES_DETAILS
SILVER_CUST_AZ12 = _SILVER_CUST_AZ12
SILVER_LOC_A101 = _SILVER_LOC_A101
SILVER_PX_CAT_G1V2 = _SILVER_PX_CAT

DIM_CUSTOMERS = _with(_SILVER_CTES, "SELECT * FROM (" + _DIM_CUSTOMERS + ") x")
DIM_PRODUCT = _with(_SILVER_CTES, "SELECT * FROM (" + _DIM_PRODUCT + ") x")
FACT_SALES = _with(_GOLD_CTES, "SELECT * FROM fact")
FLAT_SALES = _with(_GOLD_CTES, "SELECT * FROM flat")

SILVER_ROW_COUNTS = _with(
    _SILVER_CTES,
    """
SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s_cust
UNION ALL SELECT 'crm_prd_info', count(*) FROM s_prd
UNION ALL SELECT 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'erp_cust_az12', count(*) FROM s_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM s_loc
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM s_cat
""",
)

WAREHOUSE_ROW_COUNTS = _with(
    _GOLD_CTES,
    """
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s_cust
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM s_prd
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM s_az12
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM s_loc
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM s_cat
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM d_cust
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM d_prd
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact
""",
)

# -- checks --------------------------------------------------------------------

CUSTOMER_ID_DUPLICATES = """
SELECT cst_id, CAST(ordinal AS INTEGER) AS ordinal
FROM (SELECT cst_id, row_number() OVER (PARTITION BY cst_id) AS ordinal FROM crm_cust_info) t
WHERE ordinal > 1
"""

LOCATION_KEY_DUPLICATES = f"""
SELECT cid_key, CAST(ordinal AS INTEGER) AS ordinal
FROM (SELECT {_key('cid')} AS cid_key, row_number() OVER (PARTITION BY {_key('cid')}) AS ordinal FROM erp_loc_a101) t
WHERE ordinal > 1
"""

LATEST_CREATE_DATE_PER_CUSTOMER = """
SELECT cst_id, max(cst_create_date) AS max_create_date FROM crm_cust_info GROUP BY cst_id
"""

INVALID_CREATE_DATES = """
SELECT * FROM crm_cust_info WHERE cst_create_date IS NULL OR cst_create_date < DATE '1753-01-01'
"""

UNTRIMMED_VALUES = """
SELECT table_name, column_name, value FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
) t WHERE rtrim(value, ' ') <> trim(value, ' ')
"""

COLUMN_DOMAINS = f"""
SELECT table_name, column_name, min(value) AS value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
) t GROUP BY table_name, column_name, {_key('value')}
"""

COUNTRY_DOMAIN_AFTER_CLEANING = f"""
SELECT cntry AS country, CAST(count(*) AS BIGINT) AS row_count FROM ({_SILVER_LOC_A101}) s GROUP BY cntry
"""

GENDER_CONFLICT_MATRIX = _with(
    _SILVER_CTES,
    f"""
SELECT DISTINCT c.cst_gndr AS crm_gender, a.gen AS erp_gender,
       CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(a.gen, 'Unknown') END AS resolved_gender
FROM s_cust c
LEFT JOIN s_az12 a ON {_key('c.cst_key')} = {_key('a.cid')}
LEFT JOIN s_loc l ON {_key('c.cst_key')} = {_key('l.cid')}
""",
)

CUSTOMER_FANOUT = _with(
    _SILVER_CTES,
    f"""
SELECT min(c.cst_key) AS cst_key, CAST(count(*) AS BIGINT) AS record_count
FROM s_cust c
LEFT JOIN s_az12 a ON {_key('c.cst_key')} = {_key('a.cid')}
LEFT JOIN s_loc l ON {_key('c.cst_key')} = {_key('l.cid')}
WHERE c.cst_key IS NOT NULL
GROUP BY {_key('c.cst_key')} HAVING count(*) > 1
""",
)


def _profile(table: str, first: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(CASE WHEN {first} IS NULL THEN n END), 0) AS BIGINT) AS null_first_column
FROM (SELECT *, count(*) AS n FROM (SELECT * FROM {table}) x GROUP BY ALL) g
"""


DATA_QUALITY_SCORECARD = "\nUNION ALL\n".join(
    _profile(t, c)
    for t, c in [
        ("crm_cust_info", "cst_id"),
        ("crm_prd_info", "prd_id"),
        ("crm_sales_details", "sls_ord_num"),
        ("erp_cust_az12", "cid"),
        ("erp_loc_a101", "cid"),
        ("erp_px_cat_g1v2", "id"),
    ]
)


def _integrity(name: str, child: str, ckey: str, parent: str, pkey: str) -> str:
    return f"""
SELECT '{name}' AS relationship, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM (SELECT {ckey} AS k FROM {child}) c
"""


REFERENTIAL_INTEGRITY_REPORT = _with(
    _SILVER_CTES,
    "\nUNION ALL\n".join(
        [
            _integrity("demographics_customer", "s_az12", _key("cid"), "s_cust", _key("cst_key")),
            _integrity("location_customer", "s_loc", _key("cid"), "s_cust", _key("cst_key")),
            _integrity("product_category", "s_prd", _key("cat_id"), "s_cat", _key("id")),
            _integrity("sales_product", "s_sales", _key("sls_prd_key"), "s_prd", _key("prd_key")),
            _integrity("sales_customer", "s_sales", _int_text("sls_cust_id"), "s_cust", "cst_id"),
        ]
    ),
)

RETIRED_PRODUCT_SALES = _with(
    _SILVER_CTES,
    f"""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt FROM s_sales s
WHERE {_key('s.sls_prd_key')} IN (SELECT {_key('prd_key')} FROM s_prd GROUP BY {_key('prd_key')}
                                 HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) = 0)
""",
)

FACT_SALES_FANOUT = _with(
    _GOLD_CTES,
    """
SELECT coalesce(a.sls_ord_num, b.sls_ord_num) AS sls_ord_num, CAST(coalesce(a.n, 0) AS BIGINT) AS silver_lines,
       CAST(coalesce(b.n, 0) AS BIGINT) AS fact_lines
FROM (SELECT sls_ord_num, count(*) AS n FROM s_sales GROUP BY sls_ord_num) a
FULL JOIN (SELECT sls_ord_num, count(*) AS n FROM fact GROUP BY sls_ord_num) b
  ON a.sls_ord_num IS NOT DISTINCT FROM b.sls_ord_num
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
""",
)

CUSTOMERS_WITHOUT_SALES = _with(
    _GOLD_CTES,
    """
SELECT customer_id, min(customer_number) AS customer_number FROM d_cust
WHERE customer_id NOT IN (SELECT customer_id FROM fact WHERE customer_id IS NOT NULL)
GROUP BY customer_id
""",
)

PRODUCTS_NEVER_SOLD = _with(
    _GOLD_CTES,
    """
SELECT product_key, product_number, product_name FROM d_prd
WHERE product_key NOT IN (SELECT product_key FROM fact WHERE product_key IS NOT NULL)
""",
)

PRODUCT_FANOUT = _with(
    _SILVER_CTES,
    f"SELECT product_id AS prd_id, CAST(count(*) AS BIGINT) AS record_count FROM ({_PRODUCT_ROWS}) r GROUP BY product_id HAVING count(*) > 1",
)

ORPHAN_SALES_CUSTOMERS = _with(
    _SILVER_CTES,
    f"""
SELECT sls_cust_id FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL
  AND ({_int_text('sls_cust_id')} IS NULL OR {_int_text('sls_cust_id')} NOT IN (SELECT cst_id FROM s_cust))
""",
)

ORPHAN_LOCATION_KEYS = _with(
    _SILVER_CTES,
    f"""
SELECT replace(cid, '-', '') AS cid_clean FROM erp_loc_a101
WHERE replace(cid, '-', '') IS NOT NULL
  AND {_key("replace(cid, '-', '')")} NOT IN (SELECT {_key('cst_key')} FROM s_cust)
""",
)


def _coverage(name: str, left: str, right: str) -> str:
    return f"""
SELECT coalesce(l.k, r.k) AS {name},
       CASE WHEN l.k IS NOT NULL AND r.k IS NOT NULL THEN 'both' WHEN l.k IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM (SELECT DISTINCT k FROM ({left}) a WHERE k IS NOT NULL) l
FULL JOIN (SELECT DISTINCT k FROM ({right}) b WHERE k IS NOT NULL) r ON l.k = r.k
"""


CATEGORY_KEY_COVERAGE = _with(
    _SILVER_CTES,
    _coverage("category_key", f"SELECT {_key('cat_id')} AS k FROM s_prd", f"SELECT {_key('id')} AS k FROM s_cat"),
)

LOCATION_KEY_COVERAGE = _with(
    _SILVER_CTES,
    _coverage("customer_key", f"SELECT {_key('cid')} AS k FROM s_loc", f"SELECT {_key('cst_key')} AS k FROM s_cust"),
)

PRODUCT_DATE_REPAIRS = f"""
SELECT b.prd_id, b.prd_start_dt, b.prd_end_dt, s.prd_start_dt AS new_start_dt, s.prd_end_dt AS new_end_dt
FROM (SELECT row_number() OVER () AS rn, * FROM crm_prd_info) b
JOIN (SELECT row_number() OVER () AS rn, * FROM ({_SILVER_PRD_INFO}) x) s ON b.rn = s.rn
WHERE b.prd_start_dt IS DISTINCT FROM s.prd_start_dt OR b.prd_end_dt IS DISTINCT FROM s.prd_end_dt
"""

SALES_DATE_REJECTS = f"""
SELECT sls_ord_num, column_name, raw_value FROM (
  SELECT sls_ord_num, 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t WHERE raw_value IS NOT NULL AND trim(raw_value, ' ') <> '' AND ({_sales_date('raw_value')}) IS NULL
"""

SALES_MEASURE_REPAIRS = f"""
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, clean_sales, clean_quantity, clean_price FROM (
  SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, cs AS clean_sales, cq AS clean_quantity,
         CAST(cs * cq AS INTEGER) AS clean_price
  FROM (SELECT *, greatest(coalesce({_int_text('sls_sales')}, 0), 0) AS cs,
               greatest(coalesce({_int_text('sls_quantity')}, 0), 0) AS cq FROM crm_sales_details) x
) y
WHERE sls_sales IS NULL OR sls_sales <> CAST(clean_sales AS VARCHAR)
   OR sls_quantity IS NULL OR sls_quantity <> CAST(clean_quantity AS VARCHAR)
   OR sls_price IS NULL OR sls_price <> CAST(clean_price AS VARCHAR)
"""

BIRTH_DATE_SCREENING = """
SELECT cid, bdate FROM erp_cust_az12
WHERE bdate IS NOT NULL AND NOT (bdate >= DATE '1900-01-01' AND 2026 - year(bdate) >= 18)
"""

DUPLICATE_SALES_LINES = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

# -- reports -------------------------------------------------------------------------

SHIPPING_LEAD_TIMES = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(count(*) AS BIGINT) AS line_count,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       CAST(count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines
FROM ({_SILVER_SALES_DETAILS}) s WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""

LATE_SHIPMENTS = f"""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt, 'late' AS issue
FROM ({_SILVER_SALES_DETAILS}) s WHERE sls_ship_dt IS NOT NULL AND sls_ship_dt > sls_due_dt
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt, 'before_order'
FROM ({_SILVER_SALES_DETAILS}) s WHERE sls_ship_dt IS NOT NULL AND sls_ship_dt < sls_order_dt
"""

ORDER_TOTALS = f"""
SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, min(sls_order_dt) AS order_dt,
       CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customer_count
FROM ({_SILVER_SALES_DETAILS}) s WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
"""

SALES_BY_MONTH = _with(
    _GOLD_CTES,
    """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS order_count,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM fact WHERE sls_order_dt IS NOT NULL GROUP BY 1
""",
)

RUNNING_MONTHLY_SALES = _with(
    _GOLD_CTES,
    """
SELECT month, total_sales, CAST(sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS ytd_sales
FROM (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(sum(sls_sales) AS BIGINT) AS total_sales
      FROM fact WHERE sls_order_dt IS NOT NULL GROUP BY 1) m
""",
)

MONTHLY_ACTIVE_CUSTOMERS = _with(
    _GOLD_CTES,
    """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM fact WHERE customer_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1
""",
)

CUSTOMER_ORDER_SUMMARY = _with(
    _GOLD_CTES,
    """
SELECT customer_id, CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       min(sls_order_dt) AS first_order_dt, max(sls_order_dt) AS last_order_dt
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
""",
)

RFM_SEGMENTS = _with(
    _GOLD_CTES,
    """
, f AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS frequency, CAST(sum(sls_sales) AS BIGINT) AS monetary
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(sls_order_dt) IS NOT NULL
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM f
""",
)

COHORT_RETENTION = _with(
    _GOLD_CTES,
    """
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
        FROM fact WHERE customer_id IS NOT NULL AND sls_order_dt IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(z.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN z ON z.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset
""",
)

PURCHASE_GAPS = _with(
    _GOLD_CTES,
    """
, d AS (SELECT DISTINCT customer_id, sls_order_dt FROM fact WHERE customer_id IS NOT NULL AND sls_order_dt IS NOT NULL),
g AS (SELECT customer_id, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY customer_id ORDER BY sls_order_dt) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS gap_count, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY customer_id
""",
)

PRODUCT_MARGIN = _with(
    _GOLD_CTES,
    """
SELECT f.product_key, CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       CAST(sum(sls_quantity) * any_value(p.product_cost) AS BIGINT) AS cost,
       CAST(sum(sls_sales) - sum(sls_quantity) * any_value(p.product_cost) AS BIGINT) AS margin
FROM fact f JOIN d_prd p ON f.product_key = p.product_key
GROUP BY f.product_key
""",
)

TOP_PRODUCTS_BY_REVENUE = _with(
    _GOLD_CTES,
    """
SELECT CAST(rank AS INTEGER) AS rank, t.product_key, p.product_number, t.total_sales FROM (
  SELECT product_key, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
         row_number() OVER (ORDER BY sum(sls_sales) DESC, product_key) AS rank
  FROM fact WHERE product_key IS NOT NULL GROUP BY product_key) t
JOIN d_prd p ON p.product_key = t.product_key
WHERE rank <= 10
""",
)

PRODUCT_PAIRS_BOUGHT_TOGETHER = _with(
    _GOLD_CTES,
    """
, b AS (SELECT DISTINCT sls_ord_num, product_key FROM fact WHERE sls_ord_num IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY product_key)
SELECT x.product_key AS product_a, y.product_key AS product_b, CAST(count(*) AS BIGINT) AS orders_together,
       CAST(any_value(na.orders) AS BIGINT) AS orders_a, CAST(any_value(nb.orders) AS BIGINT) AS orders_b
FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.product_key < y.product_key
JOIN n na ON na.product_key = x.product_key JOIN n nb ON nb.product_key = y.product_key
GROUP BY x.product_key, y.product_key HAVING count(*) >= 10
""",
)

CUSTOMER_AGE_BAND_SALES = _with(
    _GOLD_CTES,
    """
, a AS (SELECT *, year(sls_order_dt) - year(birth_date)
              - CASE WHEN month(sls_order_dt) < month(birth_date)
                       OR (month(sls_order_dt) = month(birth_date) AND day(sls_order_dt) < day(birth_date)) THEN 1 ELSE 0 END AS age
        FROM flat WHERE birth_date IS NOT NULL AND sls_order_dt IS NOT NULL)
SELECT CASE WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM a GROUP BY 1
""",
)

DEMOGRAPHIC_SALES = _with(
    _GOLD_CTES,
    """
SELECT gender, marital_status, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
FROM flat GROUP BY gender, marital_status
""",
)

SALES_BY_COUNTRY_CATEGORY_MONTH = _with(
    _GOLD_CTES,
    """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, country, category, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM flat WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2, 3
""",
)

SALES_BY_PRODUCT_LINE = _with(
    _GOLD_CTES,
    """
SELECT product_line, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM flat GROUP BY product_line
""",
)

TOP_CUSTOMERS_PER_COUNTRY = _with(
    _GOLD_CTES,
    """
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, total_sales FROM (
  SELECT country, customer_id, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
         row_number() OVER (PARTITION BY country ORDER BY sum(sls_sales) DESC, customer_id) AS rank
  FROM flat WHERE customer_id IS NOT NULL GROUP BY country, customer_id) t
WHERE rank <= 5
""",
)

CATEGORY_YOY_GROWTH = _with(
    _GOLD_CTES,
    """
, y AS (SELECT category, CAST(year(sls_order_dt) AS INTEGER) AS year, CAST(sum(sls_sales) AS BIGINT) AS total_sales
        FROM flat WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.total_sales, b.total_sales AS prev_year_sales,
       CASE WHEN b.total_sales IS NOT NULL AND b.total_sales <> 0
            THEN (a.total_sales - b.total_sales) / CAST(b.total_sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
""",
)

# -- histories -----------------------------------------------------------------------

PRODUCT_VERSION_HISTORY = f"""
SELECT prd_id, prd_key AS product_number, cat_id, prd_start_dt AS valid_from, prd_end_dt AS valid_to,
       prd_end_dt IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                prd_end_dt NULLS LAST, cat_id NULLS FIRST) AS INTEGER) AS version_no
FROM ({_SILVER_PRD_INFO}) p
"""

CUSTOMER_HISTORY = """
WITH v AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date >= DATE '1753-01-01'),
d AS (SELECT cst_id, cst_create_date,
             CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - INTERVAL 1 DAY AS DATE) AS valid_to
      FROM (SELECT DISTINCT cst_id, cst_create_date FROM v) x)
SELECT v.cst_id, v.cst_key, trim(v.cst_firstname, ' ') AS cst_firstname, trim(v.cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(v.cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(v.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gndr,
       v.cst_create_date AS valid_from, d.valid_to, d.valid_to IS NULL AS is_current
FROM v JOIN d ON v.cst_id = d.cst_id AND v.cst_create_date = d.cst_create_date
"""

FACT_SALES_AS_OF = _with(
    _GOLD_CTES,
    f"""
SELECT s.sls_ord_num, p.prd_id, c.customer_id, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt, s.sls_sales, s.sls_quantity, s.sls_price
FROM s_sales s
LEFT JOIN s_prd p ON {_key('s.sls_prd_key')} = {_key('p.prd_key')} AND p.prd_start_dt IS NOT NULL
     AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
LEFT JOIN d_cust c ON {_int_text('s.sls_cust_id')} = c.customer_id
""",
)

# -- extract ingest -----------------------------------------------------------------


def _ingest(file: str, columns: list[tuple[str, str]]) -> str:
    n = len(columns)
    fields = []
    checks = [f"len(f) = {n}"]
    for i, (name, kind) in enumerate(columns, start=1):
        raw = f"nullif(f[{i}], '')"
        if kind == "int":
            val = f"CASE WHEN regexp_matches({raw}, '^-?[0-9]+$') THEN try_cast({raw} AS INTEGER) END"
        elif kind == "date":
            val = f"CASE WHEN regexp_matches({raw}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END"
        else:
            val = raw
        if kind != "string":
            checks.append(f"({raw} IS NULL OR ({val}) IS NOT NULL)")
        fields.append(f"{val} AS {name}")
    return f"""
SELECT file_name, line_no, {', '.join(fields)}
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM extract_lines
      WHERE line_no <> 1 AND file_name LIKE '%/{file}') x
WHERE {' AND '.join(checks)}
"""


INGEST_CUST_INFO = _ingest(
    "cust_info.csv",
    [("cst_id", "int"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
     ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date")],
)
INGEST_PRD_INFO = _ingest(
    "prd_info.csv",
    [("prd_id", "int"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"), ("prd_line", "string"),
     ("prd_start_dt", "date"), ("prd_end_dt", "date")],
)
INGEST_SALES_DETAILS = _ingest(
    "sales_details.csv",
    [(c, "string") for c in ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                             "sls_sales", "sls_quantity", "sls_price"]],
)
INGEST_CUST_AZ12 = _ingest("CUST_AZ12.csv", [("cid", "string"), ("bdate", "date"), ("gen", "string")])
INGEST_LOC_A101 = _ingest("LOC_A101.csv", [("cid", "string"), ("cntry", "string")])
INGEST_PX_CAT = _ingest("PX_CAT_G1V2.csv", [("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")])


# -- loads of extract drops -----------------------------------------------------------

_INGESTS = [
    ("crm_cust_info", INGEST_CUST_INFO),
    ("crm_prd_info", INGEST_PRD_INFO),
    ("crm_sales_details", INGEST_SALES_DETAILS),
    ("erp_cust_az12", INGEST_CUST_AZ12),
    ("erp_loc_a101", INGEST_LOC_A101),
    ("erp_px_cat_g1v2", INGEST_PX_CAT),
]

_FEED_OF_FILE = (
    "CASE "
    + " ".join(
        f"WHEN file_name LIKE '%/{f}' THEN '{t}'"
        for t, f in [
            ("crm_cust_info", "cust_info.csv"),
            ("crm_prd_info", "prd_info.csv"),
            ("crm_sales_details", "sales_details.csv"),
            ("erp_cust_az12", "CUST_AZ12.csv"),
            ("erp_loc_a101", "LOC_A101.csv"),
            ("erp_px_cat_g1v2", "PX_CAT_G1V2.csv"),
        ]
    )
    + " END"
)

_KEPT_LINES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_name, line_no FROM ({q}) k{i}" for i, (t, q) in enumerate(_INGESTS)
)

BRONZE_LOAD_COUNTS = f"""
WITH kept AS ({_KEPT_LINES}),
loaded AS (SELECT table_name, count(*) AS n FROM kept GROUP BY table_name),
body AS (SELECT {_FEED_OF_FILE} AS table_name, count(*) AS n FROM extract_lines WHERE line_no <> 1 GROUP BY 1),
feeds AS (SELECT * FROM (VALUES ('crm_cust_info'), ('crm_prd_info'), ('crm_sales_details'),
                                ('erp_cust_az12'), ('erp_loc_a101'), ('erp_px_cat_g1v2')) v(table_name))
SELECT f.table_name, CAST(coalesce(l.n, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(b.n, 0) - coalesce(l.n, 0) AS BIGINT) AS rows_rejected
FROM feeds f LEFT JOIN loaded l USING (table_name) LEFT JOIN body b USING (table_name)
"""

EXTRACT_FILE_COUNTS = f"""
WITH kept AS ({_KEPT_LINES}),
loaded AS (SELECT file_name, count(*) AS n FROM kept GROUP BY file_name),
body AS (SELECT file_name, count(*) FILTER (WHERE line_no <> 1) AS n FROM extract_lines GROUP BY file_name)
SELECT b.file_name, CAST(coalesce(l.n, 0) AS BIGINT) AS rows_loaded, CAST(b.n - coalesce(l.n, 0) AS BIGINT) AS rows_rejected
FROM body b LEFT JOIN loaded l USING (file_name)
"""

CUSTOMERS_UPSERT = _SILVER_CUST_INFO_FROM.replace(
    "__SRC__", f"(SELECT * FROM crm_cust_info UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM ({INGEST_CUST_INFO}) d)"
)

SALES_DROP_APPEND = _SILVER_SALES_DETAILS_FROM.replace(
    "__SRC__", f"(SELECT * FROM crm_sales_details UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM ({INGEST_SALES_DETAILS}) d)"
)

_ALL_PRODUCTS = f"""(SELECT *, false AS dropped FROM crm_prd_info
UNION ALL SELECT * EXCLUDE (file_name, line_no), true FROM ({INGEST_PRD_INFO}) d)"""

PRODUCTS_DROP_MERGE = f"""
WITH v AS ({_SILVER_PRD_INFO.replace("SELECT prd_id,", "SELECT dropped, prd_id,").replace("FROM crm_prd_info", f"FROM {_ALL_PRODUCTS} p")})
SELECT v.* EXCLUDE (dropped) REPLACE (
    CASE WHEN prd_end_dt IS NULL AND {_key('prd_key')} <> ''
              AND {_key('prd_key')} IN (SELECT {_key('d.prd_key')} FROM v d WHERE d.dropped AND d.prd_key IS NOT NULL)
         THEN (SELECT CAST(min(n.prd_start_dt) - INTERVAL 1 DAY AS DATE) FROM v n
               WHERE {_key('n.prd_key')} = {_key('v.prd_key')}
                 AND n.prd_start_dt > coalesce(v.prd_start_dt, DATE '0001-01-01'))
         ELSE prd_end_dt END AS prd_end_dt)
FROM v
"""

SALES_DAILY_TOTALS = f"""
SELECT sls_order_dt AS order_date, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({_SILVER_SALES_DETAILS}) s WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
"""

DISTINCT_SALES_LINES = "SELECT DISTINCT * FROM crm_sales_details"
