"""The six source feeds: file names, bronze tables and declared schemas.

Schemas are declared, never inferred. Columns are bound by position, in the
order given here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One extract feed and the bronze table it lands in."""

    table: str
    source: str
    file: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def first_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def relative_path(self) -> str:
        return f"{self.source}/{self.file}"


_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "date": T.DateType()}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from 'name type, name type, ...' (int, string, date)."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


FEEDS: tuple[Feed, ...] = (
    Feed(
        "crm_cust_info",
        "source_crm",
        "cust_info.csv",
        _schema(
            "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date"
        ),
    ),
    Feed(
        "crm_prd_info",
        "source_crm",
        "prd_info.csv",
        _schema(
            "prd_id int, prd_key string, prd_nm string, prd_cost int, prd_line string, "
            "prd_start_dt date, prd_end_dt date"
        ),
    ),
    Feed(
        "crm_sales_details",
        "source_crm",
        "sales_details.csv",
        _schema(
            "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, "
            "sls_ship_dt string, sls_due_dt string, sls_sales string, sls_quantity string, "
            "sls_price string"
        ),
    ),
    Feed("erp_cust_az12", "source_erp", "CUST_AZ12.csv", _schema("cid string, bdate date, gen string")),
    Feed("erp_loc_a101", "source_erp", "LOC_A101.csv", _schema("cid string, cntry string")),
    Feed(
        "erp_px_cat_g1v2",
        "source_erp",
        "PX_CAT_G1V2.csv",
        _schema("id string, cat string, subcat string, maintenance string"),
    ),
)

FEED_BY_TABLE = {f.table: f for f in FEEDS}
FEED_BY_FILE = {f.file: f for f in FEEDS}

BRONZE_TABLES = tuple(f.table for f in FEEDS)


def feed(table: str) -> Feed:
    """The feed landing in bronze table ``table``."""
    return FEED_BY_TABLE[table]
