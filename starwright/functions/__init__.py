"""Column expressions that encode the warehouse's cleansing rules.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so the rules stay inside whole-stage code generation.
"""

from starwright.functions.text import (
    conform_key,
    has_leading_space,
    strip_spaces,
)
from starwright.functions.codes import (
    COUNTRY_CODES,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode,
    decode_country,
    decode_erp_gender,
    decode_gender,
    decode_marital_status,
    decode_product_line,
)
from starwright.functions.parse import (
    is_strict_int_text,
    parse_extract_date,
    parse_extract_int,
    parse_int_text,
    parse_sales_date,
)
from starwright.functions.dates import (
    MIN_VALID_DATE,
    age_in_years,
    month_start,
    plausible_birth_date,
    repaired_end_date,
    repaired_start_date,
)

__all__ = [
    "COUNTRY_CODES",
    "ERP_GENDER_CODES",
    "GENDER_CODES",
    "MARITAL_CODES",
    "MIN_VALID_DATE",
    "PRODUCT_LINE_CODES",
    "age_in_years",
    "conform_key",
    "decode",
    "decode_country",
    "decode_erp_gender",
    "decode_gender",
    "decode_marital_status",
    "decode_product_line",
    "has_leading_space",
    "is_strict_int_text",
    "month_start",
    "parse_extract_date",
    "parse_extract_int",
    "parse_int_text",
    "parse_sales_date",
    "plausible_birth_date",
    "repaired_end_date",
    "repaired_start_date",
    "strip_spaces",
]
