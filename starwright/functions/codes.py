"""Value-mapping decoders for coded columns.

One operator, :func:`decode`, maps a normalised code to a label with either a
fixed default or a pass-through of the trimmed original. The five coded
columns of the warehouse are configurations of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions._col import as_col

# CRM marital status codes (compared trimmed and upper-cased).
MARITAL_CODES = {"S": "Single", "M": "Married"}

# CRM gender codes (compared trimmed and upper-cased).
GENDER_CODES = {"M": "Male", "F": "Female"}

# CRM product line codes (compared trimmed and upper-cased).
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings (compared with trailing spaces removed, upper-cased).
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# ERP country codes (compared trimmed and upper-cased); other values pass through.
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}

UNKNOWN = "Unknown"


def _trim_upper(c: Column) -> Column:
    return F.upper(F.trim(c))


def _rtrim_upper(c: Column) -> Column:
    return F.upper(F.rtrim(c))


def decode(
    c: str | Column,
    mapping: Mapping[str, str],
    normalise: Callable[[Column], Column] = _trim_upper,
    default: str | None = UNKNOWN,
    pass_through: bool = False,
) -> Column:
    """Map ``normalise(c)`` through ``mapping``.

    Unmatched values become ``default``; with ``pass_through`` a non-blank
    unmatched value is kept (trimmed) and only NULL or blank values take the
    default.
    """
    col = as_col(c)
    key = normalise(col)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if pass_through:
        expr = expr.when(F.trim(col) != F.lit(""), F.trim(col))
    return expr.otherwise(F.lit(default))


def decode_marital_status(c: str | Column) -> Column:
    """S is Single, M is Married, anything else (NULL included) Unknown."""
    return decode(c, MARITAL_CODES)


def decode_gender(c: str | Column) -> Column:
    """M is Male, F is Female, anything else (NULL included) Unknown."""
    return decode(c, GENDER_CODES)


def decode_product_line(c: str | Column) -> Column:
    """M, R, S, T to Mountain, Road, Other Sales, Touring; else Unknown."""
    return decode(c, PRODUCT_LINE_CODES)


def decode_erp_gender(c: str | Column) -> Column:
    """M/Male and F/Female in any case, trailing spaces ignored; else Unknown.

    A leading space defeats the match, as in the source system.
    """
    return decode(c, ERP_GENDER_CODES, normalise=_rtrim_upper)


def decode_country(c: str | Column) -> Column:
    """US/USA to United States, DE to Germany, blank or NULL to Unknown;
    any other value is kept trimmed, in its original case."""
    return decode(c, COUNTRY_CODES, pass_through=True)
