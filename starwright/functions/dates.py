"""Date rules: validity, repairs of product validity ranges, age tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions._col import as_col

# Earliest date the source system accepts as a valid date.
MIN_VALID_DATE = dt.date(1753, 1, 1)

# Earliest plausible birth date.
MIN_BIRTH_DATE = dt.date(1900, 1, 1)

# Minimum customer age in calendar years.
MIN_AGE_YEARS = 18


def repaired_start_date(start: str | Column, end: str | Column) -> Column:
    """Start of a validity range after repair.

    An inverted range (start after end) becomes start plus one year minus one
    day; a missing start with an end becomes end minus one year plus one day;
    otherwise the start is unchanged. Always computed from the original pair.
    """
    s, e = as_col(start), as_col(end)
    return (
        F.when(s > e, F.date_sub(F.add_months(s, 12), 1))
        .when(s.isNull(), F.date_add(F.add_months(e, -12), 1))
        .otherwise(s)
    )


def repaired_end_date(start: str | Column, end: str | Column) -> Column:
    """End of a validity range after repair: an inverted range ends on the
    original start plus one year minus one day; otherwise unchanged."""
    s, e = as_col(start), as_col(end)
    return F.when(s > e, F.date_sub(F.add_months(s, 12), 1)).otherwise(e)


def plausible_birth_date(c: str | Column, as_of: dt.date | str | Column) -> Column:
    """The birth date, or NULL when before 1900-01-01 or when the customer
    is under 18 calendar years old at ``as_of`` (year difference only), which
    also removes future dates."""
    b = as_col(c)
    ref = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    if isinstance(as_of, str):
        ref = F.to_date(F.lit(as_of))
    ok = (b >= F.lit(MIN_BIRTH_DATE)) & (F.year(ref) - F.year(b) >= F.lit(MIN_AGE_YEARS))
    return F.when(ok, b)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(as_col(c), "month")


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Completed years from ``birth`` to ``on``; a birthday on ``on`` counts."""
    b, d = as_col(birth), as_col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
