"""Text rules: space trimming and the warehouse's key comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions._col import as_col


def strip_spaces(c: str | Column) -> Column:
    """Remove spaces (only U+0020) from both ends; tabs and other white space stay."""
    return F.trim(as_col(c))


def conform_key(c: str | Column) -> Column:
    """The comparison form of a business key.

    The source system compares text ignoring case and trailing spaces, so two
    keys match when they are equal after removing trailing spaces and
    upper-casing. Joins, groupings and coverage checks all go through this
    one expression; outputs keep the original spelling.
    """
    return F.upper(F.rtrim(as_col(c)))


def has_leading_space(c: str | Column) -> Column:
    """True when the value starts with a space and is not all spaces.

    This is what "differs from its trimmed form" means once trailing spaces
    are ignored in comparisons; NULL stays NULL.
    """
    col = as_col(c)
    return F.rtrim(col) != F.trim(col)
