"""Parsing of text fields: integers and dates as the feeds deliver them.

All parsers are total: text that does not fit gives NULL instead of an
error, and none of them depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions._col import as_col

# White space that may surround a number in the sales measures and customer ids.
WHITE_SPACE = "[ \\t\\n\\r\\f\\x0B]"

# \z is the very end; $ would also match before a final line break.
_INT_TEXT = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*\z"


def _is_digit(character: Column) -> Column:
    return character.between("0", "9")


def is_strict_int_text(c: str | Column) -> Column:
    """True when the text is white space, an optional sign and digits."""
    return as_col(c).rlike(_INT_TEXT)


def parse_int_text(c: str | Column) -> Column:
    """Read text as an int: white space trimmed, then an optional sign and
    digits within int range. Anything else ('1.5', '1e2', 'N/A', blank,
    values beyond int range) and NULL give NULL."""
    text = as_col(c)
    # Almost all texts are bare digits. A cast reads these exactly, much faster than
    # a pattern; elsewhere it would also accept fractions and control characters.
    bare = _is_digit(F.substring(text, 1, 1)) & _is_digit(F.substring(text, -1, 1)) & ~text.contains(".")
    return F.when(bare, text.try_cast("int")).otherwise(F.regexp_extract(text, _INT_TEXT, 1).try_cast("int"))


def parse_sales_date(c: str | Column) -> Column:
    """Read a sales date text.

    After trimming spaces: 'yyyy-MM-dd' loses its dashes; 8 digits read as
    yyyyMMdd; 6 digits as yyMMdd with century 20 for 00-49 and 19 otherwise;
    4 digits are 1 January of that year. The result must be a real calendar
    date in 1753 or later; every other text, blank or NULL, gives NULL.
    """
    t = F.trim(as_col(c))
    n = F.length(t)

    def dashed(*parts: Column) -> Column:
        return F.concat_ws("-", *parts)

    century = F.when(t < F.lit("50"), F.lit("20")).otherwise(F.lit("19"))
    valid_year = t >= F.lit("1753")
    # These rules run on every sales line, so no pattern is matched. The date cast
    # refuses all but digits between the dashes; only behind a one-digit day would
    # it pass over other characters, so the last one is checked here.
    iso = (
        F.when(
            (n == 8) & valid_year & _is_digit(F.substring(t, 8, 1)),
            dashed(F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)),
        )
        .when(
            (n == 10) & valid_year & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-") & _is_digit(F.substring(t, 10, 1)),
            t,
        )
        .when(
            (n == 6) & _is_digit(F.substring(t, 6, 1)),
            dashed(F.concat(century, F.substring(t, 1, 2)), F.substring(t, 3, 2), F.substring(t, 5, 2)),
        )
        .when((n == 4) & valid_year, dashed(t, F.lit("01-01")))
    )
    return iso.try_cast("date")


def parse_extract_int(c: str | Column) -> Column:
    """An int field of an extract line: optional '-' and digits within int
    range, nothing else (no spaces, no '+'). Invalid text gives NULL."""
    col = as_col(c)
    return F.when(col.rlike(r"^-?[0-9]+\z"), col.try_cast("int"))


def parse_extract_date(c: str | Column) -> Column:
    """A date field of an extract line: exactly yyyy-MM-dd naming a real
    calendar date. Invalid text gives NULL."""
    col = as_col(c)
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date"))
