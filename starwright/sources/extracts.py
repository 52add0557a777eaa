"""Parsing undecoded extract lines into typed feed rows.

A line belongs to the feed named by the last part of its file name. Line 1
of every file is the header. Fields are split on every comma (quotes are
ordinary characters), bound by position, an empty field is NULL and typed
fields must parse: ints are an optional '-' and digits within int range,
dates are yyyy-MM-dd naming a real day. A line with the wrong field count
or an unparsable typed field is rejected with a reason.

Every line is parsed on its own, so the same functions serve batch loads
and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.parse import parse_extract_date, parse_extract_int
from starwright.sources.feeds import FEEDS, Feed

LINE_COLUMNS = ["file_name", "line_no", "line"]


def feed_file(file_name: str | Column = "file_name") -> Column:
    """The last part of a file name ('drop_007/source_crm/cust_info.csv'
    gives 'cust_info.csv')."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", -1)


def feed_table(file_name: str | Column = "file_name") -> Column:
    """The bronze table a file feeds, NULL for unknown files."""
    f = feed_file(file_name)
    expr = None
    for spec in FEEDS:
        cond = f == F.lit(spec.file)
        expr = F.when(cond, F.lit(spec.table)) if expr is None else expr.when(cond, F.lit(spec.table))
    return expr


def _typed(spec: Feed, fields: Column) -> tuple[list[Column], Column]:
    """Typed columns of a feed and the reason a line is refused (NULL when
    it is kept)."""
    n = len(spec.schema.fields)
    cols, bad = [], []
    for i, f in enumerate(spec.schema.fields):
        raw = F.nullif(fields.getItem(i), F.lit(""))
        if isinstance(f.dataType, T.IntegerType):
            val = parse_extract_int(raw)
        elif isinstance(f.dataType, T.DateType):
            val = parse_extract_date(raw)
        else:
            val = raw
        cols.append(val.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            bad.append(F.when(raw.isNotNull() & val.isNull(), F.lit(f"invalid {f.dataType.simpleString()} in {f.name}")))
    reason = F.when(
        F.size(fields) != F.lit(n),
        F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string")),
    )
    if bad:
        reason = F.coalesce(reason, *bad)
    return cols, reason


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("__fields", F.split(F.col("line"), ",", -1))


def feed_lines(lines: DataFrame, spec: Feed) -> DataFrame:
    """Non-header lines of one feed's files."""
    return lines.where(feed_file() == F.lit(spec.file)).where(F.col("line_no") != F.lit(1))


def parse_feed(lines: DataFrame, spec: Feed) -> DataFrame:
    """Kept lines of a feed: file_name, line_no and the typed columns."""
    parsed = _split(feed_lines(lines, spec))
    cols, reason = _typed(spec, F.col("__fields"))
    return parsed.where(reason.isNull()).select("file_name", "line_no", *cols)


def feed_rejects(lines: DataFrame, spec: Feed) -> DataFrame:
    """Refused lines of a feed: file_name, line_no, line and reason."""
    parsed = _split(feed_lines(lines, spec))
    _, reason = _typed(spec, F.col("__fields"))
    return parsed.select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its bronze table and refusal reason.

    One pass over the lines: ``table_name`` is NULL for unknown files (and
    ``reason`` says so), ``reason`` is NULL for kept lines.
    """
    parsed = _split(lines.where(F.col("line_no") != F.lit(1))).withColumn("table_name", feed_table())
    reason = None
    for spec in FEEDS:
        _, r = _typed(spec, F.col("__fields"))
        cond = F.col("table_name") == F.lit(spec.table)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    reason = F.when(F.col("table_name").isNull(), F.lit("unknown feed file")).otherwise(reason)
    return parsed.select("file_name", "line_no", "line", "table_name", "__fields", reason.alias("reason"))


def typed_rows(classified: DataFrame, spec: Feed) -> DataFrame:
    """Kept rows of one feed from :func:`classify_lines` output."""
    cols, _ = _typed(spec, F.col("__fields"))
    return classified.where((F.col("table_name") == F.lit(spec.table)) & F.col("reason").isNull()).select(
        "file_name", "line_no", *cols
    )


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every refused non-header line with a reason, unknown files included."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
