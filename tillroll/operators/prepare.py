"""Cleaning and the market / date filter.

Four scopes of the line table matter:

* raw - every line as loaded;
* valid - lines with a customer, a positive quantity and a positive price;
* dated - valid lines within a date range, any market;
* sales - valid lines within a date range and, optionally, one market.

Filters compare the bare ``invoice_date`` column with literals, so Catalyst
pushes them into the Parquet scan (and prunes ``invoice_month`` partitions
when the table is partitioned by month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import amount, day_end_exclusive, day_start, is_valid
from tillroll.schema import RAW_COLUMNS

DayLike = dt.date | str | None


def as_day(value: DayLike) -> dt.date | None:
    """A date from a date, a datetime or 'YYYY-MM-DD' text."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def clean_sales(raw: DataFrame, country: str | None = None) -> DataFrame:
    """Valid lines with their amount; nothing else is removed.

    Repeated rows, cancellations with a positive quantity, null dates and
    untrimmed text all stay. ``country`` keeps one market, compared exactly.
    """
    df = raw.filter(is_valid())
    if country is not None:
        df = df.filter(F.col("country") == F.lit(country))
    return df.select(*RAW_COLUMNS, amount().alias("total_amount"))


def filter_sales(
    valid: DataFrame,
    country: str | None = None,
    start: DayLike = None,
    end: DayLike = None,
) -> DataFrame:
    """Valid lines of one market (optional) sold on days ``start``..``end`` inclusive.

    A lone date selects that day; a missing range keeps every dated line.
    Lines without a date never pass, and a null country never matches.
    """
    start, end = as_day(start), as_day(end)
    if start is None and end is not None:
        start = end
    if end is None and start is not None:
        end = start
    cond = F.col("invoice_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("invoice_date") >= day_start(start))
        cond = cond & (F.col("invoice_date") < day_end_exclusive(end))
        if "invoice_month" in valid.columns:  # partitions of a written table; other months are not opened
            cond = cond & F.col("invoice_month").between(F.lit(start.replace(day=1)), F.lit(end))
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    return valid.filter(cond)


def sales_in_scope(
    raw: DataFrame,
    country: str | None = None,
    start: DayLike = None,
    end: DayLike = None,
) -> DataFrame:
    """Raw lines to the sales in scope: clean, then filter by market and days."""
    return filter_sales(clean_sales(raw), country, start, end)


def country_list(valid: DataFrame) -> DataFrame:
    """Distinct non-null countries among valid lines, sorted by code point."""
    return (
        valid.filter(F.col("country").isNotNull())
        .select("country")
        .distinct()
        .orderBy("country")
    )


def date_bounds(valid: DataFrame) -> DataFrame:
    """First and last sale day among valid lines: the default date filter."""
    return valid.agg(
        F.to_date(F.min("invoice_date")).alias("min_date"),
        F.to_date(F.max("invoice_date")).alias("max_date"),
    )


DETAIL_ORDER = RAW_COLUMNS[4:5] + RAW_COLUMNS[0:4] + RAW_COLUMNS[5:]


def detail_lines(sales: DataFrame, n: int | None = 5000) -> DataFrame:
    """The first ``n`` sales lines in a fixed order (all lines when ``n`` is None).

    Order: invoice_date, invoice_no, stock_code, description, quantity,
    unit_price, customer_id, country, ascending with nulls first. With a cap
    Spark plans a bounded top-k (TakeOrderedAndProject) instead of a full sort.
    """
    ordered = sales.drop("invoice_month").orderBy(*[F.col(c).asc_nulls_first() for c in DETAIL_ORDER])
    return ordered if n is None else ordered.limit(n)


# Reference SQL (DuckDB dialect) over the raw table ``invoice_lines``.

VALID_LINES_SQL = """
SELECT *, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(28,4)) AS total_amount
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

SALES_SQL = f"SELECT * FROM ({VALID_LINES_SQL}) WHERE invoice_date IS NOT NULL"

COUNTRY_LIST_SQL = f"""
SELECT DISTINCT country FROM ({VALID_LINES_SQL}) WHERE country IS NOT NULL ORDER BY country
"""

DATE_BOUNDS_SQL = f"""
SELECT CAST(min(invoice_date) AS DATE) AS min_date, CAST(max(invoice_date) AS DATE) AS max_date
FROM ({VALID_LINES_SQL})
"""

RAW_LINES_SQL = "SELECT * FROM invoice_lines"
