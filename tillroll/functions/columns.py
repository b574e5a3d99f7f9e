"""Column expressions: the cleaning predicate, amounts, days and months.

All are built-in Spark expressions, so they run inside whole-stage codegen and
filters built from them push down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import AMOUNT_TYPE


def is_valid() -> Column:
    """A line is valid when it has a customer, a positive quantity and a positive price.

    The predicate is null (not true) when quantity or price is null, so
    ``filter``, ``when`` and ``count_if`` treat such lines as invalid. It is kept
    free of wrappers so that all three comparisons push down to the Parquet
    scan. Negate it only with :func:`is_invalid`.
    """
    return F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def is_invalid() -> Column:
    """The exact complement of :func:`is_valid` (true for null quantity or price)."""
    return ~F.coalesce(is_valid(), F.lit(False))


def amount() -> Column:
    """quantity x unit_price, exact, as DECIMAL(28,4)."""
    return (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(AMOUNT_TYPE)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero), in any session time zone."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.extract(F.lit("DAY"), end - start)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' text of a timestamp or date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def day_start(day: dt.date) -> Column:
    """Midnight starting ``day``, as a TIMESTAMP_NTZ literal (no time zone involved)."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def day_end_exclusive(day: dt.date) -> Column:
    """Midnight after ``day``: the exclusive upper bound of an inclusive day range."""
    return day_start(day + dt.timedelta(days=1))


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double, ``default`` when den is zero or null."""
    den_d = den.cast("double")
    return F.when(den_d.isNull() | (den_d == 0), F.lit(default).cast("double")).otherwise(
        num.cast("double") / den_d
    )


def pct(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """100 x num / den as a double, ``default`` when den is zero or null."""
    value = ratio(num, den, None) * 100.0
    return value if default is None else F.coalesce(value, F.lit(float(default)))
