"""Strict typing of export-feed text fields.

Numbers and dates ignore surrounding blanks; empty text, 'nan' and 'n/a' (any
case) are missing values. Each parser returns null both for a missing value
and for text it cannot read, so callers tell the two apart with
:func:`missing`. Everything is a built-in expression (regular expressions,
``try_cast``): no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_WORDS = ("", "nan", "n/a")

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL_4 = r"^[+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4})$"
CUSTOMER = r"^[+-]?[0-9]+(\.0)?$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def missing(col: Column) -> Column:
    """True when a numeric or date field is null, empty, 'nan' or 'n/a'."""
    return col.isNull() | F.lower(F.trim(col)).isin(*MISSING_WORDS)


def text_value(col: Column) -> Column:
    """Text kept exactly; only empty text becomes null."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def _matches(col: Column, pattern: str) -> Column:
    return F.coalesce(F.trim(col).rlike(pattern), F.lit(False))


def parse_integer(col: Column) -> Column:
    """An optionally signed integer, as BIGINT (null when missing or unreadable)."""
    return F.when(_matches(col, INTEGER), F.trim(col).try_cast("bigint"))


def parse_price(col: Column) -> Column:
    """An optionally signed decimal with at most four places, as DECIMAL(18,4)."""
    return F.when(_matches(col, DECIMAL_4), F.trim(col).try_cast("decimal(18,4)"))


def parse_customer(col: Column) -> Column:
    """An integer id, optionally written with a trailing '.0', as BIGINT."""
    digits = F.regexp_replace(F.trim(col), r"\.0$", "")
    return F.when(_matches(col, CUSTOMER), digits.try_cast("bigint"))


def parse_time(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'M/D/YYYY H:MM' as TIMESTAMP_NTZ; null unless a real calendar time."""
    text = F.trim(col)
    us = F.regexp_replace(text, US_TIME, "$3-$1-$2 $4:$5:00")
    return F.when(_matches(col, ISO_TIME), text.try_cast("timestamp_ntz")).when(_matches(col, US_TIME), us.try_cast("timestamp_ntz"))
