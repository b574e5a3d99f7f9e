"""Schemas of the invoice-line tables.

The raw table holds one row per invoice line with eight columns, no key, and
nulls allowed everywhere. Cleaning adds ``total_amount``.
"""

from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

PRICE_TYPE = T.DecimalType(18, 4)
AMOUNT_TYPE = T.DecimalType(28, 4)
SUM_TYPE = T.DecimalType(38, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

CLEAN_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("total_amount", AMOUNT_TYPE)])

# The export feed as landed: file name, line number, and the eight fields as text.
FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_COLUMNS]
)

# Typed feed lines: the raw schema keyed by file and line, plus the sale month.
LANDED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + RAW_SCHEMA.fields
    + [T.StructField("invoice_month", T.DateType())]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)

# Stretches of feed lines that have been landed or quarantined.
TAKEN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("last_line", T.LongType()),
    ]
)
