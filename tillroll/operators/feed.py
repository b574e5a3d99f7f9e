"""The daily export feed: typing, quarantine and audits.

The feed arrives as text: one row per line of an export file, keyed by
(file_name, line_no). Redelivered files repeat their lines exactly, so a line
counts once per key. A line is accepted when its date parses and every other
non-missing number parses; otherwise it goes to the quarantine with the first
field that failed, so it can be fixed and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import amount, is_valid, month_start
from tillroll.functions.feedparse import (
    missing,
    parse_customer,
    parse_integer,
    parse_price,
    parse_time,
    text_value,
)
from tillroll.schema import RAW_COLUMNS, SUM_TYPE

KEY = ("file_name", "line_no")
CHECK_ORDER = ("invoice_date", "quantity", "unit_price", "customer_id")


def export_date(file_name: F.Column) -> F.Column:
    """The YYYY-MM-DD export day written in an export file's name."""
    return F.to_date(F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): redelivered copies are identical, so any one stands.

    Lines are dealt out by key first. Few are copies, so looking for them within
    each scan task would only sort all that the task reads.
    """
    return feed.repartition(*KEY).dropDuplicates(list(KEY))


def taken_lines(feed: DataFrame, stretch: int = 100_000) -> DataFrame:
    """The keys of ``feed`` as stretches of consecutive lines: ``file_name``, ``first_line``, ``last_line``.

    A whole file is one row per ``stretch`` lines, so the record of what has been
    taken grows with the files, not with their lines.
    """
    # A very long file is numbered in several windows.
    part = Window.partitionBy("file_name", F.floor(F.col("line_no") / stretch)).orderBy("line_no")
    gap = (F.col("line_no") - F.row_number().over(part)).alias("_gap")
    stretches = feed.select(*KEY, F.floor(F.col("line_no") / stretch).alias("_part"), gap).groupBy("file_name", "_part", "_gap")
    return stretches.agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).select("file_name", "first_line", "last_line")


def new_lines(feed: DataFrame, taken: DataFrame) -> DataFrame:
    """Distinct feed lines that lie in none of the ``taken`` stretches."""
    ends = feed.agg(F.min("file_name").alias("low"), F.max("file_name").alias("high")).first()
    # File names begin with the export day: only stretches of the same days are read.
    same_days = taken.where(F.col("file_name").between(F.lit(ends["low"]), F.lit(ends["high"])))
    known = same_days.withColumnRenamed("file_name", "_file")
    return distinct_lines(feed).join(known, (F.col("file_name") == F.col("_file")) & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left_anti")


def typed_lines(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row with typed fields, ``reason`` (first failing field or null) and ``raw_value``.

    Columns named in ``keep`` are carried through unchanged.
    """
    c = F.col
    parsed = {
        "invoice_date": parse_time(c("invoice_date")),
        "quantity": parse_integer(c("quantity")),
        "unit_price": parse_price(c("unit_price")),
        "customer_id": parse_customer(c("customer_id")),
    }
    # Each field is parsed once, before its outcome is looked at.
    feed = feed.withColumns({f"_{f}": value for f, value in parsed.items()})
    failed = {
        "invoice_date": c("_invoice_date").isNull(),
        **{f: c(f"_{f}").isNull() & ~missing(c(f)) for f in CHECK_ORDER[1:]},
    }
    reason = F.lit(None).cast("string")
    for f in reversed(CHECK_ORDER):
        reason = F.when(failed[f], F.lit(f)).otherwise(reason)
    feed = feed.withColumn("_reason", reason)
    raw = F.lit(None).cast("string")
    for f in CHECK_ORDER:
        raw = F.when(c("_reason") == f, c(f)).otherwise(raw)
    return feed.select(
        *KEY,
        text_value(c("invoice_no")).alias("invoice_no"),
        text_value(c("stock_code")).alias("stock_code"),
        text_value(c("description")).alias("description"),
        c("_quantity").alias("quantity"),
        c("_invoice_date").alias("invoice_date"),
        c("_unit_price").alias("unit_price"),
        c("_customer_id").alias("customer_id"),
        text_value(c("country")).alias("country"),
        c("_reason").alias("reason"),
        raw.alias("raw_value"),
        *keep,
    )


def accepted_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that parse, with ``invoice_month`` (first day of the sale month)."""
    return typed.filter(F.col("reason").isNull()).select(
        *KEY, *RAW_COLUMNS, month_start("invoice_date").alias("invoice_month")
    )


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that do not parse: key, reason and the failing field's text as landed."""
    return typed.filter(F.col("reason").isNotNull()).select(*KEY, "reason", "raw_value")


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Accepted distinct feed lines, typed like the line table, plus invoice_month."""
    return accepted_lines(typed_lines(distinct_lines(feed)))


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Rejected distinct feed lines with the first failing field and its text."""
    return rejected_lines(typed_lines(distinct_lines(feed)))


def feed_quality_by_file(feed: DataFrame) -> DataFrame:
    """Per export file: lines, redelivered copies, rejected lines and issues among accepted lines."""
    # Copies of a line are identical, so any one of them stands for the line.
    copies = feed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in RAW_COLUMNS]
    )
    typed = typed_lines(copies, keep=("_copies",))
    ok = F.col("reason").isNull()
    per_file = typed.groupBy("file_name").agg(
        F.sum("_copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(ok & (F.col("quantity") <= 0)).alias("nonpositive_quantity"),
        F.count_if(ok & (F.col("unit_price") <= 0)).alias("nonpositive_price"),
    )
    return per_file.select(
        "file_name",
        export_date(F.col("file_name")).alias("export_date"),
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("redelivered"),
        "rejected",
        "missing_customer",
        "nonpositive_quantity",
        "nonpositive_price",
    )


def feed_late_arrivals(landed: DataFrame) -> DataFrame:
    """Accepted lines per export day and lag (export day minus sale day, in days)."""
    lag = F.datediff(export_date(F.col("file_name")), F.to_date("invoice_date"))
    return landed.groupBy(
        export_date(F.col("file_name")).alias("export_date"), lag.cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("lines"))


def daily_revenue(landed: DataFrame) -> DataFrame:
    """Revenue, customers and orders per sale day and market (null market is its own group).

    ``landed`` is the table of landed lines, not a stream.
    """
    valid = landed.filter(is_valid()).select(
        F.to_date("invoice_date").alias("sale_date"), "country", "customer_id", "invoice_no", amount().alias("_amt")
    )
    return valid.groupBy("sale_date", "country").agg(
        F.sum("_amt").cast(SUM_TYPE).alias("revenue"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
    )


# Reference SQL (DuckDB dialect) over the landed feed ``invoice_feed``.

_MISSING = "({v} IS NULL OR lower(trim({v})) IN ('', 'nan', 'n/a'))"
_ISO = "regexp_full_match(trim(invoice_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
_US = "regexp_full_match(trim(invoice_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')"

_PARSED = f"""
SELECT file_name, line_no,
       nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, nullif(country, '') AS country,
       invoice_date AS t_date, quantity AS t_qty, unit_price AS t_price, customer_id AS t_cust,
       CASE WHEN {_ISO.format()} THEN try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S')
            WHEN {_US.format()} THEN try_strptime(trim(invoice_date), '%m/%d/%Y %H:%M') END AS p_date,
       CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS p_qty,
       CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+([.][0-9]{{1,4}})?|[.][0-9]{{1,4}})')
            THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,4)) END AS p_price,
       CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+([.]0)?')
            THEN TRY_CAST(regexp_replace(trim(customer_id), '[.]0$', '') AS BIGINT) END AS p_cust
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM invoice_feed)
"""

_TYPED = f"""
SELECT *,
  CASE WHEN p_date IS NULL THEN 'invoice_date'
       WHEN NOT {_MISSING.format(v='t_qty')} AND p_qty IS NULL THEN 'quantity'
       WHEN NOT {_MISSING.format(v='t_price')} AND p_price IS NULL THEN 'unit_price'
       WHEN NOT {_MISSING.format(v='t_cust')} AND p_cust IS NULL THEN 'customer_id' END AS reason
FROM ({_PARSED})
"""

INGEST_FEED_SQL = f"""
SELECT file_name, line_no, invoice_no, stock_code, description, p_qty AS quantity, p_date AS invoice_date,
       p_price AS unit_price, p_cust AS customer_id, country, CAST(date_trunc('month', p_date) AS DATE) AS invoice_month
FROM ({_TYPED}) WHERE reason IS NULL
"""

QUARANTINE_FEED_ROWS_SQL = f"""
SELECT file_name, line_no, reason,
       CASE reason WHEN 'invoice_date' THEN t_date WHEN 'quantity' THEN t_qty
                   WHEN 'unit_price' THEN t_price ELSE t_cust END AS raw_value
FROM ({_TYPED}) WHERE reason IS NOT NULL
"""

FEED_QUALITY_BY_FILE_SQL = f"""
WITH copies AS (SELECT file_name, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines
                FROM invoice_feed GROUP BY file_name),
t AS (SELECT file_name,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE reason IS NULL AND p_cust IS NULL) AS missing_customer,
             count(*) FILTER (WHERE reason IS NULL AND p_qty <= 0) AS nonpositive_quantity,
             count(*) FILTER (WHERE reason IS NULL AND p_price <= 0) AS nonpositive_price
      FROM ({_TYPED}) GROUP BY file_name)
SELECT c.file_name, CAST(regexp_extract(c.file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export_date,
       c.lines, c.distinct_lines, c.lines - c.distinct_lines AS redelivered, t.rejected, t.missing_customer,
       t.nonpositive_quantity, t.nonpositive_price
FROM copies c JOIN t ON c.file_name = t.file_name
"""

FEED_LATE_ARRIVALS_SQL = f"""
SELECT CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export_date,
       CAST(CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
            - CAST(invoice_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS lines
FROM ({INGEST_FEED_SQL}) GROUP BY 1, 2
"""

FEED_DAILY_REVENUE_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS sale_date, country,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
FROM ({INGEST_FEED_SQL})
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY 1, 2
"""
