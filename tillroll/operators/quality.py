"""Data-quality audit of the raw lines.

Every check but one is a property of the row, counted in one pass. Repeated rows
are found by their fingerprints and then compared in all eight columns. Nulls
group together, as they must for duplicate detection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_valid, pct, whole_days
from tillroll.schema import RAW_COLUMNS

CHECKS = (
    ("total", "baseline"),
    ("missing_customer", "filter"),
    ("quantity_nonpositive", "filter"),
    ("price_nonpositive", "filter"),
    ("duplicates", "audit"),
    ("valid", "keep"),
)
BITMAP_WORDS = 1 << 20  # of 64 bits each


def fingerprint() -> Column:
    """A 64-bit hash of all columns of a raw line; equal lines have equal fingerprints."""
    # A null leaves a hash as it is, so which columns are null is hashed too.
    return F.xxhash64(*RAW_COLUMNS, F.concat(*[F.col(c).isNull().cast("string") for c in RAW_COLUMNS]))


def duplicate_rows(raw: DataFrame, hashed: Column | None = None) -> DataFrame:
    """Copies beyond the first among rows equal in all eight columns (one row).

    Only fingerprints of eight bytes are shuffled for all rows. They are dealt out
    before they are compared, since a scan task would have to hold all of its own.
    Those that repeat set four bits each in one word of a table of fixed size, which
    every scan task gets. Whole rows are compared where all four bits are set, so a
    chance collision does no harm.
    """
    prints = raw.withColumn("_print", fingerprint() if hashed is None else hashed)
    word = F.pmod(F.shiftright("_print", 24), F.lit(BITMAP_WORDS)).alias("_word")
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright("_print", at).bitwiseAND(63).cast("int")) for at in (0, 6, 12, 18)]
    mark = reduce(Column.bitwiseOR, bits)
    same = Window.partitionBy("_print").orderBy("_print")
    dealt = prints.select("_print", F.lag(F.lit(True)).over(same).alias("_again"))
    bitmap = dealt.filter("_again").groupBy(word).agg(F.bit_or(mark).alias("_bits"))
    return (
        prints.withColumn("_word", word)
        .join(F.broadcast(bitmap), "_word")
        .filter(F.col("_bits").bitwiseAND(mark) == mark)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def _counts(raw: DataFrame) -> DataFrame:
    """One row of check counts: one pass over the rows, and the comparison of repeated ones."""
    rows = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_nonpositive"),
        F.count_if(F.col("unit_price") <= 0).alias("price_nonpositive"),
        F.count_if(is_valid()).alias("valid"),
    )
    # Two one-row frames.
    return rows.crossJoin(duplicate_rows(raw).withColumnRenamed("duplicate_rows", "duplicates"))


def quality_checks(raw: DataFrame) -> DataFrame:
    """Six audit rows: check_name, row_count, row_pct (of all rows) and action."""
    counts = _counts(raw)
    stack = ", ".join(f"'{name}', {name}, '{action}'" for name, action in CHECKS)
    long = counts.selectExpr("total AS _total", f"stack({len(CHECKS)}, {stack}) AS (check_name, row_count, action)")
    return long.select(
        "check_name",
        "row_count",
        pct(F.col("row_count"), F.col("_total")).alias("row_pct"),
        "action",
    )


def issue_distribution(raw: DataFrame) -> DataFrame:
    """The three filtering checks and their row counts, zero counts included."""
    return raw.agg(
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_nonpositive"),
        F.count_if(F.col("unit_price") <= 0).alias("price_nonpositive"),
    ).selectExpr(
        "stack(3, 'missing_customer', missing_customer, 'quantity_nonpositive', quantity_nonpositive,"
        " 'price_nonpositive', price_nonpositive) AS (check_name, row_count)"
    )


def cleaning_summary(raw: DataFrame) -> DataFrame:
    """Raw rows, valid rows, percent removed and distinct markets among valid rows."""
    valid = is_valid()
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.countDistinct(F.when(valid, F.col("country"))).alias("countries"),
    )
    removed = F.when(F.col("raw_rows") == 0, F.lit(0.0)).otherwise(
        100.0 * (1.0 - F.col("valid_rows").cast("double") / F.col("raw_rows").cast("double"))
    )
    return agg.select("raw_rows", "valid_rows", removed.alias("removed_pct"), "countries")


def date_coverage(raw: DataFrame) -> DataFrame:
    """First day, last day and whole days + 1 covered by raw and by valid lines."""
    valid_ts = F.when(is_valid(), F.col("invoice_date"))
    agg = raw.agg(
        F.min("invoice_date").alias("raw_lo"),
        F.max("invoice_date").alias("raw_hi"),
        F.min(valid_ts).alias("valid_lo"),
        F.max(valid_ts).alias("valid_hi"),
    )
    long = agg.selectExpr(
        "stack(2, 'raw', raw_lo, raw_hi, 'valid', valid_lo, valid_hi) AS (scope, lo, hi)"
    )
    return long.select(
        "scope",
        F.to_date("lo").alias("first_date"),
        F.to_date("hi").alias("last_date"),
        (whole_days("lo", "hi") + 1).cast("bigint").alias("days"),
    )


def quality_verdict(raw: DataFrame, missing_limit_pct: float = 20.0) -> DataFrame:
    """One-row verdict: usable share, missing customers, returns, zero prices, markets, period.

    ``status`` is 'warning' when more than ``missing_limit_pct`` percent of
    rows have no customer, else 'success'.
    """
    valid = is_valid()
    agg = raw.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(valid).alias("_valid"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customers"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("nonpositive_price"),
        F.countDistinct(F.when(valid, F.col("country"))).alias("countries"),
        F.to_date(F.min(F.when(valid, F.col("invoice_date")))).alias("first_valid_date"),
        F.to_date(F.max(F.when(valid, F.col("invoice_date")))).alias("last_valid_date"),
    )
    missing_pct = pct(F.col("missing_customers"), F.col("_n"))
    return agg.select(
        pct(F.col("_valid"), F.col("_n")).alias("valid_pct"),
        "missing_customers",
        missing_pct.alias("missing_pct"),
        "nonpositive_quantity",
        "nonpositive_price",
        "countries",
        "first_valid_date",
        "last_valid_date",
        F.when(missing_pct > missing_limit_pct, "warning").otherwise("success").alias("status"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``.

_VALID = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"

QUALITY_CHECKS_SQL = f"""
WITH g AS (SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                  customer_id, country, count(*) AS n
           FROM invoice_lines GROUP BY ALL),
c AS (SELECT coalesce(sum(n), 0) AS total,
             coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS missing_customer,
             coalesce(sum(n) FILTER (WHERE quantity <= 0), 0) AS quantity_nonpositive,
             coalesce(sum(n) FILTER (WHERE unit_price <= 0), 0) AS price_nonpositive,
             coalesce(sum(n - 1), 0) AS duplicates,
             coalesce(sum(n) FILTER (WHERE {_VALID}), 0) AS valid
      FROM g)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * row_count / total END AS row_pct, action
FROM c, LATERAL (VALUES ('total', total, 'baseline'), ('missing_customer', missing_customer, 'filter'),
                        ('quantity_nonpositive', quantity_nonpositive, 'filter'),
                        ('price_nonpositive', price_nonpositive, 'filter'),
                        ('duplicates', duplicates, 'audit'), ('valid', valid, 'keep'))
     AS t(check_name, row_count, action)
"""

DUPLICATE_ROWS_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM invoice_lines
      GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
"""

ISSUE_DISTRIBUTION_SQL = """
SELECT 'missing_customer' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS row_count FROM invoice_lines
UNION ALL SELECT 'quantity_nonpositive', count(*) FILTER (WHERE quantity <= 0) FROM invoice_lines
UNION ALL SELECT 'price_nonpositive', count(*) FILTER (WHERE unit_price <= 0) FROM invoice_lines
"""

CLEANING_SUMMARY_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE {_VALID}) AS valid_rows,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * (1.0 - (count(*) FILTER (WHERE {_VALID}))::DOUBLE / count(*)) END AS removed_pct,
       count(DISTINCT country) FILTER (WHERE {_VALID}) AS countries
FROM invoice_lines
"""

DATE_COVERAGE_SQL = f"""
WITH s AS (
  SELECT 'raw' AS scope, min(invoice_date) AS lo, max(invoice_date) AS hi FROM invoice_lines
  UNION ALL
  SELECT 'valid', min(invoice_date), max(invoice_date) FROM invoice_lines WHERE {_VALID})
SELECT scope, CAST(lo AS DATE) AS first_date, CAST(hi AS DATE) AS last_date,
       CAST((epoch_us(hi) - epoch_us(lo)) // 86400000000 + 1 AS BIGINT) AS days
FROM s
"""

QUALITY_VERDICT_SQL = f"""
WITH a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE {_VALID}) AS v,
         count(*) FILTER (WHERE customer_id IS NULL) AS missing_customers,
         count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
         count(*) FILTER (WHERE unit_price <= 0) AS nonpositive_price,
         count(DISTINCT country) FILTER (WHERE {_VALID}) AS countries,
         CAST(min(invoice_date) FILTER (WHERE {_VALID}) AS DATE) AS first_valid_date,
         CAST(max(invoice_date) FILTER (WHERE {_VALID}) AS DATE) AS last_valid_date
  FROM invoice_lines)
SELECT CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * v / n END AS valid_pct, missing_customers,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * missing_customers / n END AS missing_pct,
       nonpositive_quantity, nonpositive_price, countries, first_valid_date, last_valid_date,
       CASE WHEN n > 0 AND 100.0 * missing_customers / n > 20 THEN 'warning' ELSE 'success' END AS status
FROM a
"""
