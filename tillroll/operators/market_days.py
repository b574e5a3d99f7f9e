"""Stored summaries per market and day that answer any market and date filter without the sales lines.

A summary row holds the revenue and mergeable sketches of the customers and
invoices of one market on one day. Sketches are merged over the days of a
filter, so someone who buys on several days, or in several markets, counts
once. With ``2**14`` registers the estimates are off by less than one percent
as a rule, and small counts are all but exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ratio
from tillroll.operators.prepare import SALES_SQL
from tillroll.schema import SUM_TYPE

REGISTERS = 14  # as a power of two


def market_days(sales: DataFrame) -> DataFrame:
    """One row per ``country`` (null included) and ``day`` with a sale: ``revenue``, ``customers`` and ``orders`` (sketches)."""
    # Distinct first, so that sketches are fed one row per customer and invoice instead of every line.
    invoices = sales.groupBy("country", F.to_date("invoice_date").alias("day"), "customer_id", "invoice_no").agg(F.sum("total_amount").alias("revenue"))
    return invoices.groupBy("country", "day").agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"),
        F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"),
        F.hll_sketch_agg("invoice_no", REGISTERS).alias("orders"),
    )


def filtered_kpis(days: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline figures for every filter at once, from :func:`market_days` alone.

    ``filters`` has ``request_id``, ``country`` (null: all markets), ``start_date``
    and ``end_date`` (both included; null leaves the end open). A filter without
    sales gives zeros.
    """
    scope = lambda country: F.struct(country.isNull().alias("all"), F.coalesce(country, F.lit("")).alias("market"))
    merged = (F.sum("revenue").alias("revenue"), F.hll_union_agg("customers").alias("customers"), F.hll_union_agg("orders").alias("orders"))
    every = days.groupBy("day").agg(*merged).withColumn("scope", scope(F.lit(None).cast("string")))
    # Filters meet only the days of their own market, or those of all markets merged beforehand.
    rows = days.where(F.col("country").isNotNull()).withColumn("scope", scope(F.col("country"))).drop("country").unionByName(every)
    asked = filters.select("request_id", scope(F.col("country")).alias("scope"), "start_date", "end_date")
    inside = (F.col("start_date").isNull() | (F.col("day") >= F.col("start_date"))) & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    found = asked.join(rows, "scope").where(inside).groupBy("request_id").agg(*merged)
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(sketch)
    figures = filters.select("request_id").join(found, "request_id", "left").select("request_id", F.coalesce("revenue", F.lit(0)).cast(SUM_TYPE).alias("revenue"), count("customers"), count("orders"))
    return figures.withColumn("average_order_value", ratio(F.col("revenue"), F.col("orders")))


# Reference SQL (DuckDB dialect) over ``invoice_lines`` and ``report_requests``, with exact counts.

KPIS_BY_REQUEST_SQL = f"""
SELECT request_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
FROM report_requests r LEFT JOIN ({SALES_SQL}) s
  ON (r.country IS NULL OR s.country = r.country)
 AND (r.start_date IS NULL OR CAST(s.invoice_date AS DATE) >= r.start_date)
 AND (r.end_date IS NULL OR CAST(s.invoice_date AS DATE) <= r.end_date)
GROUP BY request_id
"""
