"""Report tables: executive, market and transaction detail.

A report is a named set of tables (``dict[str, DataFrame]``) built from the
sales in scope; :func:`write_report` stores each table as its own dataset
under the report's name. Reports are labelled by their filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import basket, cohort, geo, kpi, periods, prepare
from tillroll.workspace import cut_lineage

PREFIXES = {"executive": "executive_summary_", "market": "market_analysis_", "detail": "transactions_"}
SUMMARY_METRICS = (
    "filter",
    "revenue",
    "customers",
    "orders",
    "average_order_value",
    "revenue_change_pct",
    "trend",
)


def filter_label(country: str | None, start: dt.date | str | None, end: dt.date | str | None) -> str:
    """'<country or All> | <start> ~ <end>' with dates as YYYY-MM-DD."""
    return f"{country if country is not None else 'All'} | {prepare.as_day(start)} ~ {prepare.as_day(end)}"


def report_name(kind: str, label: str) -> str:
    """The report's name: kind prefix + label without spaces and with '|' as '-'."""
    return PREFIXES[kind] + label.replace(" ", "").replace("|", "-")


def report_name_col(kind: F.Column, label: F.Column) -> F.Column:
    """:func:`report_name` as a column expression."""
    prefix = F.when(kind == "executive", PREFIXES["executive"]).when(kind == "market", PREFIXES["market"]).when(
        kind == "detail", PREFIXES["detail"]
    )
    return F.concat(prefix, F.translate(F.regexp_replace(label, " ", ""), "|", "-"))


def executive_summary_table(sales: DataFrame, label: str, midpoint: DataFrame | None = None) -> DataFrame:
    """Seven rows (position, metric, number, text): label, KPIs, revenue change and trend."""
    stack = (
        "stack(7, "
        "1, 'filter', CAST(NULL AS DOUBLE), label, "
        "2, 'revenue', CAST(total_revenue AS DOUBLE), CAST(NULL AS STRING), "
        "3, 'customers', CAST(unique_customers AS DOUBLE), CAST(NULL AS STRING), "
        "4, 'orders', CAST(total_orders AS DOUBLE), CAST(NULL AS STRING), "
        "5, 'average_order_value', average_order_value, CAST(NULL AS STRING), "
        "6, 'revenue_change_pct', revenue_delta_pct, CAST(NULL AS STRING), "
        "7, 'trend', CAST(NULL AS DOUBLE), trend"
        ") AS (position, metric, number, text)"
    )
    return periods.headline(sales, midpoint=midpoint).withColumn("label", F.lit(label)).selectExpr(stack).select(
        F.col("position").cast("int").alias("position"), "metric", "number", "text"
    )


def executive_report(sales: DataFrame, label: str, detail_rows: int = 3000, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """Summary, monthly revenue, top five products by revenue and the first detail lines.

    ``totals`` may hold the ``invoice_totals`` of the same lines, where they are known.
    """
    midpoint = None if totals is None else periods.midpoint_of_totals(totals)
    summed = sales if totals is None else totals
    return {
        "summary": executive_summary_table(summed, label, midpoint),
        "monthly_revenue": kpi.monthly_revenue(summed),
        "top_products": kpi.top_products_by_revenue(sales, 5),
        "detail": prepare.detail_lines(sales, detail_rows),
    }


def market_report(sales: DataFrame, label: str, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """Label, revenue by market, product pairs at their defaults and the full retention matrix.

    ``totals`` may hold the ``invoice_totals`` of the same lines, where they are known.
    """
    spark = sales.sparkSession
    summed = sales if totals is None else totals
    retention = cut_lineage(cohort.cohort_retention(summed))  # a small grid, read for the offsets and both matrices
    offsets = cohort.cohort_offsets(retention)
    return {
        "filter": spark.createDataFrame([(label,)], "label STRING"),
        "country_revenue": geo.country_revenue(summed),
        "product_pairs": basket.product_pairs(sales),
        "cohort_retention": cohort.cohort_matrix(retention, "retention_pct", None, offsets),
        "cohort_customers": cohort.cohort_matrix(retention, "customers", None, offsets),
    }


def detail_report(sales: DataFrame, n: int | None = 5000) -> dict[str, DataFrame]:
    """The first ``n`` sales lines in the fixed detail order (all with ``n=None``)."""
    return {"lines": prepare.detail_lines(sales, n)}


def build_report(kind: str, sales: DataFrame, label: str, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    if kind == "executive":
        return executive_report(sales, label, totals=totals)
    if kind == "market":
        return market_report(sales, label, totals)
    if kind == "detail":
        return detail_report(sales)
    raise ValueError(f"unknown report kind: {kind}")


def write_report(tables: dict[str, DataFrame], out_dir: str, name: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every table of a report under ``out_dir/name/<table>``; returns their paths.

    Paths are new for each report, so an existing result is never replaced.
    """
    paths = {}
    for table, df in tables.items():
        path = f"{out_dir}/{name}/{table}"
        df.write.mode("errorifexists").format(fmt).save(path)
        paths[table] = path
    return paths


# Reference SQL (DuckDB dialect) over ``invoice_lines`` and ``report_requests``.

_BOUNDS = f"SELECT CAST(min(invoice_date) AS DATE) AS lo, CAST(max(invoice_date) AS DATE) AS hi FROM ({prepare.SALES_SQL})"

DETAIL_REPORT_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, total_amount
FROM ({prepare.SALES_SQL})
ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
         quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
LIMIT 5000
"""

EXECUTIVE_REPORT_SQL = f"""
WITH k AS ({kpi.KPIS_SQL}), p AS ({periods.PERIOD_COMPARISON_SQL}), b AS ({_BOUNDS})
SELECT * FROM (
  SELECT 1 AS position, 'filter' AS metric, CAST(NULL AS DOUBLE) AS number,
         'All | ' || strftime(b.lo, '%Y-%m-%d') || ' ~ ' || strftime(b.hi, '%Y-%m-%d') AS text FROM b
  UNION ALL SELECT 2, 'revenue', CAST(total_revenue AS DOUBLE), NULL FROM k
  UNION ALL SELECT 3, 'customers', CAST(unique_customers AS DOUBLE), NULL FROM k
  UNION ALL SELECT 4, 'orders', CAST(total_orders AS DOUBLE), NULL FROM k
  UNION ALL SELECT 5, 'average_order_value', average_order_value, NULL FROM k
  UNION ALL SELECT 6, 'revenue_change_pct', revenue_delta_pct, NULL FROM p
  UNION ALL SELECT 7, 'trend', NULL, trend FROM p)
"""

REPORT_BATCH_SQL = f"""
WITH clean AS ({prepare.SALES_SQL}), b AS (SELECT CAST(min(invoice_date) AS DATE) AS lo, CAST(max(invoice_date) AS DATE) AS hi FROM clean),
r AS (SELECT request_id, kind, country, coalesce(start_date, b.lo) AS s, coalesce(end_date, b.hi) AS e
      FROM report_requests CROSS JOIN b),
c AS (SELECT r.request_id, count(clean.invoice_date) AS n
      FROM r LEFT JOIN clean ON CAST(clean.invoice_date AS DATE) BETWEEN r.s AND r.e
                          AND (r.country IS NULL OR clean.country = r.country)
      GROUP BY r.request_id),
l AS (SELECT r.*, c.n, coalesce(r.country, 'All') || ' | ' || strftime(r.s, '%Y-%m-%d') || ' ~ ' || strftime(r.e, '%Y-%m-%d') AS label
      FROM r JOIN c USING (request_id))
SELECT request_id, kind, label,
       CASE kind WHEN 'executive' THEN 'executive_summary_' WHEN 'market' THEN 'market_analysis_' ELSE 'transactions_' END
         || replace(replace(label, ' ', ''), '|', '-') AS report_name,
       CASE WHEN s > e THEN 'invalid' WHEN n = 0 THEN 'empty' ELSE 'written' END AS status,
       CASE WHEN s <= e AND n > 0 THEN n ELSE 0 END AS line_count
FROM l
"""

REQUESTS_BY_MARKET_SQL = f"""
SELECT q.country, strftime(q.requested_at, '%Y-%m') AS request_month, count(*) AS requests
FROM ({REPORT_BATCH_SQL}) r JOIN report_requests q USING (request_id) WHERE r.status = 'written' GROUP BY 1, 2
"""
