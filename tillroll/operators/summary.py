"""One-row panels that combine KPIs, the period split, the best seller and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ratio
from tillroll.operators.geo import TOP_MARKET_SQL, top_market
from tillroll.operators.kpi import BEST_SELLER_SQL, KPIS_SQL, best_seller
from tillroll.operators.periods import PERIOD_COMPARISON_SQL, headline
from tillroll.schema import SUM_TYPE


def overview(sales: DataFrame) -> DataFrame:
    """One row that both panels are read from: KPIs, the period split and the best seller."""
    best = best_seller(sales).select(
        F.col("description").alias("best_seller"),
        F.col("quantity").alias("best_seller_quantity"),
        F.col("quantity_pct").alias("best_seller_pct"),
    )
    return headline(sales).crossJoin(best)  # one row each


def kpi_insights(sales: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Revenue and orders per customer, order value, the best seller's unit share and the trend.

    One row; none when there are no sales. ``known`` may hold the
    :func:`overview` of the same sales.
    """
    base = overview(sales) if known is None else known
    return base.filter(F.col("unique_customers") > 0).select(
        ratio(F.col("total_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
        ratio(F.col("total_orders"), F.col("unique_customers")).alias("orders_per_customer"),
        "average_order_value",
        "best_seller",
        "best_seller_pct",
        "revenue_delta_pct",
        "trend",
    )


def executive_summary(
    sales: DataFrame, valid: DataFrame, country: str | None = None, known: DataFrame | None = None
) -> DataFrame:
    """KPIs, period deltas, best seller, the leading (or selected) market and a decline alert.

    Without ``country`` the market line is the all-time top market over every
    valid line; with one, it is that market and the filtered revenue. ``known``
    may hold the :func:`overview` of the same sales.
    """
    base = overview(sales) if known is None else known
    if country is None:
        top = top_market(valid).select(
            F.col("country").alias("market"),
            F.col("revenue").alias("market_revenue"),
            F.col("revenue_pct").alias("market_pct"),
        )
        base = base.join(top, how="left")
    else:
        base = base.select(
            "*",
            F.lit(country).alias("market"),
            F.col("total_revenue").cast(SUM_TYPE).alias("market_revenue"),
            F.lit(None).cast("double").alias("market_pct"),
        )
    return base.select(
        "total_revenue",
        "unique_customers",
        "total_orders",
        "average_order_value",
        "revenue_delta_pct",
        "orders_delta_pct",
        "trend",
        "best_seller",
        "best_seller_quantity",
        "market",
        "market_revenue",
        "market_pct",
        (F.col("trend") == "decline").alias("alert"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full range, all markets.

KPI_INSIGHTS_SQL = f"""
WITH k AS ({KPIS_SQL}), b AS ({BEST_SELLER_SQL}), p AS ({PERIOD_COMPARISON_SQL})
SELECT CAST(k.total_revenue AS DOUBLE) / k.unique_customers AS revenue_per_customer,
       k.total_orders / k.unique_customers::DOUBLE AS orders_per_customer, k.average_order_value,
       b.description AS best_seller, b.quantity_pct AS best_seller_pct, p.revenue_delta_pct, p.trend
FROM k, b, p WHERE k.unique_customers > 0
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH k AS ({KPIS_SQL}), b AS ({BEST_SELLER_SQL}), p AS ({PERIOD_COMPARISON_SQL}), t AS ({TOP_MARKET_SQL})
SELECT k.total_revenue, k.unique_customers, k.total_orders, k.average_order_value,
       p.revenue_delta_pct, p.orders_delta_pct, p.trend, b.description AS best_seller,
       b.quantity AS best_seller_quantity, t.country AS market, t.revenue AS market_revenue,
       t.revenue_pct AS market_pct, p.trend = 'decline' AS alert
FROM k CROSS JOIN b CROSS JOIN p LEFT JOIN t ON true
"""
