"""Market rankings and shares.

Markets are few (dozens) while lines are many, so every ranking first reduces
lines to one row per country with a partial (map-side) aggregation; shares
and top-n cuts then run on that small result. Lines are never partitioned or
windowed by country: one market holds most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import pct, ratio
from tillroll.operators.prepare import SALES_SQL, VALID_LINES_SQL
from tillroll.schema import SUM_TYPE


def _by_country(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("total_amount").cast(SUM_TYPE).alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("orders"),
        )
    )


def country_stats(dated: DataFrame, n: int | None = None) -> DataFrame:
    """Markets by revenue with customers, orders and share of non-null-country revenue.

    The share is taken before the top-``n`` cut; ``n=None`` keeps every market.
    """
    per = _by_country(dated)
    # The window runs over one row per market, a set bounded by the number of markets.
    shared = per.withColumn(
        "revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    )
    ordered = shared.orderBy(F.col("revenue").desc(), F.col("country"))
    return ordered if n is None else ordered.limit(n)


def home_market_share(dated: DataFrame, home: str = "United Kingdom", stats: DataFrame | None = None) -> DataFrame:
    """The home market's share of non-null-country revenue; no row without home sales.

    ``stats`` may hold the :func:`country_stats` of the same lines, where they are known.
    """
    stats = country_stats(dated) if stats is None else stats
    return stats.filter(F.col("country") == F.lit(home)).select("country", "revenue_share")


def overseas_top_markets(dated: DataFrame, home: str = "United Kingdom", n: int = 5, stats: DataFrame | None = None) -> DataFrame:
    """The ``n`` largest markets other than home, with shares of all markets' revenue.

    ``stats`` may hold the :func:`country_stats` of the same lines, where they are known.
    """
    stats = country_stats(dated) if stats is None else stats
    return (
        stats.filter(F.col("country") != F.lit(home))
        .orderBy(F.col("revenue").desc(), F.col("country"))
        .limit(n)
    )


def top_market(valid: DataFrame) -> DataFrame:
    """The market with the most revenue over all valid lines, and its percent of all revenue.

    The denominator includes lines with no country; no row when no valid line
    has a country.
    """
    markets = valid.groupBy("country").agg(F.sum("total_amount").cast(SUM_TYPE).alias("revenue"))
    named = F.when(F.col("country").isNotNull(), F.struct((-F.col("revenue")).alias("rank"), "country", "revenue"))
    top = markets.agg(F.sum("revenue").alias("_all"), F.min(named).alias("_top")).filter(F.col("_top").isNotNull())
    return top.select("_top.country", "_top.revenue", pct(F.col("_top.revenue"), F.col("_all")).alias("revenue_pct"))


def country_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and customers per market for reports, obeying both filters."""
    return (
        sales.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("total_amount").cast(SUM_TYPE).alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .orderBy(F.col("revenue").desc(), F.col("country"))
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

_PER_COUNTRY = f"""
SELECT country, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
FROM ({SALES_SQL}) WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_STATS_SQL = f"""
SELECT country, revenue, customers, orders,
       CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS revenue_share
FROM ({_PER_COUNTRY}) ORDER BY revenue DESC, country
"""

HOME_MARKET_SHARE_SQL = f"""
SELECT country, revenue_share FROM ({COUNTRY_STATS_SQL}) WHERE country = 'United Kingdom'
"""

OVERSEAS_TOP_MARKETS_SQL = f"""
SELECT * FROM ({COUNTRY_STATS_SQL}) WHERE country <> 'United Kingdom'
ORDER BY revenue DESC, country LIMIT 5
"""

TOP_MARKET_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
SELECT country, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       100.0 * CAST(sum(total_amount) AS DOUBLE) / (SELECT CAST(sum(total_amount) AS DOUBLE) FROM v) AS revenue_pct
FROM v WHERE country IS NOT NULL GROUP BY country ORDER BY revenue DESC, country LIMIT 1
"""

COUNTRY_REVENUE_SQL = f"""
SELECT country, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue, count(DISTINCT customer_id) AS customers
FROM ({SALES_SQL}) WHERE country IS NOT NULL GROUP BY country ORDER BY revenue DESC, country
"""
