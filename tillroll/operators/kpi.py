"""Headline KPIs, monthly revenue and product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_valid, pct, ratio, year_month
from tillroll.operators.prepare import SALES_SQL
from tillroll.schema import SUM_TYPE


def _revenue(col: str = "total_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


def kpis(sales: DataFrame) -> DataFrame:
    """Revenue, distinct customers, distinct invoices and revenue per invoice (one row)."""
    agg = sales.agg(
        _revenue().alias("total_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("invoice_no").alias("total_orders"),
    )
    return agg.withColumn(
        "average_order_value", ratio(F.col("total_revenue"), F.col("total_orders"))
    )


def kpis_by_country(sales: DataFrame) -> DataFrame:
    """:func:`kpis` for every non-null market at once, one row per country."""
    return (
        sales.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            _revenue().alias("total_revenue"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.countDistinct("invoice_no").alias("total_orders"),
        )
        .withColumn("average_order_value", ratio(F.col("total_revenue"), F.col("total_orders")))
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month that has sales, in month order."""
    return (
        sales.groupBy(year_month("invoice_date").alias("year_month"))
        .agg(_revenue().alias("revenue"))
        .orderBy("year_month")
    )


def monthly_kpis_by_country(sales: DataFrame) -> DataFrame:
    """Revenue, active customers and orders per market and calendar month."""
    return (
        sales.filter(F.col("country").isNotNull())
        .groupBy("country", year_month("invoice_date").alias("year_month"))
        .agg(
            _revenue().alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("orders"),
        )
    )


def returns_by_country(raw: DataFrame) -> DataFrame:
    """Returned goods per market and month beside that market-month's sales.

    Returns are dated lines with a negative quantity and a price (cancellations
    and adjustments, with or without a customer). Per (country, year_month)
    with a return or a sale: returned lines and units, returned value
    (positive), sales value of the valid lines, and the return rate in percent
    of sales (null without sales). One pass with map-side partial aggregation.
    """
    dated = raw.filter(F.col("invoice_date").isNotNull() & F.col("country").isNotNull())
    is_return = (F.col("quantity") < 0) & F.col("unit_price").isNotNull()
    value = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    per = dated.groupBy("country", year_month("invoice_date").alias("year_month")).agg(
        F.count_if(is_return).alias("returned_lines"),
        F.coalesce(-F.sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(-F.sum(F.when(is_return, value)), F.lit(0)).cast(SUM_TYPE).alias("returned_value"),
        F.coalesce(F.sum(F.when(is_valid(), value)), F.lit(0)).cast(SUM_TYPE).alias("sales_value"),
    )
    kept = per.filter((F.col("returned_lines") > 0) | (F.col("sales_value") > 0))
    return kept.withColumn("return_rate_pct", pct(F.col("returned_value"), F.col("sales_value"), None))


def _top_products(sales: DataFrame, measure, name: str, n: int) -> DataFrame:
    return (
        sales.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(measure.alias(name))
        .orderBy(F.col(name).desc(), "stock_code", "description")
        .limit(n)
    )


def top_products_by_quantity(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (stock_code, description) pairs with the most units."""
    return _top_products(sales, F.sum("quantity").cast("bigint"), "quantity", n)


def top_products_by_revenue(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (stock_code, description) pairs with the most revenue."""
    return _top_products(sales, _revenue(), "revenue", n)


def product_catalogue(sales: DataFrame) -> DataFrame:
    """One row per product code: its usual name, how many names it had, first and last sale, units and revenue.

    The usual name stands on most of the code's lines (the smallest on a tie).
    Lines without a name count towards the totals.
    """
    names = (
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.min("invoice_date").alias("_first"),
            F.max("invoice_date").alias("_last"),
            F.sum("quantity").alias("_units"),
            F.sum("total_amount").alias("_amount"),
        )
    )
    named = F.when(F.col("description").isNotNull(), F.struct((-F.col("_lines")).alias("rank"), "description"))
    return names.groupBy("stock_code").agg(
        F.min(named)["description"].alias("description"),
        F.count("description").alias("names"),
        F.min("_first").alias("first_sale"),
        F.max("_last").alias("last_sale"),
        F.sum("_units").cast("bigint").alias("quantity"),
        _revenue("_amount").alias("revenue"),
    )


def best_seller(sales: DataFrame) -> DataFrame:
    """Top description by units, and its percent of all units (null names included).

    One row; 'N/A' with 0 and 0 when no line has a description.
    """
    units = sales.groupBy("description").agg(F.sum("quantity").alias("quantity"))
    named = F.when(F.col("description").isNotNull(), F.struct((-F.col("quantity")).alias("rank"), "description", "quantity"))
    top = units.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_all_units"), F.min(named).alias("_top"))
    return top.select("_all_units", "_top.description", "_top.quantity").select(
        F.coalesce(F.col("description"), F.lit("N/A")).alias("description"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        pct(F.coalesce(F.col("quantity"), F.lit(0)), F.col("_all_units")).alias("quantity_pct"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, default filters.

KPIS_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,4)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT invoice_no) AS total_orders,
       CASE WHEN count(DISTINCT invoice_no) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / count(DISTINCT invoice_no) END
         AS average_order_value
FROM ({SALES_SQL})
"""

KPIS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT invoice_no) AS average_order_value
FROM ({SALES_SQL}) WHERE country IS NOT NULL GROUP BY country
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
FROM ({SALES_SQL}) GROUP BY 1 ORDER BY 1
"""

MONTHLY_KPIS_BY_COUNTRY_SQL = f"""
SELECT country, strftime(invoice_date, '%Y-%m') AS year_month,
       CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
FROM ({SALES_SQL}) WHERE country IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY 1, 2 ORDER BY quantity DESC, stock_code, description LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT stock_code, description, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY 1, 2 ORDER BY revenue DESC, stock_code, description LIMIT 5
"""

BEST_SELLER_SQL = f"""
WITH s AS ({SALES_SQL}),
top AS (SELECT description, sum(quantity) AS q FROM s WHERE description IS NOT NULL
        GROUP BY 1 ORDER BY q DESC, description LIMIT 1),
tot AS (SELECT coalesce(sum(quantity), 0) AS u FROM s)
SELECT coalesce(top.description, 'N/A') AS description, CAST(coalesce(top.q, 0) AS BIGINT) AS quantity,
       CASE WHEN tot.u = 0 THEN 0.0 ELSE 100.0 * coalesce(top.q, 0) / tot.u END AS quantity_pct
FROM tot LEFT JOIN top ON true
"""

RETURNS_BY_COUNTRY_SQL = """
SELECT country, strftime(invoice_date, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE quantity < 0 AND unit_price IS NOT NULL) AS returned_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0 AND unit_price IS NOT NULL), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(-sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                      FILTER (WHERE quantity < 0 AND unit_price IS NOT NULL), 0) AS DECIMAL(38,4)) AS returned_value,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                      FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0), 0) AS DECIMAL(38,4))
         AS sales_value,
       CASE WHEN coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                          FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0), 0) = 0 THEN NULL
            ELSE 100.0 * CAST(coalesce(-sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                                        FILTER (WHERE quantity < 0 AND unit_price IS NOT NULL), 0) AS DOUBLE)
                 / CAST(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                        FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0) AS DOUBLE) END
         AS return_rate_pct
FROM invoice_lines
WHERE invoice_date IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE quantity < 0 AND unit_price IS NOT NULL) > 0
    OR coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price)
                FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0), 0) > 0
"""

PRODUCT_CATALOGUE_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL),
n AS (SELECT stock_code, description, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) AS r
      FROM s WHERE description IS NOT NULL GROUP BY stock_code, description)
SELECT s.stock_code, max(n.description) AS description, count(DISTINCT s.description) AS names,
       min(invoice_date) AS first_sale, max(invoice_date) AS last_sale,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_amount) AS revenue
FROM s LEFT JOIN n ON n.stock_code = s.stock_code AND n.r = 1 GROUP BY s.stock_code
"""
