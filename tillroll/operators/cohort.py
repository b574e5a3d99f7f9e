"""Cohort retention: customers grouped by their first month of purchase.

Lines are first reduced to one row per customer and month (bounded by the
calendar span, whatever the volume), so finding a customer's first month never
sees single lines. The grid of
cohorts x month offsets is small (months squared) and is zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import month_start, pct, year_month
from tillroll.operators.prepare import SALES_SQL
from tillroll.schema import SUM_TYPE


def cohort_activity(sales: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per (customer, active month): cohort_month, order_month, cohort_index."""
    groups = list(groups)
    months = sales.select(*groups, "customer_id", month_start("invoice_date").alias("_month")).distinct()
    own = Window.partitionBy(*groups, "customer_id")
    rows = months.withColumn("_cohort", F.min("_month").over(own)).where("_month is not null")
    index = (F.year("_month") - F.year("_cohort")) * 12 + (F.month("_month") - F.month("_cohort"))
    return rows.select(
        *groups,
        "customer_id",
        year_month("_cohort").alias("cohort_month"),
        year_month("_month").alias("order_month"),
        index.cast("int").alias("cohort_index"),
    )


def cohort_counts(sales: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Active customers per cohort and offset on the full zero-filled grid."""
    groups = list(groups)
    activity = cohort_activity(sales, groups)
    cells = activity.groupBy(*groups, "cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("customers")
    )
    cohorts = cells.select(*groups, "cohort_month").distinct()
    offsets = cells.select(*groups, "cohort_index").distinct()
    grid = cohorts.join(offsets, groups) if groups else cohorts.crossJoin(offsets)
    return grid.join(cells, [*groups, "cohort_month", "cohort_index"], "left").select(
        *groups,
        "cohort_month",
        "cohort_index",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def cohort_retention(sales: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Grid cells with retention_pct: customers as a percent of the cohort at offset 0."""
    groups = list(groups)
    counts = cohort_counts(sales, groups)
    # The grid is months x months per group: a small table.
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(
        Window.partitionBy(*groups, "cohort_month")
    )
    return counts.withColumn("retention_pct", pct(F.col("customers"), size))


def cohort_revenue_retention(sales: DataFrame) -> DataFrame:
    """Revenue of every cohort and offset on the full grid, also as a percent of the cohort's first month."""
    months = sales.groupBy("customer_id", year_month("invoice_date").alias("order_month")).agg(
        F.sum("total_amount").alias("_amount")
    )
    own = Window.partitionBy("customer_id")
    first = F.to_date(F.min("order_month").over(own), "yyyy-MM")
    index = F.months_between(F.to_date("order_month", "yyyy-MM"), "_cohort").cast("int")
    cells = (
        months.withColumn("_cohort", first)
        .groupBy(year_month("_cohort").alias("cohort_month"), index.alias("cohort_index"))
        .agg(F.sum("_amount").alias("_amount"))
    )
    grid = cells.select("cohort_month").distinct().crossJoin(cells.select("cohort_index").distinct())
    revenue = F.coalesce("_amount", F.lit(0)).cast(SUM_TYPE)
    full = grid.join(cells, ["cohort_month", "cohort_index"], "left").withColumn("revenue", revenue).drop("_amount")
    start = F.max(F.when(F.col("cohort_index") == 0, F.col("revenue"))).over(Window.partitionBy("cohort_month"))
    return full.withColumn("revenue_pct", pct(F.col("revenue"), start))


def cohort_offsets(retention: DataFrame) -> list[int]:
    """The month offsets on the grid, ascending (a handful of integers, bounded by the calendar)."""
    return sorted(r[0] for r in retention.select("cohort_index").distinct().collect())


def cohort_matrix(
    retention: DataFrame,
    value: str = "retention_pct",
    max_periods: int | None = 6,
    offsets: list[int] | None = None,
) -> DataFrame:
    """Cohorts as rows and month offsets as columns, holding ``value`` (counts or percents).

    ``max_periods`` keeps the first offsets that occur; ``None`` keeps them all.
    Offsets are read first, unless given, to fix the columns.
    """
    offsets = cohort_offsets(retention) if offsets is None else list(offsets)
    if max_periods is not None:
        offsets = offsets[:max_periods]
    wide = retention.groupBy("cohort_month").pivot("cohort_index", offsets).agg(F.first(value))
    return wide.select(
        "cohort_month", *[F.col(str(o)).alias(f"offset_{o}") for o in offsets]
    ).orderBy("cohort_month")


def cohort_summary(retention: DataFrame) -> DataFrame:
    """Number of cohorts and the unweighted mean retention at offsets 1 and 2.

    Offset 1's mean is 0 and offset 2's null when the offset is not on the grid.
    """
    return retention.agg(
        F.countDistinct("cohort_month").alias("cohorts"),
        F.coalesce(F.avg(F.when(F.col("cohort_index") == 1, F.col("retention_pct"))), F.lit(0.0)).alias(
            "offset1_pct"
        ),
        F.avg(F.when(F.col("cohort_index") == 2, F.col("retention_pct"))).alias("offset2_pct"),
    )


def best_cohort(retention: DataFrame) -> DataFrame:
    """The cohort with the highest offset-1 retention (earliest on a tie); no row without offset 1."""
    return (
        retention.filter(F.col("cohort_index") == 1)
        .orderBy(F.col("retention_pct").desc(), F.col("cohort_month"))
        .limit(1)
        .select("cohort_month", "retention_pct")
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

COHORT_ACTIVITY_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM ({SALES_SQL})),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM cm)
SELECT customer_id, strftime(cohort, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS order_month,
       CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER) AS cohort_index
FROM c
"""

COHORT_COUNTS_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
cells AS (SELECT cohort_month, cohort_index, count(*) AS customers FROM a GROUP BY 1, 2)
SELECT c.cohort_month, o.cohort_index, CAST(coalesce(cells.customers, 0) AS BIGINT) AS customers
FROM (SELECT DISTINCT cohort_month FROM cells) c CROSS JOIN (SELECT DISTINCT cohort_index FROM cells) o
LEFT JOIN cells ON cells.cohort_month = c.cohort_month AND cells.cohort_index = o.cohort_index
"""

COHORT_RETENTION_SQL = f"""
SELECT *, 100.0 * customers / max(customers) FILTER (WHERE cohort_index = 0) OVER (PARTITION BY cohort_month)
         AS retention_pct
FROM ({COHORT_COUNTS_SQL})
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
cells AS (SELECT a.cohort_month, a.cohort_index, sum(s.total_amount) AS revenue
          FROM ({SALES_SQL}) s JOIN a ON a.customer_id = s.customer_id AND a.order_month = strftime(s.invoice_date, '%Y-%m')
          GROUP BY 1, 2),
grid AS (SELECT c.cohort_month, o.cohort_index, coalesce(cells.revenue, 0) AS revenue
         FROM (SELECT DISTINCT cohort_month FROM cells) c CROSS JOIN (SELECT DISTINCT cohort_index FROM cells) o
         LEFT JOIN cells ON cells.cohort_month = c.cohort_month AND cells.cohort_index = o.cohort_index)
SELECT *, 100.0 * CAST(revenue AS DOUBLE) / CAST(max(revenue) FILTER (WHERE cohort_index = 0) OVER (PARTITION BY cohort_month) AS DOUBLE)
         AS revenue_pct
FROM grid
"""

COHORT_SUMMARY_SQL = f"""
SELECT count(DISTINCT cohort_month) AS cohorts,
       coalesce(avg(retention_pct) FILTER (WHERE cohort_index = 1), 0.0) AS offset1_pct,
       avg(retention_pct) FILTER (WHERE cohort_index = 2) AS offset2_pct
FROM ({COHORT_RETENTION_SQL})
"""

BEST_COHORT_SQL = f"""
SELECT cohort_month, retention_pct FROM ({COHORT_RETENTION_SQL}) WHERE cohort_index = 1
ORDER BY retention_pct DESC, cohort_month LIMIT 1
"""

COHORT_RETENTION_BY_COUNTRY_SQL = f"""
WITH cm AS (SELECT DISTINCT country, customer_id, date_trunc('month', invoice_date) AS m
            FROM ({SALES_SQL}) WHERE country IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY country, customer_id) AS cohort FROM cm),
a AS (SELECT country, strftime(cohort, '%Y-%m') AS cohort_month,
             CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER) AS cohort_index FROM c),
cells AS (SELECT country, cohort_month, cohort_index, count(*) AS customers FROM a GROUP BY 1, 2, 3),
grid AS (SELECT g.country, g.cohort_month, o.cohort_index
         FROM (SELECT DISTINCT country, cohort_month FROM cells) g
         JOIN (SELECT DISTINCT country, cohort_index FROM cells) o ON g.country = o.country),
filled AS (SELECT grid.*, CAST(coalesce(cells.customers, 0) AS BIGINT) AS customers
           FROM grid LEFT JOIN cells ON cells.country = grid.country AND cells.cohort_month = grid.cohort_month
                                     AND cells.cohort_index = grid.cohort_index)
SELECT *, 100.0 * customers / max(customers) FILTER (WHERE cohort_index = 0)
                              OVER (PARTITION BY country, cohort_month) AS retention_pct
FROM filled
"""
