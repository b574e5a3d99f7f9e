"""Half-over-half comparison of sales, split at the median line's time.

The midpoint is the ``invoice_date`` at 0-based position floor(n/2) among the
n sales lines sorted by time. It is found per group with the exact
order-statistic helper, so no task ever sorts all lines; the comparison
itself is then a single conditional aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.functions import ratio
from tillroll.operators.ranking import DEFAULT_ACCURACY, small_side, values_at_ranks
from tillroll.operators.prepare import SALES_SQL, filter_sales
from tillroll.schema import SUM_TYPE

# The columns of ``kpis`` and of ``period_comparison``.
TOTALS = ["total_revenue", "unique_customers", "total_orders", "average_order_value"]
COMPARISON = ["midpoint", "current_rev", "previous_rev", "current_orders", "previous_orders", "revenue_delta_pct", "orders_delta_pct", "trend"]

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(col: str = "invoice_date") -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, independent of any time zone."""
    since = f"(`{col}` - {EPOCH})"
    seconds = f"(extract(DAY FROM {since}) * 86400 + extract(HOUR FROM {since}) * 3600 + extract(MINUTE FROM {since}) * 60)"
    return F.expr(f"{seconds} * 1000000L + CAST(extract(SECOND FROM {since}) * 1000000 AS BIGINT)")


def trend_label(current: Column, previous: Column, lines: Column, band: int = 5) -> Column:
    """'growth' above +band percent, 'decline' below -band, else 'flat'; no lines: 'insufficient_data'.

    Amounts are compared as exact decimals, so a change of exactly band percent is flat.
    """
    change, edge = (current - previous) * F.lit(100), previous * F.lit(band)
    return (
        F.when(lines == 0, "insufficient_data")
        .when((previous > 0) & (change > edge), "growth")
        .when((previous > 0) & (change < -edge), "decline")
        .otherwise("flat")
    )


def delta_pct(current: Column, previous: Column) -> Column:
    """100 x (current - previous) / previous; 0 when previous is not positive."""
    prev = previous.cast("double")
    return F.when(prev > 0, 100.0 * (current.cast("double") - prev) / prev).otherwise(0.0)


def midpoints(
    sales: DataFrame, groups: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per group, the time of the line at position floor(n/2) (groups..., midpoint).

    The result holds one row per group, computed with two passes over the lines.
    """
    groups = list(groups)
    found = values_at_ranks(
        sales, ["invoice_date"], epoch_micros(), lambda n: {"mid": n // 2}, {"mid": 0.5}, groups, accuracy
    )
    rows = [(*g, found.get(g, "mid")[0]) for g in found.sizes if found.get(g, "mid") is not None]
    schema = T.StructType(
        [T.StructField(c, sales.schema[c].dataType) for c in groups]
        + [T.StructField("midpoint", T.TimestampNTZType())]
    )
    return small_side(sales.sparkSession.createDataFrame(rows, schema), len(rows))


def _halves(sales: DataFrame, mids: DataFrame, groups: list[str]) -> DataFrame:
    # ``mids`` has one row per group and comes marked for broadcast by its size.
    joined = sales.join(mids, groups) if groups else sales.crossJoin(mids)
    current = F.col("invoice_date") >= F.col("midpoint")
    return joined.groupBy(*groups).agg(
        F.max("midpoint").alias("midpoint"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(current, F.col("total_amount"))).alias("_cur"),
        F.sum(F.when(~current, F.col("total_amount"))).alias("_prev"),
        F.countDistinct(F.when(current, F.col("invoice_no"))).alias("current_orders"),
        F.countDistinct(F.when(~current, F.col("invoice_no"))).alias("previous_orders"),
    )


def _finish(halves: DataFrame, kept: list[str]) -> DataFrame:
    cur = F.coalesce(F.col("_cur"), F.lit(0)).cast(SUM_TYPE)
    prev = F.coalesce(F.col("_prev"), F.lit(0)).cast(SUM_TYPE)
    lines = F.coalesce(F.col("_lines"), F.lit(0))
    rev_delta = delta_pct(cur, prev)
    return halves.select(
        *kept,
        "midpoint",
        cur.alias("current_rev"),
        prev.alias("previous_rev"),
        F.coalesce(F.col("current_orders"), F.lit(0)).cast("bigint").alias("current_orders"),
        F.coalesce(F.col("previous_orders"), F.lit(0)).cast("bigint").alias("previous_orders"),
        rev_delta.alias("revenue_delta_pct"),
        delta_pct(F.col("current_orders"), F.col("previous_orders")).alias("orders_delta_pct"),
        trend_label(cur, prev, lines).alias("trend"),
    )


def period_comparison(sales: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: midpoint, revenue and orders of each half, their deltas and the trend.

    With no sales: null midpoint, zeros and 'insufficient_data'.
    """
    mids = midpoints(sales, (), accuracy)
    halves = _halves(sales, mids, [])
    one = sales.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return _finish(one.crossJoin(halves), [])


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Amount and number of lines per invoice, customer, market and time.

    A summary that adds up amounts or counts customers, invoices or months gives
    the same result from these rows as from the lines, and reads far fewer.
    """
    return sales.groupBy("country", "invoice_date", "invoice_no", "customer_id").agg(
        F.sum("total_amount").cast(SUM_TYPE).alias("total_amount"), F.count(F.lit(1)).alias("lines")
    )


def midpoint_of_totals(totals: DataFrame) -> DataFrame:
    """The time of the line at position floor(n/2), from :func:`invoice_totals` (one row, null without sales).

    The lines of each day tell the day it falls on; only that day's times are put in order.
    """
    dated = filter_sales(totals)
    days = sorted(dated.groupBy(F.to_date("invoice_date")).agg(F.sum("lines")).collect())
    at, day = sum(n for _, n in days) // 2, None
    for day, n in days:
        if at < n:
            break
        at -= n
    times = filter_sales(totals, None, day, day).groupBy("invoice_date").agg(F.sum("lines").alias("_n"))
    upto = times.withColumn("_upto", F.sum("_n").over(Window.orderBy("invoice_date")))  # times of one day
    return upto.filter(F.col("_upto") > at).agg(F.min("invoice_date").alias("midpoint"))


def headline(sales: DataFrame, accuracy: int = DEFAULT_ACCURACY, midpoint: DataFrame | None = None) -> DataFrame:
    """One row with the columns of ``kpis`` and of :func:`period_comparison`, from one aggregation.

    With the ``midpoint`` of the lines given, ``sales`` may be their :func:`invoice_totals`.

    Lines are first added up per invoice, customer and half, so the distinct
    counts run over invoices instead of lines.
    """
    dated = sales.join(midpoints(sales, (), accuracy) if midpoint is None else F.broadcast(midpoint), how="left")
    current = F.col("invoice_date") >= F.col("midpoint")
    per = dated.groupBy("midpoint", "invoice_no", "customer_id", current.alias("_now")).agg(
        F.sum("total_amount").alias("_amount"), F.count(F.lit(1)).alias("_n")
    )
    now = F.col("_now")
    totals = per.agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(SUM_TYPE).alias("total_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("invoice_no").alias("total_orders"),
        F.max("midpoint").alias("midpoint"),
        F.sum("_n").alias("_lines"),
        F.sum(F.when(now, F.col("_amount"))).alias("_cur"),
        F.sum(F.when(~now, F.col("_amount"))).alias("_prev"),
        F.countDistinct(F.when(now, F.col("invoice_no"))).alias("current_orders"),
        F.countDistinct(F.when(~now, F.col("invoice_no"))).alias("previous_orders"),
    ).withColumn("average_order_value", ratio(F.col("total_revenue"), F.col("total_orders")))
    return _finish(totals, TOTALS)


def period_comparison_by_country(sales: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """:func:`period_comparison` inside every non-null market, one row per country."""
    named = sales.filter(F.col("country").isNotNull())
    mids = midpoints(named, ["country"], accuracy)
    return _finish(_halves(named, mids, ["country"]), ["country"])


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

_MIDPOINT_SALES = """
WITH s AS ({sales}),
r AS (SELECT {g} invoice_date, row_number() OVER ({part} ORDER BY invoice_date) - 1 AS rn,
             count(*) OVER ({part}) AS n FROM s),
m AS (SELECT {g} min(invoice_date) AS midpoint FROM r WHERE rn = n // 2 {group_by}),
h AS (SELECT {gs} max(m.midpoint) AS midpoint,
             coalesce(sum(total_amount) FILTER (WHERE invoice_date >= m.midpoint), 0) AS cur,
             coalesce(sum(total_amount) FILTER (WHERE invoice_date < m.midpoint), 0) AS prev,
             count(DISTINCT invoice_no) FILTER (WHERE invoice_date >= m.midpoint) AS current_orders,
             count(DISTINCT invoice_no) FILTER (WHERE invoice_date < m.midpoint) AS previous_orders,
             count(*) AS lines
      FROM s {join} m {on} {group_by_s})
SELECT {g} midpoint, CAST(cur AS DECIMAL(38,4)) AS current_rev, CAST(prev AS DECIMAL(38,4)) AS previous_rev,
       current_orders, previous_orders,
       CASE WHEN prev > 0 THEN 100.0 * (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) ELSE 0.0 END
         AS revenue_delta_pct,
       CASE WHEN previous_orders > 0 THEN 100.0 * (current_orders - previous_orders) / previous_orders ELSE 0.0 END
         AS orders_delta_pct,
       CASE WHEN lines = 0 THEN 'insufficient_data'
            WHEN prev > 0 AND 20 * cur > 21 * prev THEN 'growth'
            WHEN prev > 0 AND 20 * cur < 19 * prev THEN 'decline'
            ELSE 'flat' END AS trend
FROM h
"""

PERIOD_COMPARISON_SQL = _MIDPOINT_SALES.format(
    sales=SALES_SQL, g="", gs="", part="", group_by="", group_by_s="", join="LEFT JOIN", on="ON true"
)

PERIOD_COMPARISON_BY_COUNTRY_SQL = _MIDPOINT_SALES.format(
    sales=f"SELECT * FROM ({SALES_SQL}) WHERE country IS NOT NULL",
    g="country,",
    gs="s.country AS country,",
    part="PARTITION BY country",
    group_by="GROUP BY country",
    group_by_s="GROUP BY s.country",
    join="JOIN",
    on="ON s.country = m.country",
)
