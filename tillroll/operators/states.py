"""Customers as they stood at earlier times.

One pass over the sales gives every customer's state at several cutoffs, from
the sales up to each, and whether the customer bought again in the days after.
So a model can learn from one period and be judged on a later one, and segments
can be compared over time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import whole_days
from tillroll.operators import rfm
from tillroll.operators.prepare import SALES_SQL
from tillroll.schema import SUM_TYPE
from tillroll.workspace import cut_lineage


def latest_sale(sales: DataFrame) -> dt.datetime | None:
    """Time of the latest sale."""
    return sales.agg(F.max("invoice_date")).first()[0]


def customer_states(sales: DataFrame, cutoffs: Mapping[str, dt.datetime], days_after: int = 0) -> DataFrame:
    """Per ``period`` and customer with a sale at or before the period's cutoff: the state at that time.

    ``returned`` tells whether the customer has a sale after the cutoff and up
    to ``days_after`` times 24 hours later. Recency is counted from 24 hours
    after the latest sale up to the cutoff.
    """
    rows = [(name, cutoff, cutoff + dt.timedelta(days=days_after)) for name, cutoff in cutoffs.items()]
    periods = sales.sparkSession.createDataFrame(rows, "period string, _cutoff timestamp_ntz, _until timestamp_ntz")
    date, before = F.col("invoice_date"), F.col("invoice_date") <= F.col("_cutoff")
    last = F.lit(max(until for *_, until in rows)).cast("timestamp_ntz")
    # One row per period; the shuffle below is on customer and invoice, so a large account spreads over all tasks.
    lines = sales.where(date <= last).join(F.broadcast(periods), date <= F.col("_until"))
    invoices = lines.groupBy("period", "customer_id", "invoice_no").agg(
        F.min(F.when(before, date)).alias("_first"),
        F.max(F.when(before, date)).alias("_last"),
        F.sum(F.when(before, F.col("total_amount"))).alias("_spend"),
        F.max(~before).alias("_after"),
    )
    states = invoices.groupBy("period", "customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count(F.when(F.col("_last").isNotNull(), F.col("invoice_no"))).alias("frequency"),
        F.sum("_spend").cast(SUM_TYPE).alias("monetary"),
        F.max("_after").alias("returned"),
    )
    states = cut_lineage(states.where(F.col("last_purchase").isNotNull()))
    snapshots = states.groupBy("period").agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
    return states.join(F.broadcast(snapshots), "period").select(
        "period",
        "customer_id",
        "first_purchase",
        "last_purchase",
        "frequency",
        "monetary",
        whole_days("last_purchase", "_snapshot").cast("bigint").alias("recency"),
        whole_days("first_purchase", "last_purchase").cast("bigint").alias("tenure"),
        "returned",
    )


def segment_migration(sales: DataFrame, days: int = 90) -> DataFrame:
    """Every customer's RFM segment now, and the one they had ``days`` times 24 hours before the latest sale.

    The earlier segment comes from the sales up to that time alone; it is null
    for customers whose first sale is later.
    """
    latest = latest_sale(sales)
    if latest is None:
        return sales.sparkSession.createDataFrame([], "customer_id BIGINT, segment_before STRING, segment_now STRING")
    states = customer_states(sales, {"before": latest - dt.timedelta(days=days), "now": latest})
    segments = cut_lineage(rfm.rfm_segments(rfm.rfm_scores(states, ["period"])).select("period", "customer_id", "segment"))
    of = lambda period: segments.where(F.col("period") == period).select("customer_id", F.col("segment").alias(f"segment_{period}"))
    return of("now").join(of("before"), "customer_id", "left").select("customer_id", "segment_before", "segment_now")


# Reference SQL (DuckDB dialect) over ``invoice_lines``: customers at a cutoff, with a label from the 90 days after.

CUSTOMERS_AT_CUTOFF_SQL = f"""
WITH s AS ({SALES_SQL}), c AS (SELECT max(invoice_date) + INTERVAL 1 DAY - INTERVAL {{days}} DAY AS cutoff FROM s)
SELECT customer_id, count(DISTINCT invoice_no) FILTER (WHERE invoice_date <= cutoff) AS frequency,
       CAST(sum(total_amount) FILTER (WHERE invoice_date <= cutoff) AS DECIMAL(38,4)) AS monetary,
       (epoch_us(max(invoice_date) FILTER (WHERE invoice_date <= cutoff)) - epoch_us(min(invoice_date))) // 86400000000 AS tenure,
       CAST(count(*) FILTER (WHERE invoice_date > cutoff AND invoice_date <= cutoff + INTERVAL 90 DAY) = 0 AS INTEGER) AS churned
FROM s, c GROUP BY customer_id HAVING min(invoice_date) <= max(cutoff)
"""


def _segments_sql(until: str) -> str:
    """Segments from the sales up to ``until``, an SQL expression over the latest sale."""
    lines = f"SELECT * FROM invoice_lines WHERE invoice_date <= (SELECT {until} FROM ({SALES_SQL}))"
    return rfm.RFM_SEGMENTS_SQL.replace("FROM invoice_lines", f"FROM ({lines})")


SEGMENT_MIGRATION_SQL = f"""
SELECT n.customer_id, b.segment AS segment_before, n.segment AS segment_now
FROM ({_segments_sql('max(invoice_date)')}) n
LEFT JOIN ({_segments_sql('max(invoice_date) - INTERVAL 90 DAY')}) b USING (customer_id)
"""
