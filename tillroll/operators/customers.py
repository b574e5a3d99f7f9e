"""The per-customer aggregate shared by RFM, churn and the spend regression.

Lines are reduced in two steps: first to one row per (customer, invoice),
shuffled on both keys, then to one row per customer. The first step spreads a
hot account's many invoices over all tasks; the second receives one partial
row per customer and task, so no single customer overloads a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import whole_days
from tillroll.operators.prepare import SALES_SQL, VALID_LINES_SQL
from tillroll.schema import SUM_TYPE


def snapshot_date(valid: DataFrame) -> DataFrame:
    """One row: the latest dated valid sale plus exactly 24 hours (null without dates)."""
    return valid.agg(
        (F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz").alias("snapshot")
    )


def customer_aggregate(sales: DataFrame, snapshot: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per customer (within ``groups``): first and last purchase, frequency, spend, recency, tenure.

    ``snapshot`` is the one-row frame of :func:`snapshot_date`. Recency and
    tenure are whole 24-hour periods; frequency counts distinct invoices.
    """
    keys = [*groups, "customer_id"]
    per_invoice = sales.groupBy(*keys, "invoice_no").agg(
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.sum("total_amount").alias("_spend"),
    )
    per_customer = per_invoice.groupBy(*keys).agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count("invoice_no").alias("frequency"),
        F.sum("_spend").cast(SUM_TYPE).alias("monetary"),
    )
    return per_customer.crossJoin(F.broadcast(snapshot)).select(
        *keys,
        "first_purchase",
        "last_purchase",
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        whole_days("last_purchase", "snapshot").cast("bigint").alias("recency"),
        whole_days("first_purchase", "last_purchase").cast("bigint").alias("tenure"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

SNAPSHOT_DATE_SQL = f"""
SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM ({VALID_LINES_SQL})
"""

CUSTOMERS_SQL = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,4)) AS monetary,
       (epoch_us(max(snapshot)) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       (epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) // 86400000000 AS tenure
FROM ({SALES_SQL}) s, ({SNAPSHOT_DATE_SQL}) snap
GROUP BY customer_id
"""

RFM_METRICS_SQL = f"SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMERS_SQL})"
