"""Exact thresholds, storage layouts, time zones and failures that small data rarely meets."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import whole_days
from tillroll.operators import periods, prepare
from tillroll.plans import catalog, jobs
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.lines import load_with_fallback
from tillroll.workspace import run_dir


@pytest.mark.parametrize(
    "before, after, trend",
    [("1.40", "1.47", "flat"), ("0.60", "0.63", "flat"), ("1.40", "1.33", "flat"), ("0.60", "0.57", "flat"), ("1.40", "1.48", "growth"), ("0.60", "0.56", "decline")],
)
def test_five_percent_is_flat(spark, before, after, trend):
    day = lambda n: dt.datetime(2023, 1, n)
    rows = [(str(n), "a", "a", 1, day(n), Decimal(p), 1, "France") for n, p in ((1, before), (2, after))]
    sales = prepare.sales_in_scope(spark.createDataFrame(rows, RAW_SCHEMA))
    assert periods.period_comparison(sales).first().trend == trend
    assert periods.period_comparison_by_country(sales).first().trend == trend


def test_feed_stored_as_a_folder(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "invoice_feed.parquet")).repartition(3).write.parquet(f"{tmp_path}/invoice_feed.parquet")
    for job in (catalog.ingest_feed, catalog.quarantine_feed_rows, catalog.feed_daily_revenue_stream):
        one, parts = (job(spark, d) for d in (sf0001, str(tmp_path)))
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).count() == 0


def test_clean_table(spark, sf0001):
    raw = catalog.raw_lines(spark, sf0001)
    clean = jobs.write_clean_lines(raw, run_dir(spark, "test-clean"))
    month = prepare.filter_sales(clean, start="2023-03-05", end="2023-03-20")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_month" in plan
    assert month.count() == prepare.sales_in_scope(raw, start="2023-03-05", end="2023-03-20").count() > 0
    assert len(prepare.detail_lines(clean).columns) == 9
    assert jobs.write_clean_lines(raw, run_dir(spark, "test-clean"), country="Atlantis").count() == 0


def test_only_source_errors_fall_back(spark, sf0001, tmp_path):
    (tmp_path / "broken.parquet").write_text("this is no parquet file")
    files = lambda: catalog.raw_lines(spark, sf0001)
    for path in (f"{tmp_path}/missing", f"{tmp_path}/broken.parquet"):
        assert load_with_fallback(lambda: spark.read.schema(RAW_SCHEMA).parquet(path), files)[1] == "files"
    with pytest.raises(Exception, match="misspelt"):
        load_with_fallback(lambda: files().select("misspelt"), files)


def test_whole_days_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([(1,)], "i int").select(
        F.lit("2023-03-26 01:30:00").cast("timestamp_ntz").alias("a"), F.lit("2023-03-27 02:00:00").cast("timestamp_ntz").alias("b")
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        row = times.select(whole_days("a", "b").alias("d"), (periods.epoch_micros("b") - periods.epoch_micros("a")).alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.d, row.us) == (1, 24.5 * 3600 * 1_000_000)
