"""Export feed: typing and quarantine against reference SQL, and restartable streaming."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import assert_same, data_root, duck, rows_of
from tillroll.functions.feedparse import ISO_TIME
from tillroll.operators import feed
from tillroll.plans import catalog
from tillroll.schema import FEED_SCHEMA
from tillroll.sources.feed import read_feed, read_feed_stream
from tillroll.streaming.daily_revenue import DailyRevenueStream
from tillroll.streaming.feed_ingest import FeedIngest, run_feed_ingest

CASES = {
    "ingest_feed": (catalog.ingest_feed, feed.INGEST_FEED_SQL),
    "ingest_feed_stream": (catalog.ingest_feed_stream, feed.INGEST_FEED_SQL),
    "quarantine_feed_rows": (catalog.quarantine_feed_rows, feed.QUARANTINE_FEED_ROWS_SQL),
    "feed_quality_by_file": (catalog.feed_quality_by_file, feed.FEED_QUALITY_BY_FILE_SQL),
    "feed_late_arrivals": (catalog.feed_late_arrivals, feed.FEED_LATE_ARRIVALS_SQL),
    "feed_daily_revenue_stream": (catalog.feed_daily_revenue_stream, feed.FEED_DAILY_REVENUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


def test_every_line_lands_or_is_quarantined_once(spark, odd):
    raw = read_feed(spark, os.path.join(odd, "invoice_feed.parquet"))
    keys = raw.select("file_name", "line_no").distinct()
    landed = feed.ingest_feed(raw).select("file_name", "line_no")
    rejected = feed.quarantine_feed_rows(raw).select("file_name", "line_no")
    both = landed.unionByName(rejected)
    assert both.count() == keys.count()
    assert both.distinct().count() == keys.count()


@pytest.fixture(scope="module")
def arriving_files(spark, sf0001):
    """The sf0.001 feed cut into files in arrival order, as an export folder would fill up."""
    src = tempfile.mkdtemp(prefix="feed-src-")
    rows = spark.read.parquet(os.path.join(sf0001, "invoice_feed.parquet"))
    ordered = rows.withColumn("_pos", F.monotonically_increasing_id())
    total = ordered.count()
    cuts = 6
    # A few thousand test rows: ordering them in one window is fine here.
    ranked = ordered.withColumn("_part", (F.percent_rank().over(Window.orderBy("_pos")) * cuts).cast("int"))
    parts = []
    for i in range(cuts + 1):
        chunk = ranked.filter(F.col("_part") == i).drop("_pos", "_part")
        path = os.path.join(src, f"part-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        parts.append(path)
    return parts, total


def _stage(parts, upto, folder):
    """Expose the first ``upto`` arrival files in ``folder`` (symlinks: the data is not copied)."""
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(folder, f"arrival-{i:03d}.parquet")
                if not os.path.exists(dst):
                    os.symlink(os.path.join(p, name), dst)


def test_stream_restarts_without_loss_or_repeats(spark, arriving_files, sf0001):
    parts, _ = arriving_files
    base = tempfile.mkdtemp(prefix="feed-run-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    ingest = FeedIngest(os.path.join(base, "lines"), os.path.join(base, "quarantine"), os.path.join(base, "ck"))
    for upto in (2, 4, len(parts), len(parts)):
        _stage(parts, upto, inbox)
        run_feed_ingest(ingest, read_feed_stream(spark, inbox, max_files_per_trigger=1))
    static = feed.ingest_feed(read_feed(spark, os.path.join(sf0001, "invoice_feed.parquet")))
    assert rows_of(ingest.landed(spark).select(*static.columns)) == rows_of(static)
    quarantine = feed.quarantine_feed_rows(read_feed(spark, os.path.join(sf0001, "invoice_feed.parquet")))
    assert rows_of(ingest.quarantine(spark)) == rows_of(quarantine)


def test_daily_revenue_stream_across_restarts(spark, arriving_files, sf0001):
    parts, _ = arriving_files
    base = tempfile.mkdtemp(prefix="rev-run-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    job = DailyRevenueStream(os.path.join(base, "out"), os.path.join(base, "ck"))
    for upto in (3, len(parts)):
        _stage(parts, upto, inbox)
        job.start(read_feed_stream(spark, inbox, max_files_per_trigger=2), {"availableNow": True}).awaitTermination()
    assert_same(job.latest(spark), duck(sf0001), feed.FEED_DAILY_REVENUE_SQL)


def one_line(spark):
    """An export line made up for the tests."""
    values = {"file_name": "exports/2023-01-02/a.csv", "line_no": 1, "invoice_date": "2023-01-01 10:00:00"}
    return spark.createDataFrame([tuple(values.get(c) for c in FEED_SCHEMA.fieldNames())], FEED_SCHEMA).repartition(2)


def test_scan_tasks_do_not_sort_the_feed(spark, capsys):
    feed.distinct_lines(one_line(spark)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


def test_dates_of_the_feed_are_parsed_once(spark, capsys):
    feed.typed_lines(one_line(spark)).explain()
    assert capsys.readouterr().out.count(ISO_TIME) == 1
