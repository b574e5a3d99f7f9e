"""The sales history and the landing: any order of files, repeats, stopped runs, and untouched months."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck, rows_of
from tillroll.operators import feed
from tillroll.plans import catalog
from tillroll.plans.history import MONTHLY_FIGURES_WITH_FEED_SQL, SalesHistory
from tillroll.sources.feed import read_feed
from tillroll.streaming.feed_ingest import FeedIngest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_reference_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(catalog.incremental_refresh(spark, tables), duck(tables), MONTHLY_FIGURES_WITH_FEED_SQL)


def _files(folder):
    found = {}
    for at, _, names in os.walk(folder):
        found |= {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for n in names}
    return found


def test_files_in_any_order_and_twice(spark, sf0001, tmp_path):
    lines = catalog.raw_lines(spark, sf0001)
    delivered = read_feed(spark, os.path.join(sf0001, "invoice_feed.parquet")).cache()
    names = [r[0] for r in delivered.select("file_name").distinct().collect()]
    random.Random(4).shuffle(names)
    history = SalesHistory(str(tmp_path / "history"))
    history.load(lines)
    half = len(names) // 2
    # Parts of files, then whole files again beside new ones, then everything once more.
    for part in (F.col("file_name").isin(names[:half]) & (F.col("line_no") % 3 != 0), F.col("file_name").isin(names[half // 2 :]), F.lit(True)):
        history.extend(delivered.where(part))
    assert_same(history.figures(spark), duck(sf0001), MONTHLY_FIGURES_WITH_FEED_SQL)
    before = _files(tmp_path)
    history.extend(delivered)
    history.load(lines)
    assert _files(tmp_path) == before


# Made-up export lines for the tests below.
def _export(spark, rows):
    data = [(f, n, invoice, "10001", "CARD", "2", date, "1.50", customer, "France") for f, n, invoice, date, customer in rows]
    return spark.createDataFrame(data, "file_name string, line_no long, invoice_no string, stock_code string, description string, quantity string, invoice_date string, unit_price string, customer_id string, country string")


def test_only_touched_months_are_written(spark, tmp_path):
    history = SalesHistory(str(tmp_path / "history"))
    history.extend(_export(spark, [("exports/2022-03-01/a.csv", 1, "1", "2022-01-05 10:00:00", "7"), ("exports/2022-03-01/a.csv", 2, "2", "2022-02-28 23:59:00", "7")]))
    first = _files(tmp_path / "history" / "figures")
    history.extend(_export(spark, [("exports/2022-03-02/b.csv", 1, "2", "2022-02-01 00:00:00", "7"), ("exports/2022-03-02/b.csv", 2, "3", "2022-02-01 00:00:00", "8"), ("exports/2022-03-02/b.csv", 3, "4", "31/31/2022 1:00", "8")]))
    later = _files(tmp_path / "history" / "figures")
    assert first.items() <= later.items()
    assert {n.split("year_month=")[1][:7] for n in later.keys() - first.keys() if "year_month=" in n} == {"2022-02"}
    figures = {r.year_month: (float(r.revenue), r.customers, r.orders) for r in history.figures(spark).collect()}
    assert figures == {"2022-01": (3.0, 1, 1), "2022-02": (9.0, 2, 2)}
    assert [r.raw_value for r in history.quarantine(spark).collect()] == ["31/31/2022 1:00"]
    assert history.sales(spark).count() == 4


def test_a_run_that_stopped_is_done_again(spark, tmp_path, monkeypatch):
    history = SalesHistory(str(tmp_path / "history"))
    lines = _export(spark, [("exports/2022-03-01/a.csv", n, str(n), "2022-01-05 10:00:00", "7") for n in range(1, 6)])
    stop = type(history.tables).commit
    monkeypatch.setattr(type(history.tables), "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        history.extend(lines)
    assert history.sales(spark).count() == 0 and history.figures(spark).count() == 0
    monkeypatch.setattr(type(history.tables), "commit", stop)
    history.extend(lines)
    history.extend(lines)
    assert history.sales(spark).count() == 5 and history.figures(spark).first()["orders"] == 5


def test_landing_recognises_copies_many_batches_later(spark, tmp_path):
    ingest = FeedIngest(*(str(tmp_path / n) for n in ("lines", "quarantine", "progress")))
    batches = [[(f"exports/2022-03-{day:02}/a.csv", n, f"{day}-{n}", "2022-01-05 10:00:00", "7") for n in (1, 2, 4)] for day in range(1, 7)]
    for batch in (*batches, batches[0], batches[3] + [("exports/2022-03-04/a.csv", 3, "4-3", "2022-01-05 10:00:00", "7")]):
        ingest.take(_export(spark, batch))
    keys = rows_of(ingest.landed(spark).select("file_name", "line_no"))
    assert len(keys) == len(set(keys)) == 19


def test_landing_resumes_in_its_folder(spark, sf0001, tmp_path):
    target = str(tmp_path / "landing")
    first = rows_of(catalog.ingest_feed(spark, sf0001, target))
    before = _files(tmp_path / "landing" / "lines")
    assert rows_of(catalog.ingest_feed(spark, sf0001, target)) == first
    assert _files(tmp_path / "landing" / "lines") == before


def test_taken_stretches(spark):
    rows = [("a", n) for n in (0, 1, 2, 5, 9, 10, 11, 12)] + [("b", 3)]
    taken = feed.taken_lines(spark.createDataFrame(rows, "file_name string, line_no long"), stretch=10)
    assert rows_of(taken) == [("a", 0, 2), ("a", 10, 12), ("a", 5, 5), ("a", 9, 9), ("b", 3, 3)]
