"""Customers at earlier times, the churn model judged on a later period, and stored market summaries."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck, duck_rows, rows_of
from test_churn import newton_fit
from tillroll.operators import market_days, prepare, states
from tillroll.plans import catalog
from tillroll.plans.churn_holdout import FEATURES, score_later_period

END = dt.datetime(2023, 6, 30, 12, 0)
DAY = dt.timedelta(days=1)


def _sales(spark, rows):
    """Sales lines made up for the tests: (customer, invoice, time, pounds)."""
    data = [(invoice, "10001", "CARD", 1, time, Decimal(pounds), customer, "France") for customer, invoice, time, pounds in rows]
    schema = "invoice_no string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id long, country string"
    return prepare.clean_sales(spark.createDataFrame(data, schema))


def test_states_at_exact_cutoffs(spark):
    cutoff = END - 89 * DAY  # 90 days before the end, which is a day after the latest sale
    second = dt.timedelta(seconds=1)
    sales = _sales(spark, [
        (1, "a", cutoff, 5), (1, "a", cutoff, 5), (1, "b", cutoff + second, 7),
        (2, "c", cutoff - 3 * DAY, 1), (2, "d", cutoff - DAY - second, 2), (2, None, cutoff - second, 4),
        (3, "e", cutoff + second, 9), (4, "f", cutoff - 90 * DAY, 3), (4, "g", END, 3),
    ])
    found = states.customer_states(sales, {"then": cutoff, "earlier": cutoff - 90 * DAY}, 90)
    rows = {(r.period, r.customer_id): (r.frequency, float(r.monetary), r.recency, r.tenure, r.returned) for r in found.collect()}
    assert rows == {
        ("then", 1): (1, 10.0, 1, 0, True),
        ("then", 2): (2, 7.0, 1, 2, False),
        ("then", 4): (1, 3.0, 91, 0, True),
        ("earlier", 4): (1, 3.0, 1, 0, False),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_holdout(spark, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    scores = score_later_period(catalog._sales(spark, tables), str(tmp_path / "run"))
    con = duck(tables)
    assert rows_of(scores.drop("churn_risk")) == duck_rows(con, states.CUSTOMERS_AT_CUTOFF_SQL.format(days=90))
    train = con.execute(states.CUSTOMERS_AT_CUTOFF_SQL.format(days=180)).df()
    *w, b = newton_fit(train[list(FEATURES)].astype(float).to_numpy(), train.churned.to_numpy().astype(float))
    got = scores.toPandas()
    risk = 1 / (1 + np.exp(-(got[list(FEATURES)].astype(float).to_numpy() @ np.array(w) + b)))
    np.testing.assert_allclose(got.churn_risk, risk, rtol=1e-5, atol=1e-9)
    metrics = spark.read.parquet(str(tmp_path / "run" / "metrics")).first()
    gone, stayed = got.churn_risk[got.churned == 1].to_numpy(), got.churn_risk[got.churned == 0].to_numpy()
    wins = (gone[:, None] > stayed[None, :]).mean() + 0.5 * (gone[:, None] == stayed[None, :]).mean()
    assert metrics["auc"] == pytest.approx(wins, abs=1e-9)
    assert metrics["accuracy"] == pytest.approx(((got.churn_risk > 0.5) == (got.churned == 1)).mean())
    assert spark.read.parquet(str(tmp_path / "run" / "coefficients")).count() == 4


def test_too_few_customers_to_train(spark, tmp_path):
    sales = _sales(spark, [(1, "a", END, 5), (2, "b", END - 200 * DAY, 5)])
    assert score_later_period(sales, str(tmp_path / "run")).count() == 0
    assert score_later_period(sales.limit(0), str(tmp_path / "none")).count() == 0
    assert states.segment_migration(sales.limit(0)).count() == 0
    assert rows_of(states.segment_migration(sales)) == [(1, None, "Loyal"), (2, "Loyal", "Loyal")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_figures_stay_within_their_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    exact = {r[0]: r[1:] for r in duck(tables).execute(market_days.KPIS_BY_REQUEST_SQL).fetchall()}
    found = catalog.request_kpis(spark, tables).collect()
    assert len(found) == len(exact)
    for r in found:
        revenue, *counts = exact[r.request_id]
        assert r.revenue == revenue
        for got, want in zip((r.customers, r.orders), counts):
            assert abs(got - want) <= (1 if want <= 100 else 0.05 * want)
        assert r.average_order_value == pytest.approx(float(revenue) / r.orders if r.orders else 0.0)


def test_stored_summaries_answer_alone(spark, sf0001, tmp_path):
    path = str(tmp_path / "days")
    market_days.market_days(catalog._sales(spark, sf0001)).write.parquet(path)
    days = spark.read.parquet(path)
    assert days.count() == days.select("country", "day").distinct().count()
    filters = spark.createDataFrame([(1, None, None, None), (2, "Atlantis", None, None)], "request_id long, country string, start_date date, end_date date")
    answers = market_days.filtered_kpis(days, filters)
    assert all("invoice_lines" not in f for f in answers.inputFiles())
    every, nothing = answers.orderBy("request_id").collect()
    assert every.revenue == days.agg(F.sum("revenue")).first()[0] and tuple(nothing) == (2, 0, 0, 0, 0.0)
