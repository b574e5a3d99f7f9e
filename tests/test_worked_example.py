"""A small hand-worked set of invoice lines with every awkward case, and its expected results.

The lines are made up for the test: a repeated line, a cancellation, a zero
price, a null quantity, a guest sale, a null description and a null country.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import basket, cohort, customers, geo, kpi, periods, prepare, quality, regression, rfm
from tillroll.schema import RAW_SCHEMA

LINES = [
    ("1001", "A1", "MUG", 2, "2011-01-05 10:00:00", "5.00", 1, "United Kingdom"),
    ("1001", "B2", "PLATE", 1, "2011-01-05 10:00:00", "10.00", 1, "United Kingdom"),
    ("1001", "B2", "PLATE", 1, "2011-01-05 10:00:00", "10.00", 1, "United Kingdom"),
    ("1002", "A1", "MUG", 4, "2011-01-20 18:00:00", "5.00", 2, "France"),
    ("1003", "A1", "MUG", 1, "2011-02-10 09:00:00", "5.00", 1, "United Kingdom"),
    ("1003", "B2", "PLATE", 3, "2011-02-10 09:00:00", "10.00", 1, "United Kingdom"),
    ("1004", "C3", None, 5, "2011-02-28 23:59:00", "2.00", 3, None),
    ("1005", "D4", "BOWL", 6, "2011-04-01 12:00:00", "7.50", 2, "France"),
    ("C1006", "A1", "MUG", -1, "2011-04-02 08:00:00", "5.00", 1, "United Kingdom"),
    ("1007", "B2", "PLATE", 2, "2011-04-03 08:00:00", "0.00", None, "Germany"),
    ("1008", "A1", "MUG", None, "2011-04-04 08:00:00", "5.00", 3, "Germany"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (i, s, d, q, dt.datetime.fromisoformat(t), Decimal(p), c, co) for i, s, d, q, t, p, c, co in LINES
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def valid(raw):
    return prepare.clean_sales(raw)


@pytest.fixture(scope="module")
def sales(valid):
    return prepare.filter_sales(valid)


def test_quality_checks(raw):
    got = {r["check_name"]: r["row_count"] for r in quality.quality_checks(raw).collect()}
    assert got == {
        "total": 11,
        "missing_customer": 1,
        "quantity_nonpositive": 1,
        "price_nonpositive": 1,
        "duplicates": 1,
        "valid": 8,
    }


def test_kpis(sales):
    r = kpi.kpis(sales).first()
    assert (r["total_revenue"], r["unique_customers"], r["total_orders"]) == (Decimal("140.0000"), 3, 5)
    assert r["average_order_value"] == pytest.approx(28.0)


def test_period_comparison(sales):
    r = periods.period_comparison(sales).first()
    assert r["midpoint"] == dt.datetime(2011, 2, 10, 9, 0)
    assert (r["previous_rev"], r["current_rev"]) == (Decimal("50.0000"), Decimal("90.0000"))
    assert r["revenue_delta_pct"] == pytest.approx(80.0)
    assert r["orders_delta_pct"] == pytest.approx(50.0)
    assert r["trend"] == "growth"


def test_empty_sales_period(sales):
    r = periods.period_comparison(sales.limit(0)).first()
    assert r["midpoint"] is None and r["trend"] == "insufficient_data" and r["revenue_delta_pct"] == 0.0


def test_monthly_revenue_and_best_seller(sales):
    months = [(r["year_month"], r["revenue"]) for r in kpi.monthly_revenue(sales).collect()]
    assert months == [("2011-01", Decimal("50.0000")), ("2011-02", Decimal("45.0000")), ("2011-04", Decimal("45.0000"))]
    b = kpi.best_seller(sales).first()
    assert (b["description"], b["quantity"]) == ("MUG", 7)
    assert b["quantity_pct"] == pytest.approx(100 * 7 / 23)


def test_markets(sales, valid):
    stats = {r["country"]: r for r in geo.country_stats(sales).collect()}
    assert set(stats) == {"France", "United Kingdom"}
    assert stats["France"]["revenue_share"] == pytest.approx(0.5)
    top = geo.top_market(valid).first()
    assert top["country"] == "France" and top["revenue_pct"] == pytest.approx(100 * 65 / 140)


def test_snapshot_and_customers(sales, valid):
    snap = customers.snapshot_date(valid).first()["snapshot"]
    assert snap == dt.datetime(2011, 4, 2, 12, 0)
    cust = customers.customer_aggregate(sales, customers.snapshot_date(valid))
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"], r["tenure"]) for r in cust.collect()}
    assert got == {
        1: (51, 2, Decimal("65.0000"), 35),
        2: (1, 2, Decimal("65.0000"), 70),
        3: (32, 1, Decimal("10.0000"), 0),
    }


def test_rfm_fallback_makes_everyone_loyal(sales, valid):
    cust = customers.customer_aggregate(sales, customers.snapshot_date(valid))
    segs = rfm.rfm_segments(rfm.rfm_scores(cust)).collect()
    assert {(r["r_score"], r["f_score"], r["m_score"], r["segment"]) for r in segs} == {(3, 3, 3, "Loyal")}


def test_pairs_with_low_minimum(sales):
    pairs = basket.product_pairs(sales, min_count=1).collect()
    assert [(r["product_a"], r["product_b"], r["pair_count"]) for r in pairs] == [("MUG", "PLATE", 2)]
    assert pairs[0]["support_pct"] == pytest.approx(50.0)
    assert pairs[0]["confidence_pct"] == pytest.approx(100 * 2 / 3)


def test_cohorts(sales):
    ret = {(r["cohort_month"], r["cohort_index"]): r["retention_pct"] for r in cohort.cohort_retention(sales).collect()}
    assert ret == {
        ("2011-01", 0): 100.0,
        ("2011-01", 1): 50.0,
        ("2011-01", 3): 50.0,
        ("2011-02", 0): 100.0,
        ("2011-02", 1): 0.0,
        ("2011-02", 3): 0.0,
    }
    s = cohort.cohort_summary(cohort.cohort_retention(sales)).first()
    assert (s["cohorts"], s["offset1_pct"], s["offset2_pct"]) == (2, 25.0, None)
    assert cohort.best_cohort(cohort.cohort_retention(sales)).first()["cohort_month"] == "2011-01"


def test_trend_and_forecast(sales):
    t = regression.revenue_trend(sales).first()
    assert t["slope"] == pytest.approx(-2.5)
    assert t["intercept"] == pytest.approx(49.1667, abs=1e-4)
    assert t["r2"] == pytest.approx(0.75)
    assert t["mae"] == pytest.approx(1.1111, abs=1e-4)
    assert t["trend"] == "decline"
    f = [(r["year_month"], r["predicted"]) for r in regression.revenue_forecast(sales).collect()]
    assert [m for m, _ in f] == ["2011-05", "2011-06", "2011-07"]
    assert [p for _, p in f] == pytest.approx([41.6667, 39.1667, 36.6667], abs=1e-4)


def test_too_few_customers_for_spend_regression(sales, valid):
    cust = customers.customer_aggregate(sales, customers.snapshot_date(valid))
    assert regression.monetary_regression(cust).count() == 0


def test_day_range_keeps_last_minute(valid):
    feb = prepare.filter_sales(valid, start="2011-02-28", end="2011-02-28")
    assert feb.count() == 1
    assert prepare.filter_sales(valid, country="france").count() == 0
