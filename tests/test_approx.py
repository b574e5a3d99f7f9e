"""Approximate variants stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import data_root, duck
from tillroll.operators import kpi, periods
from tillroll.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_within_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = {(r["country"], r["year_month"]): r for r in catalog.approx_distinct_customers_by_month(spark, tables).collect()}
    want = {
        (c, m): (cu, o)
        for c, m, _, cu, o in duck(tables).execute(kpi.MONTHLY_KPIS_BY_COUNTRY_SQL).fetchall()
    }
    assert set(got) == set(want)
    for key, (customers, orders) in want.items():
        for est, exact in ((got[key]["customers"], customers), (got[key]["orders"], orders)):
            limit = 1 if exact <= 100 else 0.05 * exact
            assert abs(est - exact) <= limit, (key, est, exact)


def test_quintile_edges_within_rank_error(spark, sf001):
    rfm = catalog.rfm_metrics(spark, sf001).toPandas()
    edges = {r["metric"]: r for r in catalog.approx_rfm_quintile_edges(spark, sf001).collect()}
    for metric in ("recency", "monetary"):
        values = np.sort(rfm[metric].astype(float).to_numpy())
        n = len(values)
        row = edges[metric]
        qs = [row[f"q{k}"] for k in range(6)]
        assert qs == sorted(qs)
        assert qs[0] == values[0] and qs[5] == values[-1]
        for k in range(1, 5):
            lo = np.searchsorted(values, qs[k], side="left")
            hi = np.searchsorted(values, qs[k], side="right") - 1
            target = k * (n - 1) / 5
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (metric, k)


def test_midpoint_within_rank_error_and_halves_add_up(spark, sf001):
    got = catalog.approx_period_midpoint(spark, sf001).first()
    exact = duck(sf001).execute(periods.PERIOD_COMPARISON_SQL).fetchone()
    total = duck(sf001).execute(kpi.KPIS_SQL).fetchone()[0]
    assert got["current_rev"] + got["previous_rev"] == total
    dates = catalog.filter_sales(spark, sf001).select("invoice_date").toPandas()["invoice_date"].sort_values().to_numpy()
    n = len(dates)
    lo = np.searchsorted(dates, np.datetime64(got["midpoint"]), side="left")
    hi = np.searchsorted(dates, np.datetime64(got["midpoint"]), side="right") - 1
    assert lo - 0.001 * n <= n // 2 <= hi + 0.001 * n
    assert exact[0] is not None
