"""Boundary cases of the analyses, on small made-up line tables built here."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.operators import basket, churn, customers, kpi, periods, prepare, quality, regression, rfm
from tillroll.plans import catalog
from tillroll.schema import RAW_SCHEMA

T0 = dt.datetime(2023, 1, 2, 10, 0)


def lines(spark, rows):
    """Rows of (invoice_no, description, quantity, time, price, customer_id, country) as raw lines."""
    full = [(i, "X" + (d or "")[:3], d, q, t, Decimal(str(p)) if p is not None else None, c, co) for i, d, q, t, p, c, co in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_empty_sales_give_zero_kpis(spark):
    sales = prepare.sales_in_scope(lines(spark, []))
    r = kpi.kpis(sales).first()
    assert (r["total_revenue"], r["unique_customers"], r["total_orders"], r["average_order_value"]) == (0, 0, 0, 0.0)


def test_one_timestamp_everywhere_is_flat(spark):
    rows = [(f"{i}", "A", 1, T0, 10, i, "UK") for i in range(6)]
    r = periods.period_comparison(prepare.sales_in_scope(lines(spark, rows))).first()
    assert r["midpoint"] == T0 and r["previous_rev"] == 0
    assert (r["revenue_delta_pct"], r["orders_delta_pct"], r["trend"]) == (0.0, 0.0, "flat")


@pytest.mark.parametrize("later, trend", [(105, "flat"), (95, "flat"), (106, "growth"), (94, "decline")])
def test_five_percent_band(spark, later, trend):
    rows = [("1", "A", 1, T0, 100, 1, "UK"), ("2", "A", 1, T0 + dt.timedelta(days=1), later, 2, "UK")]
    assert periods.period_comparison(prepare.sales_in_scope(lines(spark, rows))).first()["trend"] == trend


@pytest.mark.parametrize("missing, status", [(2, "success"), (3, "warning")])
def test_missing_customer_threshold(spark, missing, status):
    rows = [(f"{i}", "A", 1, T0, 1, None if i < missing else i, "UK") for i in range(10)]
    assert quality.quality_verdict(lines(spark, rows)).first()["status"] == status


def test_snapshot_ignores_filters(spark):
    rows = [("1", "A", 1, T0, 1, 1, "UK"), ("2", "A", 1, T0 + dt.timedelta(days=30, hours=5), 1, 2, "FR")]
    valid = prepare.clean_sales(lines(spark, rows))
    sales = prepare.filter_sales(valid, "UK", "2023-01-01", "2023-01-31")
    cust = customers.customer_aggregate(sales, customers.snapshot_date(valid)).first()
    assert cust["recency"] == 31


def test_segment_rules_in_order(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r_score INT, f_score INT, m_score INT")
    got = {(r["r_score"], r["f_score"], r["m_score"]): r["segment"] for r in rfm.rfm_segments(df).collect()}

    def rule(r, f, m):
        if min(r, f, m) >= 4:
            return "Champions"
        if min(r, f, m) >= 3:
            return "Loyal"
        if r >= 4 and f <= 2:
            return "New"
        if r <= 2 and m >= 4:
            return "At Risk"
        if max(r, f, m) <= 2:
            return "Lost"
        return "Others"

    assert len(got) == 125 and all(got[t] == rule(*t) for t in triples)


def test_min_pair_count_is_inclusive(spark):
    rows = []
    for i in range(15):
        rows += [(f"a{i}", "MUG", 1, T0, 1, 1, "UK"), (f"a{i}", "PLATE", 1, T0, 1, 1, "UK")]
    for i in range(14):
        rows += [(f"b{i}", "BOWL", 1, T0, 1, 1, "UK"), (f"b{i}", "CUP", 1, T0, 1, 1, "UK")]
    pairs = basket.product_pairs(prepare.sales_in_scope(lines(spark, rows))).collect()
    assert [(r["product_a"], r["product_b"], r["pair_count"]) for r in pairs] == [("MUG", "PLATE", 15)]


def test_scan_tasks_hold_no_products_of_invoices(spark, capsys):
    rows = [(i, d, 1, T0, 1, 1, "UK") for i, d in [("1", "MUG"), ("1", "MUG"), ("1", "CUP"), ("2", "CUP"), ("2", None), (None, "MUG")]]
    popular = basket.popular_products(prepare.sales_in_scope(lines(spark, rows)))
    assert [tuple(r) for r in popular.collect()] == [("CUP", 2), ("MUG", 1)]
    popular.explain()
    assert "invoice_no" not in "".join(line for line in capsys.readouterr().out.splitlines() if "HashAggregate" in line)


def test_churn_threshold_is_inclusive(spark):
    rows = [
        ("1", "A", 1, T0, 1, 1, "UK"),
        ("2", "A", 1, T0 + dt.timedelta(days=1), 1, 2, "UK"),
        ("3", "A", 1, T0 + dt.timedelta(days=89), 1, 3, "UK"),
    ]
    valid = prepare.clean_sales(lines(spark, rows))
    feats = churn.churn_features(customers.customer_aggregate(prepare.filter_sales(valid), customers.snapshot_date(valid)))
    got = {r["customer_id"]: (r["recency"], r["churned"]) for r in feats.collect()}
    assert got[1] == (90, 1) and got[2] == (89, 0)


@pytest.mark.parametrize("n, churned, status", [(29, 10, "too_few_customers"), (30, 1, "single_class"), (30, 29, "single_class"), (30, 2, "ok")])
def test_training_guard(spark, n, churned, status):
    df = spark.createDataFrame([(i, 100 if i < churned else 1) for i in range(n)], "customer_id BIGINT, recency BIGINT")
    feats = df.withColumn("churned", F.when(F.col("recency") >= 90, 1).otherwise(0))
    assert churn.churn_overview(feats).first()["status"] == status


def test_equal_frequencies_get_zero_coefficient(spark):
    rows = [(i, 1, 10 + i, Decimal(5 * i + 3)) for i in range(12)]
    df = spark.createDataFrame(rows, "customer_id BIGINT, frequency BIGINT, recency BIGINT, monetary DECIMAL(38,4)")
    r = regression.monetary_regression(df).first()
    assert r["frequency_coef"] == pytest.approx(0.0, abs=1e-12)
    assert r["recency_coef"] == pytest.approx(5.0)
    assert r["r2"] == pytest.approx(1.0)


def test_two_months_give_no_trend_and_nine_customers_no_regression(spark):
    rows = [(f"{i}", "A", 1, T0 + dt.timedelta(days=20 * (i % 2)), 1 + i, i, "UK") for i in range(9)]
    sales = prepare.sales_in_scope(lines(spark, rows))
    assert regression.revenue_trend(sales).count() == 0
    cust = customers.customer_aggregate(sales, customers.snapshot_date(prepare.clean_sales(lines(spark, rows))))
    assert regression.monetary_regression(cust).count() == 0


def test_duplicates_survive_fingerprint_collisions(spark, odd):
    raw = catalog.raw_lines(spark, odd)
    exact = raw.groupBy(*raw.columns).count().selectExpr("sum(count - 1)").first()[0]
    assert quality.duplicate_rows(raw).first()[0] == exact
    # Fingerprints that collide for nearly all rows.
    assert quality.duplicate_rows(raw, F.coalesce(F.col("quantity") % 3, F.lit(7))).first()[0] == exact


@pytest.mark.parametrize("check, column", [(quality.duplicate_rows, "duplicate_rows"), (quality.quality_checks, "row_count")])
def test_many_duplicates_do_not_shuffle_all_lines(spark, capsys, check, column):
    raw = lines(spark, [(str(i % 37), None, i % 37, T0, 1, None, "UK") for i in range(100)])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the repeated fingerprints were too many to broadcast
    try:
        found = check(raw)
        found.explain()
        assert 63 in [r[column] for r in found.collect()]
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_scan_tasks_hold_no_fingerprints(spark, capsys):
    raw = lines(spark, [(str(i % 37), None, i % 37, T0, 1, None, "UK") for i in range(100)])
    quality.duplicate_rows(raw).explain()
    assert "HashAggregate(keys=[_print" not in capsys.readouterr().out


def test_fingerprints_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None, None, 1, None, None, None, None), (None, "a", None, 1, None, None, None, None)], RAW_SCHEMA)
    assert rows.select(quality.fingerprint()).distinct().count() == 2


def test_pairs_are_counted_in_and_beyond_the_table(monkeypatch):
    monkeypatch.setattr(basket, "DENSE", 4)
    monkeypatch.setattr(basket, "PAIRS_AT_ONCE", 5)
    lists = [[0, 1, 2, 3, 9], [], [1], [1, 3, 5, 9], [3, 9], [0, 1]]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.list_(pa.int64()))], names=["ids"]) for part in (lists[:3], lists[3:])]
    found = Counter()
    for batch in basket._counted_pairs(iter(batches)):
        for row in batch.to_pylist():
            found[row["id"], row["id2"]] += row["n"]
    assert found == Counter(pair for ids in lists for pair in itertools.combinations(ids, 2))
