"""Jobs that write tables: outputs against reference SQL, and what they leave on disk."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duck
from tillroll.operators import periods, prepare, reports
from tillroll.plans import catalog, jobs
from tillroll.sources.lines import read_lines
from tillroll.workspace import run_dir

CASES = {
    "clean_lines": (catalog.clean_lines, prepare.VALID_LINES_SQL),
    "detail_report": (catalog.detail_report, reports.DETAIL_REPORT_SQL),
    "executive_report": (catalog.executive_report, reports.EXECUTIVE_REPORT_SQL),
    "report_batch": (catalog.report_batch, reports.REPORT_BATCH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_output_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


def test_report_names():
    label = reports.filter_label(None, "2022-01-01", "2022-03-31")
    assert label == "All | 2022-01-01 ~ 2022-03-31"
    assert reports.report_name("market", label) == "market_analysis_All-2022-01-01~2022-03-31"
    assert reports.report_name("detail", "United Kingdom | 2023-01-02 ~ 2023-01-02") == (
        "transactions_UnitedKingdom-2023-01-02~2023-01-02"
    )


@pytest.mark.parametrize("scope", [(None, None, None), ("France", "2022-02-10", "2022-09-03"), ("Atlantis", None, None)])
def test_reports_from_invoice_totals_equal_those_from_lines(spark, odd, scope):
    sales = prepare.filter_sales(prepare.clean_sales(read_lines(spark, os.path.join(odd, "invoice_lines.parquet"))), *scope)
    for kind in ("executive", "market"):
        lines, totals = reports.build_report(kind, sales, "x"), reports.build_report(kind, sales, "x", periods.invoice_totals(sales))
        for table in lines:
            assert totals[table].dtypes == lines[table].dtypes
            assert sorted(map(str, totals[table].collect())) == sorted(map(str, lines[table].collect())), (kind, table)


def test_report_batch_writes_only_written_requests(spark, sf0001):
    out = run_dir(spark, "test_report_batch")
    clean = jobs.write_clean_lines(read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet")), f"{out}/clean")
    requests = spark.read.parquet(os.path.join(sf0001, "report_requests.parquet"))
    status = jobs.report_batch(clean, requests, f"{out}/reports").collect()
    written = {r["report_name"] for r in status if r["status"] == "written"}
    on_disk = set(os.listdir(f"{out}/reports"))
    assert on_disk == written
    for r in status:
        if r["status"] != "written":
            assert r["line_count"] == 0
            assert not os.path.exists(f"{out}/reports/{r['report_name']}") or r["report_name"] in written
    kinds = {r["report_name"]: r["kind"] for r in status if r["status"] == "written"}
    expected = {"executive": {"summary", "monthly_revenue", "top_products", "detail"}, "detail": {"lines"}}
    for name, kind in kinds.items():
        if kind in expected:
            assert set(os.listdir(f"{out}/reports/{name}")) == expected[kind]


def test_daily_refresh_writes_every_table(spark, sf0001):
    out = run_dir(spark, "test_daily_refresh")
    manifest = {r["table"]: r for r in jobs.daily_refresh(read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet")), out).collect()}
    for name in ("clean_lines", "kpis", "quality_checks", "rfm_segments", "cohort_retention", "product_pairs", "churn_overview", "country_list", "date_bounds", "issue_distribution", "home_market_share", "overseas_top_markets", "cohort_matrix"):
        assert name in manifest
        assert os.path.isdir(manifest[name]["path"])
    assert manifest["kpis"]["rows"] == 1
    assert manifest["quality_checks"]["rows"] == 6


def test_load_with_fallback_uses_files_when_database_fails(spark, sf0001, tmp_path):
    from tillroll.operators import feed
    from tillroll.sources.feed import read_feed
    from tillroll.sources.lines import load_with_fallback

    missing = str(tmp_path / "no_such_table.parquet")
    df, label = load_with_fallback(
        lambda: read_lines(spark, missing),
        lambda: feed.ingest_feed(read_feed(spark, os.path.join(sf0001, "invoice_feed.parquet"))),
    )
    assert label == "files"
    assert df.count() == feed.ingest_feed(read_feed(spark, os.path.join(sf0001, "invoice_feed.parquet"))).count()
    df, label = load_with_fallback(lambda: read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet")), None)
    assert label == "database"
    with pytest.raises(Exception):
        load_with_fallback(lambda: read_lines(spark, missing), lambda: read_lines(spark, missing))


def test_customer_profile_agrees_with_segments_and_churn(spark, sf001):
    profile = catalog.customer_profile(spark, sf001).toPandas().set_index("customer_id").sort_index()
    segments = catalog.rfm_segments(spark, sf001).toPandas().set_index("customer_id").sort_index()
    features = catalog.churn_features(spark, sf001).toPandas().set_index("customer_id").sort_index()
    assert list(profile.index) == list(segments.index) == list(features.index)
    for col in ("recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"):
        assert (profile[col] == segments[col]).all(), col
    for col in ("first_purchase", "last_purchase", "tenure", "churned"):
        assert (profile[col] == features[col]).all(), col


def test_churn_scoring_job_is_features_with_scores(spark, sf001):
    table = catalog.churn_scoring_job(spark, sf001).toPandas().set_index("customer_id").sort_index()
    scores = catalog.churn_scores(spark, sf001).toPandas().set_index("customer_id").sort_index()
    features = catalog.churn_features(spark, sf001).toPandas().set_index("customer_id").sort_index()
    assert list(table.index) == list(scores.index) == list(features.index)
    assert (table.is_test == scores.is_test).all() and (table.predicted == scores.predicted).all()
    assert (table.churn_risk - scores.churn_risk).abs().max() < 1e-9
    assert (table.recency == features.recency).all()


def test_cohort_matrix_is_the_retention_grid_pivoted(spark, sf001):
    long = {(r["cohort_month"], r["cohort_index"]): r["retention_pct"] for r in catalog.cohort_retention(spark, sf001).collect()}
    wide = catalog.cohort_matrix(spark, sf001).collect()
    offsets = sorted({i for _, i in long})[:6]
    assert [c for c in wide[0].asDict() if c != "cohort_month"] == [f"offset_{o}" for o in offsets]
    assert sorted(r["cohort_month"] for r in wide) == sorted({m for m, _ in long})
    for r in wide:
        for o in offsets:
            assert r[f"offset_{o}"] == long[(r["cohort_month"], o)]


def test_nightly_tables_equal_the_single_analyses(spark, sf0001):
    """Tables read from shared results hold what each analysis gives on its own."""
    out = run_dir(spark, "test_shared_results")
    jobs.daily_refresh(read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet")), out)
    for name in ("kpis", "period_comparison", "best_seller", "kpi_insights", "executive_summary", "product_pairs", "cross_sell", "country_stats", "home_market_share", "overseas_top_markets"):
        alone, written = getattr(catalog, name)(spark, sf0001), spark.read.parquet(f"{out}/{name}")
        assert written.columns == alone.columns
        assert sorted(map(str, written.collect())) == sorted(map(str, alone.collect())), name
