"""Each analysis, run over the test tables, against its reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duck
from tillroll.operators import basket, churn, cohort, customers, geo, kpi, periods, prepare, quality, regression, reports, rfm, states, summary
from tillroll.plans import catalog

CASES = {
    "load_raw_lines": (catalog.load_raw_lines, prepare.RAW_LINES_SQL),
    "filter_sales": (catalog.filter_sales, prepare.SALES_SQL),
    "country_list": (catalog.country_list, prepare.COUNTRY_LIST_SQL),
    "date_bounds": (catalog.date_bounds, prepare.DATE_BOUNDS_SQL),
    "quality_checks": (catalog.quality_checks, quality.QUALITY_CHECKS_SQL),
    "duplicate_rows": (catalog.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    "issue_distribution": (catalog.issue_distribution, quality.ISSUE_DISTRIBUTION_SQL),
    "cleaning_summary": (catalog.cleaning_summary, quality.CLEANING_SUMMARY_SQL),
    "date_coverage": (catalog.date_coverage, quality.DATE_COVERAGE_SQL),
    "quality_verdict": (catalog.quality_verdict, quality.QUALITY_VERDICT_SQL),
    "kpis": (catalog.kpis, kpi.KPIS_SQL),
    "kpis_by_country": (catalog.kpis_by_country, kpi.KPIS_BY_COUNTRY_SQL),
    "monthly_revenue": (catalog.monthly_revenue, kpi.MONTHLY_REVENUE_SQL),
    "monthly_kpis_by_country": (catalog.monthly_kpis_by_country, kpi.MONTHLY_KPIS_BY_COUNTRY_SQL),
    "returns_by_country": (catalog.returns_by_country, kpi.RETURNS_BY_COUNTRY_SQL),
    "top_products_by_quantity": (catalog.top_products_by_quantity, kpi.TOP_PRODUCTS_BY_QUANTITY_SQL),
    "top_products_by_revenue": (catalog.top_products_by_revenue, kpi.TOP_PRODUCTS_BY_REVENUE_SQL),
    "product_catalogue": (catalog.product_catalogue, kpi.PRODUCT_CATALOGUE_SQL),
    "best_seller": (catalog.best_seller, kpi.BEST_SELLER_SQL),
    "period_comparison": (catalog.period_comparison, periods.PERIOD_COMPARISON_SQL),
    "period_comparison_by_country": (
        catalog.period_comparison_by_country,
        periods.PERIOD_COMPARISON_BY_COUNTRY_SQL,
    ),
    "country_stats": (catalog.country_stats, geo.COUNTRY_STATS_SQL),
    "home_market_share": (catalog.home_market_share, geo.HOME_MARKET_SHARE_SQL),
    "overseas_top_markets": (catalog.overseas_top_markets, geo.OVERSEAS_TOP_MARKETS_SQL),
    "top_market": (catalog.top_market, geo.TOP_MARKET_SQL),
    "country_revenue": (catalog.country_revenue, geo.COUNTRY_REVENUE_SQL),
    "snapshot_date": (catalog.snapshot_date, customers.SNAPSHOT_DATE_SQL),
    "rfm_metrics": (catalog.rfm_metrics, customers.RFM_METRICS_SQL),
    "rfm_scores": (catalog.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_segments": (catalog.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "segment_stats": (catalog.segment_stats, rfm.SEGMENT_STATS_SQL),
    "rfm_insights": (catalog.rfm_insights, rfm.RFM_INSIGHTS_SQL),
    "popular_products": (catalog.popular_products, basket.POPULAR_PRODUCTS_SQL),
    "baskets": (catalog.baskets, basket.BASKETS_SQL),
    "pair_counts": (catalog.pair_counts, basket.PAIR_COUNTS_SQL),
    "product_pairs": (catalog.product_pairs, basket.PRODUCT_PAIRS_SQL),
    "product_pairs_lift": (catalog.product_pairs_lift, basket.PRODUCT_PAIRS_LIFT_SQL),
    "cross_sell": (catalog.cross_sell, basket.CROSS_SELL_SQL),
    "cross_sell_targets": (catalog.cross_sell_targets, basket.CROSS_SELL_TARGETS_SQL),
    "segment_migration": (catalog.segment_migration, states.SEGMENT_MIGRATION_SQL),
    "cohort_activity": (catalog.cohort_activity, cohort.COHORT_ACTIVITY_SQL),
    "cohort_counts": (catalog.cohort_counts, cohort.COHORT_COUNTS_SQL),
    "cohort_retention": (catalog.cohort_retention, cohort.COHORT_RETENTION_SQL),
    "cohort_revenue_retention": (catalog.cohort_revenue_retention, cohort.COHORT_REVENUE_RETENTION_SQL),
    "cohort_summary": (catalog.cohort_summary, cohort.COHORT_SUMMARY_SQL),
    "best_cohort": (catalog.best_cohort, cohort.BEST_COHORT_SQL),
    "revenue_trend": (catalog.revenue_trend, regression.REVENUE_TREND_SQL),
    "revenue_fitted": (catalog.revenue_fitted, regression.REVENUE_FITTED_SQL),
    "revenue_forecast": (catalog.revenue_forecast, regression.REVENUE_FORECAST_SQL),
    "monetary_regression": (catalog.monetary_regression, regression.MONETARY_REGRESSION_SQL),
    "monetary_predictions": (catalog.monetary_predictions, regression.MONETARY_PREDICTIONS_SQL),
    "frequency_effect": (catalog.frequency_effect, regression.FREQUENCY_EFFECT_SQL),
    "churn_features": (catalog.churn_features, churn.CHURN_FEATURES_SQL),
    "churn_overview": (catalog.churn_overview, churn.CHURN_OVERVIEW_SQL),
    "churn_split": (catalog.churn_split, churn.CHURN_SPLIT_SQL),
    "churn_rate_by_threshold": (catalog.churn_rate_by_threshold, churn.CHURN_RATE_BY_THRESHOLD_SQL),
    "kpi_insights": (catalog.kpi_insights, summary.KPI_INSIGHTS_SQL),
    "rfm_segments_by_country": (catalog.rfm_segments_by_country, rfm.RFM_SEGMENTS_BY_COUNTRY_SQL),
    "cohort_retention_by_country": (catalog.cohort_retention_by_country, cohort.COHORT_RETENTION_BY_COUNTRY_SQL),
    "product_pairs_by_country": (catalog.product_pairs_by_country, basket.PRODUCT_PAIRS_BY_COUNTRY_SQL),
    "served_requests": (catalog.served_requests, reports.REQUESTS_BY_MARKET_SQL),
    "executive_summary": (catalog.executive_summary, summary.EXECUTIVE_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    df = job(spark, tables)
    assert_same(df, duck(tables), sql, rel=1e-7)
