"""Every analysis as a runnable job over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and runs one analysis with its default
parameters: all markets and the full date range. The operator functions in
:mod:`tillroll.operators` take the same analyses with every parameter open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tillroll.operators import (
    approx,
    basket,
    churn,
    cohort,
    customers,
    feed,
    geo,
    kpi,
    market_days,
    periods,
    prepare,
    quality,
    regression,
    rfm,
    states,
    summary,
)
from tillroll.plans import jobs
from tillroll.plans.churn_holdout import score_later_period
from tillroll.plans.churn_run import SCORE_TABLE_SCHEMA, ChurnRun
from tillroll.plans.history import SalesHistory
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.feed import read_feed, read_feed_stream
from tillroll.sources.lines import load_with_fallback as load_lines_with_fallback
from tillroll.sources.lines import read_lines
from tillroll.streaming.daily_revenue import DailyRevenueStream
from tillroll.streaming.feed_ingest import FeedIngest, run_feed_ingest
from tillroll.workspace import run_dir


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice-line table of ``tables_dir``."""
    return read_lines(spark, f"{tables_dir}/invoice_lines.parquet")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.clean_sales(raw_lines(spark, tables_dir))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.filter_sales(_valid(spark, tables_dir))


# Loading and preparation


def load_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw invoice line, read with the declared eight-column schema."""
    return raw_lines(spark, tables_dir)


def filter_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales in scope: valid, dated lines of all markets over the full range, with amounts."""
    return _sales(spark, tables_dir)


def country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets a user can filter on: distinct countries among valid lines, sorted."""
    return prepare.country_list(_valid(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale day among valid lines (the default date filter)."""
    return prepare.date_bounds(_valid(spark, tables_dir))


# Data quality


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six audit rows over the raw lines: totals, issues, repeated rows and valid rows."""
    return quality.quality_checks(raw_lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies beyond the first among raw lines equal in all eight columns."""
    return quality.duplicate_rows(raw_lines(spark, tables_dir))


def issue_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three checks that cleaning filters on."""
    return quality.issue_distribution(raw_lines(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, valid rows, percent removed and markets among valid rows."""
    return quality.cleaning_summary(raw_lines(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day, last day and day count of the raw and the valid lines."""
    return quality.date_coverage(raw_lines(spark, tables_dir))


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data quality verdict with a warning when many customers are missing."""
    return quality.quality_verdict(raw_lines(spark, tables_dir))


# KPIs and products


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, customers, orders and average order value of all sales."""
    return kpi.kpis(_sales(spark, tables_dir))


def kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs for every market at once."""
    return kpi.kpis_by_country(_sales(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month with sales."""
    return kpi.monthly_revenue(_sales(spark, tables_dir))


def monthly_kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, active customers and orders per market and month."""
    return kpi.monthly_kpis_by_country(_sales(spark, tables_dir))


def returns_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines, units and value per market and month beside sales."""
    return kpi.returns_by_country(raw_lines(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (code, name) products with the most units."""
    return kpi.top_products_by_quantity(_sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (code, name) products with the most revenue."""
    return kpi.top_products_by_revenue(_sales(spark, tables_dir))


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product code with its usual name and total sales."""
    return kpi.product_catalogue(_sales(spark, tables_dir))


def best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product name with the most units and its share of all units."""
    return kpi.best_seller(_sales(spark, tables_dir))


def period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later half of the sales lines against the earlier half, split at the median line's time."""
    return periods.period_comparison(_sales(spark, tables_dir))


def period_comparison_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The half-over-half comparison inside every market."""
    return periods.period_comparison_by_country(_sales(spark, tables_dir))


# Geography


def country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets ranked by revenue with customers, orders and revenue share."""
    return geo.country_stats(_sales(spark, tables_dir))


def home_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home market's share of revenue."""
    return geo.home_market_share(_sales(spark, tables_dir))


def overseas_top_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest markets other than the home market."""
    return geo.overseas_top_markets(_sales(spark, tables_dir))


def top_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market with the most revenue of all time and its percent of revenue."""
    return geo.top_market(_valid(spark, tables_dir))


def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and customers per market for reports."""
    return geo.country_revenue(_sales(spark, tables_dir))


# Customers and RFM


def _customers(spark: SparkSession, tables_dir: str, groups=()) -> DataFrame:
    valid = _valid(spark, tables_dir)
    sales = prepare.filter_sales(valid)
    if groups:
        sales = sales.filter(F.col("country").isNotNull())
    return customers.customer_aggregate(sales, customers.snapshot_date(valid), groups)


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day after the latest valid sale: the reference time for recency."""
    return customers.snapshot_date(_valid(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend of every customer."""
    return rfm.rfm_metrics(_customers(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile scores of recency, frequency and spend for every customer."""
    return rfm.rfm_scores(_customers(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's value segment from the RFM scores."""
    return rfm.rfm_segments(rfm.rfm_scores(_customers(spark, tables_dir)))


def segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, revenue and shares per RFM segment."""
    return rfm.segment_stats(rfm.rfm_segments(rfm.rfm_scores(_customers(spark, tables_dir))))


def rfm_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champions, At Risk and Lost figures for the insight panel."""
    segments = rfm.rfm_segments(rfm.rfm_scores(_customers(spark, tables_dir)))
    return rfm.rfm_insights(rfm.segment_stats(segments))


def rfm_segments_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segments computed inside every market."""
    per_market = _customers(spark, tables_dir, ["country"])
    return rfm.rfm_segments(rfm.rfm_scores(per_market, ["country"]))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's segment now and 90 days before the latest sale."""
    return states.segment_migration(_sales(spark, tables_dir))


# Market basket


def popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 product names on the most invoices."""
    return basket.popular_products(_sales(spark, tables_dir))


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted set of popular product names on every invoice."""
    return basket.baskets(_sales(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets holding each unordered pair of popular products."""
    return basket.pair_counts(basket.baskets(_sales(spark, tables_dir)))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent product pairs with support and confidence."""
    return basket.product_pairs(_sales(spark, tables_dir))


def product_pairs_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent product pairs inside every market, each with its own popular products."""
    return basket.product_pairs(_sales(spark, tables_dir), groups=["country"])


def product_pairs_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs on 15 invoices or more, strongest lift first."""
    return basket.product_pairs_lift(_sales(spark, tables_dir))


def cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading pairs as ranked, labelled cross-sell suggestions."""
    return basket.cross_sell(_sales(spark, tables_dir))


def cross_sell_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers to offer the missing product of each leading pair."""
    sales = _sales(spark, tables_dir)
    return basket.cross_sell_targets(sales, basket.cross_sell(sales))


# Cohorts


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first month and the offset of every month they bought in."""
    return cohort.cohort_activity(_sales(spark, tables_dir))


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per cohort and month offset on the zero-filled grid."""
    return cohort.cohort_counts(_sales(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention per cohort and month offset in percent of the cohort."""
    return cohort.cohort_retention(_sales(spark, tables_dir))


def cohort_retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention grids inside every market."""
    sales = _sales(spark, tables_dir).filter(F.col("country").isNotNull())
    return cohort.cohort_retention(sales, ["country"])


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each cohort by months since its first purchase."""
    return cohort.cohort_revenue_retention(_sales(spark, tables_dir))


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention pivoted to one column per month offset."""
    return cohort.cohort_matrix(cohort.cohort_retention(_sales(spark, tables_dir)))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cohorts and mean retention at offsets 1 and 2."""
    return cohort.cohort_summary(cohort.cohort_retention(_sales(spark, tables_dir)))


def best_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort with the best retention one month after acquisition."""
    return cohort.best_cohort(cohort.cohort_retention(_sales(spark, tables_dir)))


# Regression and forecast


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line fit of monthly revenue with fit quality and a trend label."""
    return regression.revenue_trend(_sales(spark, tables_dir))


def revenue_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and fitted revenue for every month of the trend."""
    return regression.revenue_fitted(_sales(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend line extended over the next three calendar months."""
    return regression.revenue_forecast(_sales(spark, tables_dir))


def monetary_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of customer spend on frequency and recency."""
    return regression.monetary_regression(rfm.rfm_metrics(_customers(spark, tables_dir)))


def monetary_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted beside actual spend for every customer."""
    return regression.monetary_predictions(rfm.rfm_metrics(_customers(spark, tables_dir)))


def frequency_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted spend along a grid of frequencies at mean recency."""
    return regression.frequency_effect(rfm.rfm_metrics(_customers(spark, tables_dir)))


# Churn


def _churn(spark: SparkSession, tables_dir: str) -> ChurnRun:
    return ChurnRun(_customers(spark, tables_dir))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer churn features and the 90-day churn label."""
    return _churn(spark, tables_dir).features


def churn_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate and whether the data allow training the churn model."""
    return _churn(spark, tables_dir).overview


def churn_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable, class-stratified train/test split of the churn customers."""
    return _churn(spark, tables_dir).split


def churn_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic churn model."""
    return _churn(spark, tables_dir).coefficients


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability and predicted class of every customer."""
    return _churn(spark, tables_dir).scores


def churn_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC and accuracy of the churn model on the test customers."""
    return _churn(spark, tables_dir).metrics


def at_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 50 customers with churn risk of at least 0.7, riskiest first."""
    return _churn(spark, tables_dir).at_risk


def churn_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn model features ranked by the size of their coefficient."""
    return _churn(spark, tables_dir).factors


def churn_rate_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate for every churn definition from 30 to 180 days."""
    return churn.churn_rate_by_threshold(_customers(spark, tables_dir))


def churn_scores_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk 90 days before the end of the data, by a model of the period before."""
    return score_later_period(_sales(spark, tables_dir), run_dir(spark, "churn_holdout"))


# Panels


def kpi_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived KPI ratios, best seller share and trend for the insight panel."""
    return summary.kpi_insights(_sales(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row executive overview with the leading market and a decline alert."""
    valid = _valid(spark, tables_dir)
    return summary.executive_summary(prepare.filter_sales(valid), valid)


# Export feed


def _feed_path(tables_dir: str) -> str:
    return f"{tables_dir}/invoice_feed.parquet"


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed table as a stream, whether it is one file or a folder of part files."""
    # A stream takes a plain path for a folder; a pattern also matches a single file.
    return read_feed_stream(spark, f"{tables_dir}/invoice_feed.[p]arquet", max_files_per_trigger=1000)


def _ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> FeedIngest:
    base = target or run_dir(spark, "ingest_feed")
    ingest = FeedIngest(f"{base}/lines", f"{base}/quarantine", f"{base}/checkpoints")
    run_feed_ingest(ingest, _feed_stream(spark, tables_dir))
    return ingest


def ingest_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land the export feed as a typed line table partitioned by sale month, exactly once.

    With a ``target`` folder, a later call resumes there: it takes only new files.
    """
    return _ingest(spark, tables_dir, target).landed(spark)


def ingest_feed_stream(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The same landing run as a stream over arriving export files."""
    return _ingest(spark, tables_dir, target).landed(spark)


def incremental_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add newly delivered export lines to the sales history; returns the monthly market figures.

    With a ``target`` folder, a later call extends the history kept there.
    """
    history = SalesHistory(target or run_dir(spark, "sales_history"))
    history.load(raw_lines(spark, tables_dir))
    history.extend(read_feed(spark, _feed_path(tables_dir)))
    return history.figures(spark)


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot be typed, with the first failing field."""
    return _ingest(spark, tables_dir).quarantine(spark)


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, redelivered copies, rejects and issues."""
    return feed.feed_quality_by_file(read_feed(spark, _feed_path(tables_dir)))


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted export lines per export day and days of lateness."""
    return feed.feed_late_arrivals(feed.ingest_feed(read_feed(spark, _feed_path(tables_dir))))


def feed_daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue, customers and orders per sale day and market from the feed stream."""
    base = run_dir(spark, "feed_daily_revenue")
    job = DailyRevenueStream(f"{base}/snapshots", f"{base}/checkpoint")
    job.start(_feed_stream(spark, tables_dir), {"availableNow": True}).awaitTermination()
    return job.latest(spark)


def load_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines from the line table, or from the export files when it cannot be read."""
    def from_files() -> DataFrame:
        return feed.ingest_feed(read_feed(spark, _feed_path(tables_dir))).select(*RAW_COLUMNS)

    df, label = load_lines_with_fallback(lambda: raw_lines(spark, tables_dir), from_files)
    return df.withColumn("source", F.lit(label))


# Approximate variants


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active customers and orders per market and month (HyperLogLog)."""
    return approx.approx_distinct_customers_by_month(_sales(spark, tables_dir))


def approx_rfm_quintile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quintile edges of recency and spend from one sketch pass."""
    return approx.approx_rfm_quintile_edges(rfm.rfm_metrics(_customers(spark, tables_dir)))


def approx_period_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period comparison split at an estimated median line time."""
    return approx.approx_period_midpoint(_sales(spark, tables_dir))


# Jobs that write tables


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean line table partitioned by sale month and return it."""
    path = f"{run_dir(spark, 'clean_lines')}/lines"
    return jobs.write_clean_lines(raw_lines(spark, tables_dir), path).select(*jobs.CLEAN_COLUMNS)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per customer with RFM scores, segment and churn features."""
    valid = _valid(spark, tables_dir)
    path = f"{run_dir(spark, 'customer_profile')}/profile"
    jobs.customer_profile(prepare.filter_sales(valid), valid).write.parquet(path)
    return spark.read.parquet(path)


def churn_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run and write the whole churn analysis; return the per-customer score table."""
    run = ChurnRun(_customers(spark, tables_dir))
    paths = run.write(run_dir(spark, "churn_scoring"))
    if "scores" not in paths:
        return spark.createDataFrame([], SCORE_TABLE_SCHEMA)
    return spark.read.schema(SCORE_TABLE_SCHEMA).parquet(paths["scores"])


def _report(spark: SparkSession, tables_dir: str, kind: str, table: str) -> DataFrame:
    out = run_dir(spark, f"{kind}_report")
    paths = jobs.filtered_report(kind, _valid(spark, tables_dir), out)
    return spark.read.parquet(paths[table])


def executive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the executive report for the full range; return its summary table."""
    return _report(spark, tables_dir, "executive", "summary")


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the market report for the full range; return its revenue-by-market table."""
    return _report(spark, tables_dir, "market", "country_revenue")


def detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first 5,000 sales lines in a fixed order as the detail report."""
    return _report(spark, tables_dir, "detail", "lines")


def report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve every queued report request, writing the reports that have data."""
    out = run_dir(spark, "report_batch")
    clean = jobs.write_clean_lines(raw_lines(spark, tables_dir), f"{out}/clean_lines")
    requests = spark.read.parquet(f"{tables_dir}/report_requests.parquet")
    return jobs.report_batch(clean, requests, f"{out}/reports")


def request_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every report request, from stored summaries per market and day."""
    path = f"{run_dir(spark, 'market_days')}/market_days"
    market_days.market_days(_sales(spark, tables_dir)).write.parquet(path)
    return market_days.filtered_kpis(spark.read.parquet(path), spark.read.parquet(f"{tables_dir}/report_requests.parquet"))


def served_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report requests that have sales to report, counted per market and month of request."""
    return jobs.served_requests(_valid(spark, tables_dir), spark.read.parquet(f"{tables_dir}/report_requests.parquet"))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run: clean the lines, compute and write every dashboard table."""
    return jobs.daily_refresh(raw_lines(spark, tables_dir), run_dir(spark, "daily_refresh"))
