"""Jobs that write result tables: the clean table, reports, profiles, the churn run,
the report queue and the nightly refresh.

Every job writes below an output folder it is given and creates each table
path new, so it never replaces or removes existing data. Jobs that run many
analyses first materialise the shared inputs (the clean lines, partitioned by
sale month, and the per-customer aggregate), so each analysis reads a compact
table, date filters prune months, and a lost executor only costs a re-read.
Independent writes run concurrently from a small thread pool; Spark schedules
their stages side by side.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import month_start
from tillroll.operators import (
    basket,
    churn,
    cohort,
    customers,
    geo,
    kpi,
    periods,
    prepare,
    quality,
    regression,
    reports,
    rfm,
    summary,
)
from tillroll.plans.churn_run import ChurnRun
from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources.lines import read_lines
from tillroll.workspace import cut_lineage, stored

log = logging.getLogger(__name__)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)


def write_clean_lines(raw: DataFrame, path: str, country: str | None = None) -> DataFrame:
    """Write the clean table partitioned by sale month and return it as read back.

    Lines are first range-partitioned on their sale time, so each task writes
    one contiguous stretch of time: a month folder holds a few large files
    (not one per input task), and row-group statistics inside them prune date
    ranges finer than a month. Amounts are worked out after that, so they are
    not shuffled.
    """
    valid = prepare.clean_sales(raw, country).drop("total_amount")
    ranged = prepare.clean_sales(valid.repartitionByRange("invoice_date")).withColumn("invoice_month", month_start("invoice_date"))
    ranged.write.mode("errorifexists").partitionBy("invoice_month").parquet(path)
    return read_clean_lines(raw.sparkSession, path)


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by :func:`write_clean_lines` (the month column stays for pruning).

    The schema is declared, so a table without any line reads as empty.
    """
    return spark.read.schema(T.StructType([*CLEAN_SCHEMA.fields, T.StructField("invoice_month", T.DateType())])).parquet(path)


def import_text_lines(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Load a text dump of the line table: write the typed ``raw_lines`` and the ``clean_lines`` made from them.

    Returns the raw lines as written: one per record, every value unchanged.
    """
    read_lines(spark, source, fmt="text").write.mode("errorifexists").parquet(f"{out_dir}/raw_lines")
    raw = read_lines(spark, f"{out_dir}/raw_lines")
    write_clean_lines(raw, f"{out_dir}/clean_lines")
    return raw


def _write_all(tables: dict[str, DataFrame], out_dir: str, workers: int = 16) -> list[tuple[str, str, int]]:
    """Write each table under ``out_dir/<name>``; returns (name, path, rows read back)."""
    spark = next(iter(tables.values())).sparkSession

    def one(item):
        name, df = item
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(one, tables.items()))


def customer_profile(sales: DataFrame, valid: DataFrame, churn_days: int = 90) -> DataFrame:
    """RFM metrics, scores and segment beside churn features, from one customer aggregate."""
    cust = cut_lineage(customers.customer_aggregate(sales, customers.snapshot_date(valid)))
    segments = rfm.rfm_segments(rfm.rfm_scores(cust))
    feats = churn.churn_features(cust, churn_days).select(
        "customer_id", "first_purchase", "last_purchase", "tenure", "churned"
    )
    return segments.join(feats, "customer_id").select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "recency",
        "frequency",
        "monetary",
        "tenure",
        "r_score",
        "f_score",
        "m_score",
        "segment",
        "churned",
    )


def filtered_report(
    kind: str,
    valid: DataFrame,
    out_dir: str,
    country: str | None = None,
    start=None,
    end=None,
) -> dict[str, str]:
    """Build one report for a filter and write it under its name; returns table paths.

    Missing dates default to the first and last sale day among dated valid lines.
    """
    if start is None or end is None:
        bounds = prepare.date_bounds(valid.filter(F.col("invoice_date").isNotNull())).first()
        start = start or bounds["min_date"]
        end = end or bounds["max_date"]
    label = reports.filter_label(country, start, end)
    sales = prepare.filter_sales(valid, country, start, end)
    return reports.write_report(reports.build_report(kind, sales, label), out_dir, reports.report_name(kind, label))


def request_status(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Label, report name, status and line count of every queued request, in one pass.

    Clean lines are first counted per (market, sale day): a table bounded by
    markets x days whatever the volume. Every request meets one row, which holds
    the daily counts of its market or of all markets, and adds up its own days.
    """
    dated = clean.filter(F.col("invoice_date").isNotNull())
    bounds = dated.agg(F.to_date(F.min("invoice_date")).alias("_lo"), F.to_date(F.max("invoice_date")).alias("_hi"))
    daily = dated.groupBy("country", F.to_date("invoice_date").alias("_day")).agg(F.count(F.lit(1)).alias("_lines"))
    scope = lambda country: F.struct(country.isNull().alias("all"), F.coalesce(country, F.lit("")).alias("market"))
    whole = daily.groupBy("_day").agg(F.sum("_lines").alias("_lines")).select(scope(F.lit(None).cast("string")).alias("_scope"), "_day", "_lines")
    daily = daily.filter(F.col("country").isNotNull()).select(scope(F.col("country")).alias("_scope"), "_day", "_lines").unionAll(whole)
    by_day = daily.groupBy("_scope").agg(F.sort_array(F.collect_list(F.struct("_day", "_lines"))).alias("_days"))  # days of one market
    req = requests.crossJoin(F.broadcast(bounds)).select(
        "request_id",
        "kind",
        F.col("country").alias("_country"),
        F.coalesce("start_date", "_lo").alias("_start"),
        F.coalesce("end_date", "_hi").alias("_end"),
    )
    label = F.concat(
        F.coalesce(F.col("_country"), F.lit("All")),
        F.lit(" | "),
        F.date_format("_start", "yyyy-MM-dd"),
        F.lit(" ~ "),
        F.date_format("_end", "yyyy-MM-dd"),
    )
    in_range = F.filter("_days", lambda d: (d["_day"] >= F.col("_start")) & (d["_day"] <= F.col("_end")))
    lines = F.aggregate(in_range, F.lit(0).cast("bigint"), lambda total, d: total + d["_lines"])
    matched = req.withColumn("_scope", scope(F.col("_country"))).join(by_day, "_scope", "left")
    matched = matched.withColumn("_count", F.coalesce(lines, F.lit(0)))
    status = (
        F.when(F.col("_start") > F.col("_end"), "invalid").when(F.col("_count") == 0, "empty").otherwise("written")
    )
    return matched.select(
        "request_id",
        "kind",
        label.alias("label"),
        reports.report_name_col(F.col("kind"), label).alias("report_name"),
        status.alias("status"),
        F.when(status == "written", F.col("_count")).otherwise(F.lit(0)).cast("bigint").alias("line_count"),
        F.col("_country").alias("country"),
        F.col("_start").alias("start"),
        F.col("_end").alias("end"),
    )


def served_requests(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """How many requests of each market and month have sales to report, to size the report queue."""
    served = request_status(clean, requests).filter(F.col("status") == "written").select("request_id")
    return (
        requests.join(served, "request_id")
        .groupBy("country", F.date_format("requested_at", "yyyy-MM").alias("request_month"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def report_batch(
    clean: DataFrame, requests: DataFrame, out_dir: str, workers: int = 16
) -> DataFrame:
    """Serve a queue of report requests; returns one status row per request.

    Only written requests produce tables. Requests repeating an earlier one
    (same kind, market and days) share its tables instead of writing them twice.
    Names lose their blanks: where two markets would get one name, the tables
    of the later request stand under the name with its request id appended.
    Reports are independent small jobs, so ``workers`` of them run at once. What
    they sum up they read from the totals of each invoice, which are written once.
    """
    statuses = request_status(clean, requests).cache()
    todo, names = {}, {}
    for r in statuses.filter(F.col("status") == "written").orderBy("request_id").collect():
        filters = (r["kind"], r["country"], r["start"], r["end"])
        if filters not in todo:
            todo[filters] = r
            clash = r["report_name"] in names.values()
            names[r["request_id"]] = f"{r['report_name']}-{r['request_id']}" if clash else r["report_name"]

    totals = stored(periods.invoice_totals(clean).repartitionByRange("invoice_date"), "invoice-totals")

    def one(r):
        scope = r["country"], r["start"], r["end"]
        tables = reports.build_report(r["kind"], prepare.filter_sales(clean, *scope), r["label"], prepare.filter_sales(totals, *scope))
        reports.write_report(tables, out_dir, names[r["request_id"]])
        log.info("wrote report %s", names[r["request_id"]])

    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(one, todo.values()))
    return statuses.select("request_id", "kind", "label", "report_name", "status", "line_count")


def daily_refresh(raw: DataFrame, out_dir: str, workers: int = 16) -> DataFrame:
    """Clean the lines, compute every dashboard analysis for the full range and write all tables.

    Returns a manifest: one row per written table with its path and row count.
    """
    spark = raw.sparkSession
    valid = write_clean_lines(raw, f"{out_dir}/clean_lines")
    sales = prepare.filter_sales(valid)
    snapshot = customers.snapshot_date(valid)
    cust = cut_lineage(customers.customer_aggregate(sales, snapshot))
    scores = rfm.rfm_scores(cust)
    segments = rfm.rfm_segments(scores)
    stats = rfm.segment_stats(segments)
    retention = cut_lineage(cohort.cohort_retention(sales))
    # Small results that several tables are read from.
    known = cut_lineage(summary.overview(sales))
    pairs = cut_lineage(basket.ranked_pairs(sales))
    markets = cut_lineage(geo.country_stats(sales))
    run = ChurnRun(cust)

    tables: dict[str, DataFrame] = {
        "quality_checks": quality.quality_checks(raw),
        "issue_distribution": quality.issue_distribution(raw),
        "cleaning_summary": quality.cleaning_summary(raw),
        "date_coverage": quality.date_coverage(raw),
        "quality_verdict": quality.quality_verdict(raw),
        "country_list": prepare.country_list(valid),
        "date_bounds": prepare.date_bounds(valid),
        "kpis": known.select(*periods.TOTALS),
        "monthly_revenue": kpi.monthly_revenue(sales),
        "period_comparison": known.select(*periods.COMPARISON),
        "top_products_by_quantity": kpi.top_products_by_quantity(sales),
        "top_products_by_revenue": kpi.top_products_by_revenue(sales),
        "best_seller": known.select(
            F.col("best_seller").alias("description"),
            F.col("best_seller_quantity").alias("quantity"),
            F.col("best_seller_pct").alias("quantity_pct"),
        ),
        "kpi_insights": summary.kpi_insights(sales, known),
        "executive_summary": summary.executive_summary(sales, valid, known=known),
        "kpis_by_country": kpi.kpis_by_country(sales),
        "monthly_kpis_by_country": kpi.monthly_kpis_by_country(sales),
        "country_stats": markets,
        "top_market": geo.top_market(valid),
        "home_market_share": geo.home_market_share(sales, stats=markets),
        "overseas_top_markets": geo.overseas_top_markets(sales, stats=markets),
        "rfm_segments": segments,
        "segment_stats": stats,
        "rfm_insights": rfm.rfm_insights(stats),
        "product_pairs": basket.pair_list(pairs),
        "cross_sell": basket.bundles(pairs),
        "cohort_retention": retention,
        "cohort_matrix": cohort.cohort_matrix(retention),
        "cohort_summary": cohort.cohort_summary(retention),
        "best_cohort": cohort.best_cohort(retention),
        "revenue_trend": regression.revenue_trend(sales),
        "revenue_fitted": regression.revenue_fitted(sales),
        "revenue_forecast": regression.revenue_forecast(sales),
        "monetary_regression": regression.monetary_regression(cust),
        "monetary_predictions": regression.monetary_predictions(cust),
        "frequency_effect": regression.frequency_effect(cust),
        "churn_overview": run.overview,
        "churn_rate_by_threshold": churn.churn_rate_by_threshold(cust),
    }
    if run.trainable:
        tables.update(
            churn_metrics=run.metrics,
            churn_coefficients=run.coefficients,
            churn_factors=run.factors,
            churn_scores=run.score_table,
            at_risk_customers=run.at_risk,
        )
    written = _write_all(tables, out_dir, workers)
    written.append(("clean_lines", f"{out_dir}/clean_lines", valid.count()))
    return spark.createDataFrame(sorted(written), "table STRING, path STRING, rows BIGINT")
