"""Least-squares models: the monthly revenue trend and customer spend.

Both fits are closed-form: one aggregation yields the means, variances and
covariances (Spark's merge of partial moments is numerically stable), the
coefficients follow in column arithmetic, and a second pass scores the
residuals. The month table has one row per calendar month, so its position
window is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.customers import RFM_METRICS_SQL
from tillroll.operators.kpi import MONTHLY_REVENUE_SQL, monthly_revenue


def _months(sales: DataFrame) -> DataFrame:
    monthly = monthly_revenue(sales)
    # One row per month with sales: a calendar-bounded table.
    position = F.row_number().over(Window.orderBy("year_month")) - 1
    return monthly.select("year_month", position.cast("int").alias("month_index"), "revenue")


def _trend_fit(months: DataFrame, min_months: int) -> DataFrame:
    y = F.col("revenue").cast("double")
    x = F.col("month_index").cast("double")
    fit = months.agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.max("year_month").alias("_last"),
    )
    return fit.filter(F.col("months") >= min_months)


def revenue_trend(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Months, slope, intercept, r2, mean absolute error and 'growth'/'decline' (one row).

    x is the 0-based position among months with sales; no row under ``min_months``.
    """
    months = _months(sales)
    fit = _trend_fit(months, min_months)
    resid = F.col("revenue").cast("double") - (F.col("intercept") + F.col("slope") * F.col("month_index"))
    scored = months.crossJoin(F.broadcast(fit)).agg(
        F.first("months").alias("months"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.sum(resid * resid).alias("_ssr"),
        F.var_pop(F.col("revenue").cast("double")).alias("_var"),
        F.avg(F.abs(resid)).alias("mae"),
    )
    r2 = F.when(F.col("_var") == 0, 1.0).otherwise(1.0 - F.col("_ssr") / (F.col("_var") * F.col("months")))
    return scored.filter(F.col("months").isNotNull()).select(
        F.col("months").cast("bigint").alias("months"),
        "slope",
        "intercept",
        r2.alias("r2"),
        "mae",
        F.when(F.col("slope") > 0, "growth").otherwise("decline").alias("trend"),
    )


def revenue_fitted(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Actual and fitted revenue for every month of the trend line."""
    months = _months(sales)
    fit = _trend_fit(months, min_months)
    return months.crossJoin(F.broadcast(fit)).select(
        "year_month",
        "month_index",
        "revenue",
        (F.col("intercept") + F.col("slope") * F.col("month_index")).alias("predicted"),
    )


def revenue_forecast(sales: DataFrame, steps: int = 3, min_months: int = 3) -> DataFrame:
    """The trend line extended to the ``steps`` calendar months after the last month with sales."""
    fit = _trend_fit(_months(sales), min_months)
    h = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h")
    ahead = fit.select("months", "slope", "intercept", "_last", h)
    last = F.to_date(F.concat(F.col("_last"), F.lit("-01")))
    return ahead.select(
        F.date_format(F.add_months(last, F.col("h")), "yyyy-MM").alias("year_month"),
        (F.col("intercept") + F.col("slope") * (F.col("months") - 1 + F.col("h"))).alias("predicted"),
    )


def _spend_fit(rfm: DataFrame, min_customers: int) -> DataFrame:
    """OLS of monetary on (frequency, recency) with intercept; minimum-norm when collinear."""
    f = F.col("frequency").cast("double")
    r = F.col("recency").cast("double")
    m = F.col("monetary").cast("double")
    mom = rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(f).alias("_mf"),
        F.avg(r).alias("_mr"),
        F.avg(m).alias("_mm"),
        F.var_pop(f).alias("_vf"),
        F.var_pop(r).alias("_vr"),
        F.covar_pop(f, r).alias("_cfr"),
        F.covar_pop(f, m).alias("_cfm"),
        F.covar_pop(r, m).alias("_crm"),
    ).filter(F.col("customers") >= min_customers)
    vf, vr, cfr, cfm, crm = (F.col(c) for c in ("_vf", "_vr", "_cfr", "_cfm", "_crm"))
    det = vf * vr - cfr * cfr
    singular = det <= F.lit(1e-12) * vf * vr
    both_flat = (vf + vr) == 0
    bf = F.when(both_flat, 0.0).when(singular, cfm / (vf + vr)).otherwise((cfm * vr - crm * cfr) / det)
    br = F.when(both_flat, 0.0).when(singular, crm / (vf + vr)).otherwise((crm * vf - cfm * cfr) / det)
    coef = mom.select("*", bf.alias("frequency_coef"), br.alias("recency_coef"))
    return coef.withColumn(
        "intercept", F.col("_mm") - F.col("frequency_coef") * F.col("_mf") - F.col("recency_coef") * F.col("_mr")
    )


def _predict() -> F.Column:
    return (
        F.col("intercept")
        + F.col("frequency_coef") * F.col("frequency").cast("double")
        + F.col("recency_coef") * F.col("recency").cast("double")
    )


def monetary_regression(rfm: DataFrame, min_customers: int = 10) -> DataFrame:
    """Customers, coefficients, intercept, in-sample r2 and mean absolute error (one row).

    No row with fewer than ``min_customers`` customers.
    """
    fit = _spend_fit(rfm, min_customers)
    resid = F.col("monetary").cast("double") - _predict()
    scored = rfm.crossJoin(F.broadcast(fit)).groupBy(
        "customers", "frequency_coef", "recency_coef", "intercept"
    ).agg(
        F.sum(resid * resid).alias("_ssr"),
        F.var_pop(F.col("monetary").cast("double")).alias("_var"),
        F.avg(F.abs(resid)).alias("mae"),
    )
    r2 = F.when(F.col("_var") == 0, 1.0).otherwise(1.0 - F.col("_ssr") / (F.col("_var") * F.col("customers")))
    return scored.select(
        F.col("customers").cast("bigint").alias("customers"),
        "frequency_coef",
        "recency_coef",
        "intercept",
        r2.alias("r2"),
        "mae",
    )


def monetary_predictions(rfm: DataFrame, min_customers: int = 10) -> DataFrame:
    """Predicted beside actual spend for every customer."""
    fit = _spend_fit(rfm, min_customers)
    return rfm.crossJoin(F.broadcast(fit)).select(
        "customer_id", "frequency", "recency", "monetary", _predict().alias("predicted")
    )


def frequency_effect(rfm: DataFrame, points: int = 50, min_customers: int = 10) -> DataFrame:
    """Predicted spend on an even grid of ``points`` frequencies, recency held at its mean."""
    fit = _spend_fit(rfm, min_customers)
    span = rfm.agg(
        F.min("frequency").cast("double").alias("_lo"),
        F.max("frequency").cast("double").alias("_hi"),
        F.avg(F.col("recency").cast("double")).alias("recency_mean"),
    )
    grid = fit.crossJoin(span).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("step")
    )
    frequency = F.col("_lo") + F.col("step") * (F.col("_hi") - F.col("_lo")) / max(points - 1, 1)
    predicted = (
        F.col("intercept") + F.col("frequency_coef") * frequency + F.col("recency_coef") * F.col("recency_mean")
    )
    return grid.select(
        F.col("step").cast("int").alias("step"),
        frequency.alias("frequency"),
        "recency_mean",
        predicted.alias("predicted"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

_MONTHS = f"""
SELECT year_month, CAST(row_number() OVER (ORDER BY year_month) - 1 AS INTEGER) AS month_index, revenue
FROM ({MONTHLY_REVENUE_SQL})
"""

_TREND_FIT = f"""
SELECT count(*) AS months, regr_slope(CAST(revenue AS DOUBLE), month_index) AS slope,
       regr_intercept(CAST(revenue AS DOUBLE), month_index) AS intercept, max(year_month) AS last_month
FROM ({_MONTHS}) HAVING count(*) >= 3
"""

REVENUE_TREND_SQL = f"""
WITH m AS ({_MONTHS}), f AS ({_TREND_FIT})
SELECT CAST(f.months AS BIGINT) AS months, f.slope, f.intercept,
       CASE WHEN var_pop(CAST(m.revenue AS DOUBLE)) = 0 THEN 1.0
            ELSE 1.0 - sum(power(CAST(m.revenue AS DOUBLE) - (f.intercept + f.slope * m.month_index), 2))
                       / (var_pop(CAST(m.revenue AS DOUBLE)) * f.months) END AS r2,
       avg(abs(CAST(m.revenue AS DOUBLE) - (f.intercept + f.slope * m.month_index))) AS mae,
       CASE WHEN f.slope > 0 THEN 'growth' ELSE 'decline' END AS trend
FROM m CROSS JOIN f GROUP BY f.months, f.slope, f.intercept
"""

REVENUE_FITTED_SQL = f"""
SELECT m.year_month, m.month_index, m.revenue, f.intercept + f.slope * m.month_index AS predicted
FROM ({_MONTHS}) m CROSS JOIN ({_TREND_FIT}) f
"""

REVENUE_FORECAST_SQL = f"""
SELECT strftime(CAST(f.last_month || '-01' AS DATE) + h * INTERVAL 1 MONTH, '%Y-%m') AS year_month,
       f.intercept + f.slope * (f.months - 1 + h) AS predicted
FROM ({_TREND_FIT}) f CROSS JOIN (SELECT unnest([1, 2, 3]) AS h)
"""

_SPEND_FIT = f"""
WITH c AS ({RFM_METRICS_SQL}),
a AS (SELECT count(*) AS customers, avg(frequency) AS mf, avg(recency) AS mr, avg(CAST(monetary AS DOUBLE)) AS mm,
             var_pop(frequency) AS vf, var_pop(recency) AS vr, covar_pop(frequency, recency) AS cfr,
             covar_pop(frequency, CAST(monetary AS DOUBLE)) AS cfm, covar_pop(recency, CAST(monetary AS DOUBLE)) AS crm
      FROM c HAVING count(*) >= 10),
b AS (SELECT *,
        CASE WHEN vf + vr = 0 THEN 0.0
             WHEN vf * vr - cfr * cfr <= 1e-12 * vf * vr THEN cfm / (vf + vr)
             ELSE (cfm * vr - crm * cfr) / (vf * vr - cfr * cfr) END AS frequency_coef,
        CASE WHEN vf + vr = 0 THEN 0.0
             WHEN vf * vr - cfr * cfr <= 1e-12 * vf * vr THEN crm / (vf + vr)
             ELSE (crm * vf - cfm * cfr) / (vf * vr - cfr * cfr) END AS recency_coef
      FROM a)
SELECT *, mm - frequency_coef * mf - recency_coef * mr AS intercept FROM b
"""

MONETARY_PREDICTIONS_SQL = f"""
SELECT c.customer_id, c.frequency, c.recency, c.monetary,
       f.intercept + f.frequency_coef * c.frequency + f.recency_coef * c.recency AS predicted
FROM ({RFM_METRICS_SQL}) c CROSS JOIN ({_SPEND_FIT}) f
"""

MONETARY_REGRESSION_SQL = f"""
WITH p AS ({MONETARY_PREDICTIONS_SQL}), f AS ({_SPEND_FIT})
SELECT CAST(f.customers AS BIGINT) AS customers, f.frequency_coef, f.recency_coef, f.intercept,
       CASE WHEN var_pop(CAST(p.monetary AS DOUBLE)) = 0 THEN 1.0
            ELSE 1.0 - sum(power(CAST(p.monetary AS DOUBLE) - p.predicted, 2))
                       / (var_pop(CAST(p.monetary AS DOUBLE)) * f.customers) END AS r2,
       avg(abs(CAST(p.monetary AS DOUBLE) - p.predicted)) AS mae
FROM p CROSS JOIN f GROUP BY f.customers, f.frequency_coef, f.recency_coef, f.intercept
"""

FREQUENCY_EFFECT_SQL = f"""
WITH c AS ({RFM_METRICS_SQL}), f AS ({_SPEND_FIT}),
s AS (SELECT min(frequency)::DOUBLE AS lo, max(frequency)::DOUBLE AS hi, avg(recency)::DOUBLE AS recency_mean FROM c)
SELECT CAST(step AS INTEGER) AS step, lo + step * (hi - lo) / 49 AS frequency, recency_mean,
       f.intercept + f.frequency_coef * (lo + step * (hi - lo) / 49) + f.recency_coef * recency_mean AS predicted
FROM f CROSS JOIN s CROSS JOIN (SELECT unnest(range(50)) AS step)
"""
