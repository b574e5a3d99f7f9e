"""Churn: features, a repeatable split, a class-balanced logistic model and its use.

A customer has churned when ``recency >= churn_days``. Because recency is
also a feature, the classes separate and the model's quality figures are
near perfect by construction; they describe the fit, not future churn. The
feature list is a parameter so a caller can drop recency.

The split is a hash of the customer id, ranked within each class with the
exact order-statistic helper, so membership never depends on partitioning.
The model is MLlib's logistic regression with weights n / (2 n_class),
``regParam = 1/n`` and no standardisation, which minimises
1/2 |w|^2 + sum_i s_i logloss_i (the intercept is not penalised).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import pct
from tillroll.operators.customers import CUSTOMERS_SQL
from tillroll.operators.ranking import composite_surrogate, values_at_ranks
from tillroll.workspace import cut_lineage

FEATURES = ("recency", "frequency", "monetary", "tenure")
HASH_MULTIPLIER = 2654435761
HASH_MODULUS = 2**32
THRESHOLDS = tuple(range(30, 181, 15))


def churn_features(customers: DataFrame, churn_days: int = 90) -> DataFrame:
    """The customer aggregate with ``churned`` = 1 when recency >= ``churn_days``."""
    return customers.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "frequency",
        "monetary",
        "recency",
        "tenure",
        F.when(F.col("recency") >= churn_days, 1).otherwise(0).cast("int").alias("churned"),
    )


def churn_overview(
    features: DataFrame, min_customers: int = 30, min_class: int = 2
) -> DataFrame:
    """Customers, churned customers, churn rate and whether a model can be trained.

    status: 'too_few_customers' under ``min_customers``; 'single_class' when a
    class has fewer than ``min_class`` customers; else 'ok'.
    """
    agg = features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned_customers"),
    )
    status = (
        F.when(F.col("customers") < min_customers, "too_few_customers")
        .when(
            (F.col("churned_customers") < min_class)
            | (F.col("customers") - F.col("churned_customers") < min_class),
            "single_class",
        )
        .otherwise("ok")
    )
    return agg.select(
        "customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("customers")).alias("churn_pct"),
        status.alias("status"),
    )


def split_hash(seed: int = 42) -> Column:
    """(customer_id x 2654435761 + seed) mod 2^32, in exact integer arithmetic."""
    product = F.col("customer_id").cast("decimal(38,0)") * F.lit(HASH_MULTIPLIER).cast("decimal(38,0)")
    return F.pmod(product + F.lit(seed), F.lit(HASH_MODULUS).cast("decimal(38,0)")).cast("bigint")


def _test_count(n: int, test_size: float) -> int:
    """ceil(test_size x n), exact for a decimal ``test_size``."""
    return math.ceil(Fraction(str(test_size)) * n)


def churn_split(features: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Features plus ``is_test``: per class, the ceil(test_size x n_class) smallest (hash, id)."""
    hashed = features.withColumn("_h", split_hash(seed))
    found = values_at_ranks(
        hashed,
        ["_h", "customer_id"],
        composite_surrogate(F.col("_h"), F.col("customer_id")),
        lambda n: {"cut": _test_count(n, test_size)},
        {"cut": test_size},
        ["churned"],
    )
    rows = []
    for g, n in found.sizes.items():
        key = found.get(g, "cut")
        rows.append((g[0], n, _test_count(n, test_size), *(key if key is not None else (None, None))))
    # One row per class.
    params = features.sparkSession.createDataFrame(
        rows, "churned INT, _n BIGINT, _cut BIGINT, _kh BIGINT, _kid BIGINT"
    )
    joined = hashed.join(F.broadcast(params), "churned")
    before_cut = F.struct(F.col("_h"), F.col("customer_id")) < F.struct(F.col("_kh"), F.col("_kid"))
    is_test = F.when(F.col("_cut") >= F.col("_n"), True).otherwise(F.coalesce(before_cut, F.lit(False)))
    return joined.select(
        "customer_id", "recency", "frequency", "monetary", "tenure", "churned", is_test.alias("is_test")
    )


def _balanced_weight(counts: dict[int, int]) -> Column:
    n = sum(counts.values())
    per_class = F.when(F.col("churned") == 1, F.lit(counts.get(1, 1))).otherwise(F.lit(counts.get(0, 1)))
    return F.lit(float(n)) / (2.0 * per_class)


def fit_logistic_newton(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column,
    l2: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    warm_start_rows: int = 20000,
) -> tuple[np.ndarray, float]:
    """Minimise l2/2 |w|^2 + sum_i s_i [log(1 + e^z_i) - y_i z_i], z = b + w.x, b unpenalised.

    Newton's method with step halving: every iteration is one aggregation of
    the weighted gradient and Hessian (a few dozen sums) over the rows, and a
    (k+1) x (k+1) solve on the driver. Features are centred and scaled inside
    the solve for conditioning only; the optimum is that of the raw features.

    The iterations start from the solution on a seeded sample of at most
    ``warm_start_rows`` rows, solved on the driver, so the distributed steps
    only refine it; convergence is still checked on all rows.
    """
    k = len(features)
    stats = rows.agg(*[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)]).first()
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(k)])
    scale = np.array([stats[f"s{i}"] or 0.0 for i in range(k)])
    scale[scale == 0] = 1.0
    # z = b' + sum_j theta_j * (x_j - mean_j) / scale_j, so w_j = theta_j / scale_j.
    penalty = np.append(l2 / scale**2, 0.0)
    xs = [(F.col(f).cast("double") - float(mean[i])) / float(scale[i]) for i, f in enumerate(features)]
    xs.append(F.lit(1.0))
    y = F.col(label).cast("double")
    # Materialised once in the shared checkpoint folder: every iteration re-reads
    # these k + 3 columns instead of recomputing the rows' lineage.
    prepared = cut_lineage(
        rows.select(*[x.alias(f"_x{i}") for i, x in enumerate(xs)], y.alias("_y"), weight.alias("_s"))
    )
    cols = [F.col(f"_x{i}") for i in range(k + 1)]

    def evaluate(theta: np.ndarray, with_derivatives: bool):
        z = F.lit(0.0)
        for c, t in zip(cols, theta):
            z = z + c * float(t)
        p = 1.0 / (1.0 + F.exp(-z))
        loss = F.col("_s") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("_y") * z)
        aggs = [F.sum(loss).alias("loss")]
        if with_derivatives:
            r = F.col("_s") * (p - F.col("_y"))
            h = F.col("_s") * p * (1.0 - p)
            aggs += [F.sum(r * c).alias(f"g{i}") for i, c in enumerate(cols)]
            aggs += [
                F.sum(h * cols[i] * cols[j]).alias(f"h{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)
            ]
        out = prepared.agg(*aggs).first()
        objective = float(out["loss"] or 0.0) + 0.5 * float(np.sum(penalty * theta**2))
        if not with_derivatives:
            return objective, None, None
        g = np.array([out[f"g{i}"] or 0.0 for i in range(k + 1)]) + penalty * theta
        hess = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                hess[i, j] = hess[j, i] = out[f"h{i}_{j}"] or 0.0
        return objective, g, hess + np.diag(penalty)

    theta = _warm_start(prepared, k, penalty, warm_start_rows)
    objective, g, hess = evaluate(theta, True)
    for _ in range(max_iter):
        step = np.linalg.solve(hess, g)
        t = 1.0
        while True:
            candidate = theta - t * step
            cand_obj, cand_g, cand_hess = evaluate(candidate, True)
            if cand_obj <= objective + 1e-12 * abs(objective) or t < 1e-8:  # sums differ a little between passes
                break
            t /= 2.0
        converged = abs(objective - cand_obj) <= tol * max(1.0, abs(objective)) and np.max(np.abs(t * step)) < 1e-8
        theta, objective, g, hess = candidate, cand_obj, cand_g, cand_hess
        if converged:
            break
    else:
        raise RuntimeError(f"the churn model did not converge in {max_iter} steps")
    w = theta[:k] / scale
    b = theta[k] - float(np.sum(w * mean))
    return w, b


def _newton_local(z: np.ndarray, y: np.ndarray, s: np.ndarray, penalty: np.ndarray, iters: int = 100) -> np.ndarray:
    """The same penalised objective solved in memory for a bounded sample."""
    theta = np.zeros(z.shape[1])

    def objective(t):
        m = z @ t
        return float(np.sum(s * (np.logaddexp(0.0, m) - y * m)) + 0.5 * np.sum(penalty * t**2))

    current = objective(theta)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(z @ theta)))
        g = z.T @ (s * (p - y)) + penalty * theta
        h = (z * (s * p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(h, g)
        t = 1.0
        while objective(theta - t * step) > current and t > 1e-8:
            t /= 2.0
        theta = theta - t * step
        previous, current = current, objective(theta)
        if abs(previous - current) <= 1e-12 * max(1.0, abs(current)):
            break
    return theta


def _warm_start(prepared: DataFrame, k: int, penalty: np.ndarray, cap: int) -> np.ndarray:
    """Coefficients fitted on a seeded sample of at most ``cap`` rows (zeros for no rows)."""
    n = prepared.count()
    if n == 0 or cap <= 0:
        return np.zeros(k + 1)
    fraction = min(1.0, cap / n)
    sample = prepared.sample(fraction=fraction, seed=17).limit(cap).toPandas() if fraction < 1.0 else prepared.toPandas()
    if sample.empty:
        return np.zeros(k + 1)
    z = sample[[f"_x{i}" for i in range(k + 1)]].to_numpy(dtype=float)
    # The penalty is scaled to the sample's share of the rows, as the full objective would weigh it.
    return _newton_local(z, sample["_y"].to_numpy(dtype=float), sample["_s"].to_numpy(dtype=float), penalty * len(sample) / n)


def churn_fit(
    split: DataFrame,
    features: Sequence[str] = FEATURES,
    solver: str = "newton",
    max_iter: int = 1000,
) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic model on the training rows.

    Returns (feature, coefficient) rows: one per feature, then 'intercept'.
    ``solver="newton"`` solves the objective to convergence with distributed
    Newton steps; ``solver="mllib"`` uses MLlib's LogisticRegression with the
    equivalent settings (weights n/(2 n_class), regParam 1/n, no standardisation).
    """
    spark = split.sparkSession
    train = split.filter(~F.col("is_test"))
    counts = {r["churned"]: r["n"] for r in train.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = _balanced_weight(counts)
    if solver == "newton":
        w, b = fit_logistic_newton(train, features, "churned", weight, l2=1.0)
        rows = [(f, float(c)) for f, c in zip(features, w)] + [("intercept", float(b))]
    elif solver == "mllib":
        assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
            train.select(
                *[F.col(c).cast("double").alias(c) for c in features],
                F.col("churned").cast("double").alias("_y"),
                weight.alias("_w"),
            )
        )
        model = LogisticRegression(
            featuresCol="_x",
            labelCol="_y",
            weightCol="_w",
            regParam=1.0 / n,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=1e-12,
        ).fit(assembled)
        rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
        rows.append(("intercept", float(model.intercept)))
    else:
        raise ValueError(f"unknown solver: {solver}")
    return spark.createDataFrame(rows, "feature STRING, coefficient DOUBLE")


def _margin(coefficients: DataFrame, features: Sequence[str]) -> tuple[DataFrame, Column]:
    wide = coefficients.groupBy().pivot("feature", [*features, "intercept"]).agg(F.first("coefficient"))
    wide = wide.select(*[F.col(c).alias(f"_w_{c}") for c in [*features, "intercept"]])
    margin = F.col("_w_intercept")
    for f in features:
        margin = margin + F.col(f"_w_{f}") * F.col(f).cast("double")
    return wide, margin


def churn_scores(split: DataFrame, coefficients: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Margin, churn probability and predicted class for every customer."""
    wide, margin = _margin(coefficients, features)
    # The coefficient table is one row.
    scored = split.crossJoin(F.broadcast(wide)).withColumn("margin", margin)
    risk = 1.0 / (1.0 + F.exp(-F.col("margin")))
    return scored.select(
        "customer_id",
        "churned",
        "is_test",
        "margin",
        risk.alias("churn_risk"),
        F.when(risk > 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


def churn_metrics(scores: DataFrame) -> DataFrame:
    """Test customers, exact ROC AUC (ties count one half) and accuracy on the test rows."""
    spark = scores.sparkSession
    test = scores.filter(F.col("is_test"))
    agg = test.agg(
        F.count(F.lit(1)).alias("test_customers"),
        F.avg(F.when(F.col("predicted") == F.col("churned"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.count_if(F.col("churned") == 1).alias("_pos"),
    ).first()
    if agg["test_customers"] == 0:
        return spark.createDataFrame([], "test_customers BIGINT, auc DOUBLE, accuracy DOUBLE")
    auc = None
    if 0 < agg["_pos"] < agg["test_customers"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="churn_risk", labelCol="_label", metricName="areaUnderROC", numBins=0
        )
        auc = evaluator.evaluate(test.select("churn_risk", F.col("churned").cast("double").alias("_label")))
    return spark.createDataFrame(
        [(int(agg["test_customers"]), auc, float(agg["accuracy"]))],
        "test_customers BIGINT, auc DOUBLE, accuracy DOUBLE",
    )


def at_risk_customers(
    scores: DataFrame, features: DataFrame, threshold: float = 0.7, n: int = 50
) -> DataFrame:
    """Customers with churn_risk >= ``threshold``, highest margin first, churned or not."""
    return (
        scores.filter(F.col("churn_risk") >= threshold)
        .join(features.select("customer_id", "recency", "frequency", "monetary"), "customer_id")
        .orderBy(F.col("margin").desc(), F.col("customer_id"))
        .limit(n)
        .select("customer_id", "recency", "frequency", "monetary", "churn_risk", "churned")
    )


def churn_factors(coefficients: DataFrame) -> DataFrame:
    """Features ranked by absolute coefficient; 'raises' when positive, else 'lowers'."""
    feats = coefficients.filter(F.col("feature") != "intercept")
    # At most one row per feature reaches this window.
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature"))
    return feats.select(
        F.row_number().over(w).cast("int").alias("factor_rank"),
        "feature",
        "coefficient",
        F.when(F.col("coefficient") > 0, "raises").otherwise("lowers").alias("direction"),
    )


def churn_rate_by_threshold(customers: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Churned customers and churn rate at every churn definition, in one pass."""
    agg = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col("recency") >= d).alias(f"_c{d}") for d in thresholds],
    )
    stack = ", ".join(f"{d}, _c{d}" for d in thresholds)
    long = agg.selectExpr("customers", f"stack({len(thresholds)}, {stack}) AS (churn_days, churned_customers)")
    return long.select(
        F.col("churn_days").cast("int").alias("churn_days"),
        "customers",
        F.col("churned_customers").cast("bigint").alias("churned_customers"),
        pct(F.col("churned_customers"), F.col("customers")).alias("churn_pct"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range, churn_days = 90.

CHURN_FEATURES_SQL = f"""
SELECT customer_id, first_purchase, last_purchase, frequency, monetary, recency, tenure,
       CAST(CASE WHEN recency >= 90 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM ({CUSTOMERS_SQL})
"""

CHURN_OVERVIEW_SQL = f"""
SELECT count(*) AS customers, CAST(coalesce(sum(churned), 0) AS BIGINT) AS churned_customers,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * coalesce(sum(churned), 0) / count(*) END AS churn_pct,
       CASE WHEN count(*) < 30 THEN 'too_few_customers'
            WHEN coalesce(sum(churned), 0) < 2 OR count(*) - coalesce(sum(churned), 0) < 2 THEN 'single_class'
            ELSE 'ok' END AS status
FROM ({CHURN_FEATURES_SQL})
"""

CHURN_SPLIT_SQL = f"""
WITH f AS (SELECT *, (CAST(customer_id AS HUGEINT) * 2654435761 + 42) % 4294967296 AS h FROM ({CHURN_FEATURES_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY churned ORDER BY h, customer_id) AS rn,
             count(*) OVER (PARTITION BY churned) AS nc FROM f)
SELECT customer_id, recency, frequency, monetary, tenure, churned, rn <= ceil(0.25 * nc) AS is_test FROM r
"""

CHURN_RATE_BY_THRESHOLD_SQL = f"""
WITH c AS ({CUSTOMERS_SQL})
SELECT CAST(d AS INTEGER) AS churn_days, (SELECT count(*) FROM c) AS customers,
       (SELECT count(*) FROM c WHERE recency >= d) AS churned_customers,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN 0.0
            ELSE 100.0 * (SELECT count(*) FROM c WHERE recency >= d) / (SELECT count(*) FROM c) END AS churn_pct
FROM (SELECT unnest(range(30, 181, 15)) AS d)
"""
