"""The churn model against a Newton solution, and its scores against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.plans import catalog
from tillroll.plans.churn_run import ChurnRun

FEATURES = ["recency", "frequency", "monetary", "tenure"]


def newton_fit(x: np.ndarray, y: np.ndarray, iters: int = 200) -> np.ndarray:
    """Minimise 1/2|w|^2 + sum s_i logloss_i with balanced weights; returns (w..., b)."""
    n = len(y)
    s = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    z = np.hstack([x / scale, np.ones((n, 1))])
    reg = np.append(scale**2, 0.0)
    theta = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(z @ theta)))
        grad = z.T @ (s * (p - y)) + (1.0 / reg.clip(min=1e-300)) * theta * (reg > 0)
        hess = (z * (s * p * (1 - p))[:, None]).T @ z + np.diag((1.0 / reg.clip(min=1e-300)) * (reg > 0))
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return np.append(theta[:-1] / scale, theta[-1])


@pytest.fixture(scope="module")
def run(spark, sf001):
    return ChurnRun(catalog._customers(spark, sf001))


def test_fit_matches_newton(run):
    assert run.trainable
    train = run.split.filter("NOT is_test").toPandas()
    x = train[FEATURES].astype(float).to_numpy()
    y = train["churned"].to_numpy().astype(float)
    want = newton_fit(x, y)
    got = {r["feature"]: r["coefficient"] for r in run.coefficients.collect()}
    for i, f in enumerate(FEATURES + ["intercept"]):
        assert got[f] == pytest.approx(want[i], rel=1e-6, abs=1e-9), (f, got[f], want[i])


def test_scores_metrics_and_lists(run):
    scores = run.scores.toPandas()
    coef = {r["feature"]: r["coefficient"] for r in run.coefficients.collect()}
    feats = run.features.toPandas().set_index("customer_id")
    assert len(scores) == len(feats)
    margin = coef["intercept"] + sum(coef[f] * feats.loc[scores.customer_id, f].astype(float).to_numpy() for f in FEATURES)
    np.testing.assert_allclose(scores.margin.to_numpy(), margin, rtol=1e-9, atol=1e-9)
    assert ((scores.churn_risk > 0.5).astype(int) == scores.predicted).all()

    test = scores[scores.is_test]
    pos = test[test.churned == 1].churn_risk.to_numpy()
    neg = test[test.churned == 0].churn_risk.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    metrics = run.metrics.first()
    assert metrics["test_customers"] == len(test)
    assert metrics["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert metrics["accuracy"] == pytest.approx((test.predicted == test.churned).mean())

    risky = scores[scores.churn_risk >= 0.7].sort_values(["margin", "customer_id"], ascending=[False, True]).head(50)
    got = [r["customer_id"] for r in run.at_risk.collect()]
    assert got == risky.customer_id.tolist()

    factors = run.factors.toPandas()
    assert factors.factor_rank.tolist() == [1, 2, 3, 4]
    assert list(factors.coefficient.abs()) == sorted(factors.coefficient.abs(), reverse=True)
    assert all((c > 0) == (d == "raises") for c, d in zip(factors.coefficient, factors.direction))


def test_split_is_stratified_and_repeatable(run):
    split = run.split.toPandas()
    for cls, part in split.groupby("churned"):
        assert part.is_test.sum() == int(np.ceil(0.25 * len(part)))
    again = run.split.repartition(7).toPandas().set_index("customer_id").is_test
    assert (split.set_index("customer_id").is_test == again.loc[split.customer_id].to_numpy()).all()


def test_newton_and_mllib_agree(run):
    from tillroll.operators import churn

    newton = {r["feature"]: r["coefficient"] for r in churn.churn_fit(run.split, solver="newton").collect()}
    mllib = {r["feature"]: r["coefficient"] for r in churn.churn_fit(run.split, solver="mllib").collect()}
    for f in newton:
        assert newton[f] == pytest.approx(mllib[f], rel=5e-3, abs=1e-6), f
