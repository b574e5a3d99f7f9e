"""Exact order statistics against a plain sort, on generated data with heavy ties."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators.ranking import composite_surrogate, values_at_ranks


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=3),
    spread=st.sampled_from([1, 3, 50, 10**6]),
    seed=st.integers(min_value=0, max_value=10**6),
)
def test_values_match_sorted_lists(spark, sizes, spread, seed):
    rng = random.Random(seed)
    rows = [(g, rng.randint(0, spread), rng.randint(-5, 10**9)) for g, n in enumerate(sizes) for _ in range(n)]
    df = spark.createDataFrame(rows, "g INT, v BIGINT, id BIGINT")
    fracs = {"lo": 0.0, "q1": 0.25, "mid": 0.5, "hi": 1.0}

    def ranks(n):
        return {"lo": 0, "q1": (n - 1) // 4, "mid": n // 2, "hi": n - 1}

    single = values_at_ranks(df, ["v"], F.col("v").cast("double"), ranks, fracs, ["g"], accuracy=100)
    pair = values_at_ranks(df, ["v", "id"], composite_surrogate(F.col("v"), F.col("id")), ranks, fracs, ["g"])
    for g, n in enumerate(sizes):
        vs = sorted(v for gg, v, _ in rows if gg == g)
        keys = sorted((v, i) for gg, v, i in rows if gg == g)
        assert single.sizes[(g,)] == n
        for tag, r in ranks(n).items():
            assert single.get((g,), tag) == (vs[r],), (g, tag)
            assert pair.get((g,), tag) == keys[r], (g, tag)


def test_ranks_outside_group_are_skipped(spark):
    df = spark.createDataFrame([(1,), (2,)], "v BIGINT")
    found = values_at_ranks(df, ["v"], F.col("v").cast("double"), lambda n: {"x": n, "y": -1, "z": 1}, {"x": 1.0, "y": 0.0, "z": 0.5})
    assert found.get((), "x") is None and found.get((), "y") is None
    assert found.get((), "z") == (2,)


def test_empty_input(spark):
    df = spark.createDataFrame([], "v BIGINT")
    found = values_at_ranks(df, ["v"], F.col("v").cast("double"), lambda n: {"m": n // 2}, {"m": 0.5})
    assert found.get((), "m") is None


@pytest.mark.parametrize("n", [2, 7, 11, 40])
def test_rfm_scores_match_qcut(spark, n):
    import numpy as np
    import pandas as pd

    from tillroll.operators import rfm

    rng = np.random.default_rng(n)
    monetary = rng.choice(np.arange(1, 10 * n), size=n, replace=False)
    recency = rng.choice(np.arange(1, 10 * n), size=n, replace=False)
    frequency = rng.integers(1, 4, size=n)
    pdf = pd.DataFrame(
        {"customer_id": np.arange(100, 100 + n), "recency": recency, "frequency": frequency, "monetary": monetary}
    )
    df = spark.createDataFrame(
        [(int(a), int(b), int(c), int(d)) for a, b, c, d in pdf.itertuples(index=False)],
        "customer_id BIGINT, recency BIGINT, frequency BIGINT, monetary BIGINT",
    ).withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
    got = rfm.rfm_scores(df).toPandas().set_index("customer_id").loc[pdf.customer_id]
    labels = [1, 2, 3, 4, 5]
    want_m = pd.qcut(pdf.monetary, 5, labels=labels).astype(int).to_numpy()
    want_r = pd.qcut(pdf.recency, 5, labels=labels[::-1]).astype(int).to_numpy()
    want_f = pd.qcut(pdf.frequency.rank(method="first"), 5, labels=labels).astype(int).to_numpy()
    assert list(got.m_score) == list(want_m)
    assert list(got.r_score) == list(want_r)
    assert list(got.f_score) == list(want_f)
