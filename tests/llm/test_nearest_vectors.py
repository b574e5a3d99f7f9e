"""Recall against brute force, ties, and rows that take no part."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import nearest_vectors as nv
from tillroll.llm import queries


def brute(rows, asked, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in asked:
        score = (x * x[ids == i][0]).sum(1)
        score[ids == i] = -np.inf
        best = np.lexsort((ids, -score))[: min(k, len(ids) - 1)]
        out[i] = [(int(ids[b]), float(score[b])) for b in best]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_all_probes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nv, "PART_ROWS", 40)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 6)).round(2) * rng.choice([1, 3], (60, 1))
    rows = [(i, points[i % 60 if i % 3 else 7].tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0]), (None, [1.0] * 6), rows[10]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = found(nv.nearest(df, F.col("vec_id") % 10 == 0, k=5, tables=2, probes=16))
    want = brute(rows, range(0, 300, 10), 5)
    assert got.keys() == want.keys()
    for i in want:
        assert [v for v, _ in got[i]] == [v for v, _ in want[i]]
        assert np.allclose([s for _, s in got[i]], [s for _, s in want[i]], rtol=1e-12)
    assert nv.nearest(df.limit(0), F.lit(True)).count() == 0


def test_recall(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect() if r.embedding]
    got = found(queries.nearest_embeddings(spark, sf001))
    want = brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    hits = [len({v for v, _ in got[i]} & {v for v, _ in want[i]}) / len(want[i]) for i in want]
    assert np.mean(hits) >= 0.9


def _recall(spark, points, k=20, every=1):
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, want = found(nv.nearest(df, F.col("vec_id") % every == 0, k=k)), brute(rows, range(0, len(rows), every), k)
    return np.mean([len({v for v, _ in got.get(i, [])} & {v for v, _ in want[i]}) / len(want[i]) for i in want])


@pytest.fixture(scope="module")
def unit_vectors(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).where("embedding is not null").orderBy("vec_id").collect()
    return np.array([r.embedding for r in rows], float)


@pytest.mark.parametrize("lengths", ["one twice as long", "one a hundred times as long", "varied"])
def test_recall_with_different_lengths(spark, unit_vectors, lengths):
    factor = np.ones(len(unit_vectors))
    if lengths == "varied":
        factor = np.random.default_rng(3).lognormal(0, 0.5, len(factor))
    else:
        factor[5] = 2 if "twice" in lengths else 100
    assert _recall(spark, unit_vectors * factor[:, None], every=20) >= 0.9


@pytest.mark.parametrize("n", [2, 11, 21])
def test_small_tables_return_every_candidate(spark, unit_vectors, n):
    assert _recall(spark, unit_vectors[:n]) == 1
