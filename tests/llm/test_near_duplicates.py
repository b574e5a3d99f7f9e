"""Groups against brute force over all pairs; the texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import near_duplicates


def sets(text, size):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, size):
    s = {i: sets(t, size) for i, t in rows}
    root = {i: i for i in s}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(s)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if s[a] and s[b] and 100 * len(s[a] & s[b]) >= 80 * len(s[a] | s[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s[i]), find(i)) for i in ids}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    rng = random.Random(size)
    word = lambda: "w%d" % rng.randint(0, 3000)
    rows, family = [], 0
    for family in range(25):
        base = [word() for _ in range(rng.choice([1, 3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 3, 40 if family < 2 else 5])):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    rows += [None, "", "  ", "one", "ONE", "one two", "one two three"]
    rng.shuffle(rows)
    rows = [(i * 3 + 1, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force(rows, size)
    got = near_duplicates.groups(docs, shingle_words=size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pairs_among_many_that_share_a_passage(spark):
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    # Of each passage's documents, the last two add little to it and are 0.82 alike; all others stay below 0.76.
    texts = [f"{own(f'p{p}', 201)} {own(f'd{p}y{i}', 45 if i < 798 else 22)}" for p in range(3) for i in range(800)]
    ids = random.Random(3).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.groups(docs, shingle_words=2).collect()}
    alike = {ids[i]: min(ids[i], ids[i ^ 1]) for p in range(3) for i in (800 * p + 798, 800 * p + 799)}
    assert got == {i: alike.get(i, i) for i in ids}


def test_repeated_and_missing_ids(spark):
    text = "some words that are long enough to make a few shingles of five words each"
    rows = [(5, text), (5, text), (None, text), (9, text), (5, "another text that is tied by its id alone"), (2, "another text that is tied by its id alone")]
    got = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (5, 2), (5, 2), (5, 2), (9, 2)]
    assert near_duplicates.groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 2**63, 1000).astype(np.uint64)
    for common, total in ((1, 2), (80, 100), (500, 1000)):
        a, b = keys[: (total + common) // 2], np.concatenate([keys[:common], keys[(total + common) // 2 : total]])
        hits = []
        for trial in range(40):
            shift = np.uint64(trial * 977)
            s = [near_duplicates.sketch(np.zeros(len(k), np.int64), k ^ shift, 1)[0] for k in (a, b)]
            assert (s[0] != near_duplicates._EMPTY).all()
            hits.append((s[0] == s[1]).mean())
        assert abs(np.mean(hits) - common / total) < 0.05
