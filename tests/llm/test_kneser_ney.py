"""The bigram model against a plain dictionary version of the same formulas."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import kneser_ney
from tillroll.workspace import run_dir


def split(text):
    return [*(text or "").encode().lower().split(), "end"]


def plain_model(texts):
    words, pairs = Counter(), Counter()
    for t in texts:
        w = split(t)
        words.update(w)
        pairs.update(zip(["end", *w], w))
    before, followers = Counter(w for _, w in pairs), defaultdict(list)
    for (a, _), n in pairs.items():
        followers[a].append(n)

    def discounts(counts):
        n = Counter(counts)
        if min(n[k] for k in (1, 2, 3, 4)) == 0:
            return 0, 0.5, 0.75, 0.9
        y = n[1] / (n[1] + 2 * n[2])
        return 0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k) for k in (1, 2, 3))

    d2, d1 = discounts(pairs.values()), discounts(before.values())
    unseen = sum(d1[min(n, 3)] for n in before.values()) / len(pairs)

    def probability(a, w):
        low = max(before[w] - d1[min(before[w], 3)], 0) / len(pairs) + unseen / (len(words) + 1)
        if not words[a]:
            return low
        n = pairs[a, w]
        return (n - d2[min(n, 3)]) / words[a] + sum(d2[min(x, 3)] for x in followers[a]) / words[a] * low

    return words, probability


@pytest.mark.parametrize("part_bytes", [300, 1_000_000])
def test_scores_equal_the_plain_model(spark, part_bytes):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x y"]
    texts = [" ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(63)], k=rng.randint(0, 30))) for _ in range(80)]
    texts += [None, "", " \n\t", "A a A", texts[0], texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)]
    train = spark.createDataFrame(rows[:60] + rows[80:], "doc_id long, text string")
    model = kneser_ney.fit(train, run_dir(spark, "test-model"), part_bytes=part_bytes)
    words, probability = plain_model([t for _, t in rows[:60] + rows[80:]])
    assert (model.tokens, model.vocabulary) == (sum(words.values()), len(words))
    docs = spark.createDataFrame([*rows, (999, "never seen words w1")], "doc_id long, text string")
    for r in kneser_ney.score(docs, model).collect():
        w = split(texts[r.doc_id] if r.doc_id < 999 else "never seen words w1")
        assert r.n_tokens == len(w) and r.n_known == sum(words[x] > 0 for x in w)
        assert r.base_score == pytest.approx(sum(math.log10((words[x] + 1) / (sum(words.values()) + len(words) + 1)) for x in w))
        assert r.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(["end", *w], w)))
    known = [*words, "anything else"]
    for a in ("end", b"w0", b"w5"):
        assert sum(probability(a, w) for w in known) == pytest.approx(1)


def test_no_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = kneser_ney.fit(empty, run_dir(spark, "test-model"))
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {r.n_tokens: r.score for r in kneser_ney.score(docs, model).collect()} == {3: 0.0, 1: 0.0}
    assert kneser_ney.score(empty, model).count() == 0
