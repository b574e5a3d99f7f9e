"""Lexicon learning, folding and exceptions on small texts, and held-out accuracy."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tillroll.llm import queries, toxicity

CLEAN = "the garden was green and the table stood near the old wall"


def test_matching(spark):
    lexicon = toxicity.Lexicon({" numsk": 5.0, " oaf ": 4.0}, frozenset({"dear numskull"}), 0.1)
    texts = [
        "What a numskull he is", "NUM5KULL!", "numsкull", "you oaf", "loaf oafs", "my dear numskull friend",
        None, "", CLEAN, "a numskull " + CLEAN * 50, "numskull", "dear", "numskull",
    ]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "id long, text string, score double").coalesce(1)
    got = {r.id: r.score for r in toxicity.score(docs, lexicon).collect()}
    assert [i for i in got if got[i] > 0] == [0, 1, 2, 3, 9, 10, 12]
    assert got[10] > got[0] > got[9] and all(0 <= x <= 1 for x in got.values())


def plain_density(text, lexicon):
    """Matched weight per word, from a plain search of one text."""
    text = "".join(toxicity.LOOK_ALIKES.get(c.lower(), c.lower()) if c.isalnum() or c in toxicity.LOOK_ALIKES else " " for c in text or "")
    words = text.split()
    weight = 0.0
    for before, word in zip(["", *words], words):
        if f"{before} {word}".strip() not in lexicon.exceptions:
            weight += sum(w for term, w in lexicon.weights.items() if f" {word} ".startswith(term))
    return weight / max(len(words), 1)


def test_texts_are_scored_by_themselves():
    """Equal scores beside any other texts, and as a plain search gives them. The texts are made up."""
    lexicon = toxicity.Lexicon({" numsk": 5.0, " oaf ": 4.0, " ninny": 3.0}, frozenset({"dear numskull", "oaf"}), 0.1)
    rng = random.Random(8)
    parts = ["numskull", "numsкulls", "dear", "DEAR", "oaf", "loaf", "ninny7", "n1nny", "hello", " ", '"', "...", "\n", "Ünder"]
    texts = [None, "", ' "numskull here', "hello all", "oh my dear", "dear", "oaf", "a " * 100_000 + "numskull"]
    texts += [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(300)]
    want = {t: plain_density(t, lexicon) for t in texts}
    matcher = toxicity.Matcher(lexicon)
    for _ in range(5):
        rng.shuffle(texts)
        got = matcher.density(pa.array([(t or "").encode() for t in texts], pa.binary()))
        assert got.tolist() == pytest.approx([want[t] for t in texts])


def test_learning(spark):
    rows = [(f"{CLEAN} sentence number {i} " + ("blockheads" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)] + [(None, 1), ("", 0)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, label int"))
    assert list(lexicon.weights) == [" bloc"]
    docs = spark.createDataFrame([(1, "blockhead in the garden"), (2, "in the garden")], "id int, text string")
    assert {r.id: r.score >= toxicity.CUT for r in toxicity.score(docs, lexicon).collect()} == {1: True, 2: False}
    nothing = toxicity.learn(spark.createDataFrame([], "text string, label int"))
    assert [r.score for r in toxicity.score(docs, nothing).collect()] == [0, 0]


def test_held_out(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    got = queries.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in got) >= 0.95 * len(got) > 50
    assert sum(r.predicted for r in got if not r.toxic) == 0
