"""Window matches against a plain scan, on made-up passages and on the documents table."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from tillroll.llm import decontamination, word_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=13, near=True):
    of_items = {}
    for i, t in items:
        w = split(t)
        for a in range(max(1, len(w) - window + 1) if w else 0):
            of_items.setdefault(tuple(w[a : a + window]), set()).add(str(i))
    sizes = {len(w) for w in of_items}
    out = {}
    for d, t in docs:
        w, hit, found = split(t), set(), set()
        for size in sizes:
            for a in range(len(w) - size + 1):
                if own := of_items.get(tuple(w[a : a + size])):
                    hit.update(range(a, a + size))
                    found |= own
        close = {str(i) for i, t in items if near and i is not None and nearly(w, split(t), window)}
        out[d] = (len(w), len(hit), sorted(found - {"None"}), sorted(close - found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def nearly(doc, item, window):
    """Whether all words but one of some window stand at one shift or the next."""
    stands = lambda word, at: any(0 <= p < len(doc) and doc[p] == word for p in (at, at + 1))
    for a in range(len(item) - window + 1):
        for shift in range(-len(item), len(doc)):
            if sum(stands(item[a + k], a + k + shift) for k in range(window)) >= window - 1:
                return True
    return False


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items, r.contaminated) for r in df.collect()}


def test_equals_plain_scan(spark):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["the", "of", "É", "été", "Ab"] + [f"w{i}" for i in range(30)]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 13, 14, 40]))) for i in range(12)] + [(20, "the " * 15), (21, None), (22, ""), (23, "...")]
    docs = []
    for d in range(150):
        passage = split(rng.choice(items)[1])
        a = rng.randint(0, max(0, len(passage) - 13))
        docs.append((d, text(rng.choice([0, 3, 50])) + "\n" + ", ".join(passage[a:]) + "! " + text(rng.choice([0, 20, 400]))))
    docs += [(200, None), (201, ""), (202, "the " * 40)]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert result(got) == plain(docs, items)


def test_near_matches_and_repeated_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [(1, passage), (1, passage), (2, passage.replace("five", "5")), (3, "one two"), (None, passage)]
    texts += [(4, passage.replace("five", "five and")), (5, passage.replace("five ", "")), (6, passage.replace("thirteen", "13")), (7, passage.replace("one ", "")), (8, passage.replace("one", "1").replace("nine", "9"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage)], "item_id long, text string")
    index = word_index.build(docs, items.select(F.explode(word_index.words("text")).alias("word")))
    found = decontamination.matches(index, items).collect()
    assert [(r.doc_id, r.first, r.last) for r in found if r.exact] == [(1, 0, 12)]
    assert {r.doc_id for r in found if not r.exact} == {2, 4, 5, 6, 7}
    assert decontamination.contamination(docs, items).count() == len(texts)
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, items.limit(0)).collect()} == {0}


def test_every_benchmark_row_is_searched(spark):
    items = [(1, "alpha beta gamma"), (1, "delta epsilon"), (None, "zeta eta theta"), (2, "alpha beta gamma")]
    docs = [(1, "alpha beta gamma"), (2, "so delta epsilon"), (3, "zeta eta theta"), (4, "beta alpha")]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert result(got) == {1: (3, 3, ["1", "2"], [], True), 2: (3, 2, ["1"], [], True), 3: (3, 3, [], [], True), 4: (2, 0, [], [], False)}


def test_documents(spark, sf001):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()]
    got = decontamination.contamination(*(spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "benchmark")))
    # Near matches are left to the small texts above: a plain scan for them takes too long here.
    exact = lambda rows: {d: (*r[:3], r[4]) for d, r in rows.items()}
    assert exact(result(got)) == exact(plain(read("documents", "doc_id"), read("benchmark", "item_id"), near=False))
