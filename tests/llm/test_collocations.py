"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import collocations
from tillroll.workspace import run_dir


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain(rows, support=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        best = []
        for p, a in frequent.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in frequent.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    common = ["of", "the", "The", "in", "New", "york", "Été", "ÉTÉ", "x1", "😀", "a-b", "(so)"]
    texts = []
    for _ in range(400):
        words = rng.choices(common, weights=[1 / (i + 1) for i in range(len(common))], k=rng.randint(0, 40))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]) for w in words))
    odd = [None, "", " \t ", "...", "end", texts[0], texts[0], "aa " * 30, "of the " * 3000]
    return [(rng.choice(["en", "de", None, "und"]), t) for t in texts + odd]


@pytest.mark.parametrize("sizes", [{}, {"part_bytes": 500, "file_bytes": 3000}, {"shards": 1}, {"shards": 10}])
def test_equals_the_plain_count(spark, rows, sizes):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, rank int").repartition(7)
    found = collocations.collocations(docs, run_dir(spark, "test-phrases"), **sizes)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_limits_and_ties(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.collocations(docs, run_dir(spark, "test-phrases"), support=4, top=5)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 5)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, run_dir(spark, "test-phrases")).count() == 0
    rare = spark.createDataFrame([("en", "only once here")], "lang string, text string")
    assert collocations.collocations(rare, run_dir(spark, "test-phrases")).count() == 0
