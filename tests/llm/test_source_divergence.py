"""Distances and telling terms against plain sums over all kept terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import source_divergence


def plain(rows, least_docs=30, top=50):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def prices(count):
            whole = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // whole for t in kept}

        of_lang, of = prices(sum(groups.values(), Counter())), {s: prices(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(of_lang[t] - of[s][t], t.encode()) for t in kept if groups[s][t] and of[s][t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    known = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)] + ["Été", "ÉTÉ", "été", "The", "the", "日本", "x"]
    out = []
    for i in range(700):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None, "Ä", "z9"])
        low = rng.randint(0, 60) if source in ("a", "Ä") else 0
        out.append((" ".join(rng.choices(known[low:], k=rng.randint(0, 60))) + rng.choice(["", "!", "7th"]), lang, source))
    return out + [(None, "fr", "a"), ("", "fr", "b"), ("only few", "fr", "c"), (None, "en", "silent"), (out[0][0] * 500, "en", "long"), out[1], out[1]]


@pytest.mark.parametrize("sizes", [{}, {"block_terms": 7, "strip_groups": 2}, {"block_terms": 1, "strip_groups": 3}])
def test_equals_plain_sums(spark, rows, sizes):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, docs int")
    found = source_divergence.divergence(docs, **sizes)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_limits(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence.divergence(docs, 3, 4).collect())) == plain(rows, 3, 4)


def test_no_documents_and_no_terms(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.divergence(docs).count() == 0
    docs = spark.createDataFrame([("1 2", "en", "a"), (None, "en", None)], docs.schema)
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == [("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)]
