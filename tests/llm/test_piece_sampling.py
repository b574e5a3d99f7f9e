"""Sampled segmentations: round trips, distinctness, and frequencies against the full list of segmentations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tillroll.llm import piece_sampling as ps
from tillroll.llm.queries import piece_model


def all_segmentations(text, pieces):
    """Every path through the lattice with its probability, by plain recursion."""
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    text = ps.BLANK + text.replace(" ", ps.BLANK)

    def paths(at):
        if at == len(text):
            yield (), 0.0
            return
        for end in range(at + 1, len(text) + 1):
            i = model.piece_to_id(text[at:end])
            if i != model.unk_id():
                for rest, weight in paths(end):
                    yield (i, *rest), weight + pieces.weights[i]

    found = dict(paths(0))
    total = math.log(sum(map(math.exp, found.values())))
    return {k: w - total for k, w in found.items()}


def draws(text, keys, pieces, samples):
    *out, left = ps.segmentations(pa.array([text.encode()] * len(keys)), keys, pieces, samples)
    by_row = [[] for _ in keys]
    for rows, ids, offsets, log_p in out:
        for n, row in enumerate(rows):
            by_row[row].append((tuple(ids[offsets[n] : offsets[n + 1]].tolist()), log_p[n]))
    return by_row, left


def test_frequencies_of_draws_without_replacement():
    pieces = ps.read_pieces(piece_model())
    exact = all_segmentations("an ox", pieces)
    keys = np.arange(1, 6001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found, _ = draws("an ox", keys, pieces, 3)
    assert all(len({p for p, _ in f}) == 3 for f in found)
    assert all(log_p == pytest.approx(exact[p]) for f in found for p, log_p in f)
    first, second = Counter(f[0][0] for f in found), Counter(f[1][0] for f in found)
    for path, log_p in exact.items():
        p = math.exp(log_p)
        then = sum(math.exp(q) * p / (1 - math.exp(q)) for other, q in exact.items() if other != path)
        for seen, want in ((first[path], p), (second[path], then)):
            assert abs(seen / len(keys) - want) < 5 * math.sqrt(want / len(keys)) + 1e-3
    every, left = draws("an ox", keys[:5], pieces, len(exact) + 5)
    assert all({p for p, _ in f} == set(exact) for f in every) and left == [-math.inf] * 5


def test_round_trip(spark):
    texts = ["Hello  wörld\n x ", " ", "a", None, "", "日本語 ☃ 🙂 \t", "x" * 20_000, "the cat sat on the mat " * 500, "the cat", "the cat"]
    docs = spark.createDataFrame([(i if i < 9 else 8, t, i) for i, t in enumerate(texts)], "doc_id long, text string, draw int")
    coded = ps.encode(docs, piece_model(), samples=3)
    rows = ps.decode(coded, piece_model()).collect()
    assert all(r.text == (texts[r.doc_id] or "") and r.log_probability - 40 < r.log_inclusion <= 0 and r.log_probability <= 1e-9 for r in rows)
    of = lambda i: {tuple(r.pieces) for r in rows if r.doc_id == i}
    assert [len(of(i)) for i in range(9)] == [3, 1, 1, 1, 1, 3, 3, 3, 3] or len(of(1)) + len(of(2)) > 2
    assert sum(r.doc_id == 8 for r in rows) == 6
    assert sorted(map(str, coded.collect())) == sorted(map(str, ps.encode(docs.repartition(3), piece_model(), samples=3).collect()))
    assert ps.encode(docs.limit(0), piece_model()).count() == 0
