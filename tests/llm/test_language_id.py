"""Language identification on small texts and on the documents table."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language_id, queries
from tillroll.workspace import run_dir

TEXTS = {
    "en": "the weather was fine and the children went out to play with their friends in the garden",
    "de": "das wetter war schön und die kinder gingen hinaus um mit ihren freunden im garten zu spielen",
}


def test_small_texts(spark):
    rows = [(i, t, lang) for i, (lang, t) in enumerate(list(TEXTS.items()) * 20)] + [(90, None, "en"), (91, "text", None), (92, "123", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, run_dir(spark, "test-languages"))
    assert model.languages == ("de", "en")
    new = [(1, "The friends were out in the garden!", "en"), (2, "Die Freunde spielen im Garten", "de"), (2, None, "und"), (3, "", "und"), (4, "42 - 17!", "und"), (5, "字字字字字字字字字字" * 30, None)]
    got = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, score string"), model).collect()
    for r, (_, text, want) in zip(got, new):
        assert want in (r.lang_pred, None) and 0 <= r.score <= 1
        assert r.accepted == (want not in (None, "und")), text
    for number in range(2):
        language = language_id._Language(model.folder, number)
        letters = [int(x) for x in language.tables["one"][0]]
        after = np.array([(ord("t") << 21 | ord("e")) << 21 | x for x in (*letters, 0x3042)], np.uint64)
        p = np.exp(language.log_probability(after))
        assert abs(p[:-1].sum() + p[-1] * (0x10000 - len(letters)) - 1) < 1e-6


def test_accepted_range_comes_from_all_distinct_texts(spark):
    """Copies of one odd text do not move the range, and the range equals a plain calculation over the distinct texts."""
    words = TEXTS["en"].split()
    texts = [" ".join(words[(i * j) % len(words)] for j in range(1, 60)) for i in range(1, 40)]
    rows = [(t, "en") for t in texts + ["zebra quartz " * 30] * 700] + [(TEXTS["de"], "de")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string").repartition(5), run_dir(spark, "test-languages"))
    h, n = language_id.Scorer(model).entropies(pa.array([t.encode() for t in sorted({t for t, lang in rows if lang == "en"})], pa.binary()))
    h = h[:, 1]
    assert abs(model.middle[1] - (h * n).sum() / n.sum()) < 1e-9
    assert abs(model.width[1] - max(h[n >= 200].std(ddof=1), 0.05)) < 1e-9


def test_languages_that_tie_go_by_name(spark):
    rows = [(TEXTS["en"], lang) for lang in ("b", "a", "c")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), run_dir(spark, "test-languages"))
    got = language_id.identify(spark.createDataFrame([(TEXTS["en"],)], "text string"), model).first()
    assert got.lang_pred == "a" and abs(got.score - 1 / 3) < 1e-9


def test_counts_equal_a_plain_count(spark):
    """The merged counts of many tasks give the same model as one pass over all texts."""
    texts = [TEXTS["de"][i:] for i in range(40)]
    docs = spark.createDataFrame([(t, "de") for t in texts], "text string, lang string")
    model = language_id.fit(docs.repartition(7), run_dir(spark, "test-languages"))
    keys, place, _ = language_id.trigrams(pa.array([t.encode() for t in texts], pa.binary()))
    order = np.argsort(keys)
    want = language_id._estimate(keys[order], np.bincount(place, minlength=len(keys))[order])
    got = language_id._Language(model.folder, 0)
    assert np.array_equal(got.tables["three"][0], want["three"]) and np.allclose(got.tables["three"][1], want["three-p"])


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs, run_dir(spark, "test-languages"))
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und"]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    got = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    right, accepted, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97 and accepted > 0.99
