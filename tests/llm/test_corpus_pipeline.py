"""Every stage on made-up rows, odd ones included, and the whole run."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label struct<a:int>"
WORDS = "the river ran past old mill and turned its great wheel while children played near green bank under tall trees in summer".split()


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    first, passage, long = prose(80), prose(30), prose(6000)
    texts = {
        1: first, 2: first, 3: first.replace("river", "stream", 1), 4: prose(60), 5: None, 6: "", 7: "12 !! 34",
        8: prose(20) + " " + passage, 9: long + " " + passage, 10: "write to a.b@c.example " + prose(30), 11: "漢字" * 300,
    }
    rows = [(i, t, "en", None if i % 2 else "s", len(t or ""), "x", (i,)) for i, t in texts.items()]
    rows += [rows[3], (None, prose(50), None, None, None, None, None)]
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = lambda df: sorted(r.doc_id or 0 for r in df.select("doc_id").collect())
    kept = []
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(ids(docs))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert kept == [[0, 1, 2, 3, 4, 4, 8, 9, 10, 11], [0, 1, 4, 8, 9, 10, 11], [0, 1, 4, 9, 10, 11], [0, 1, 4, 9, 10, 11]]
    masked = docs.where("doc_id = 10").first()
    assert masked.text.startswith("write to [EMAIL] ") and masked.n_chars == len(masked.text)
    assert ids(pipeline.STAGES[-1][1](spark, docs, "")) == sorted(2 * kept[-1][:-1] + [11])  # spelt in bytes, so only one way


def test_run(spark, sf0001):
    out = pipeline.run(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    documents = out.select("doc_id").distinct().count()
    assert n * 0.5 < documents < n and out.agg(F.max("draw")).first()[0] == 2
