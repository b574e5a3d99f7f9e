"""The classifier against small texts with one clear signal, and held-out accuracy."""

from __future__ import annotations

import os

from tillroll.llm import quality_classifier, queries

GOOD = "The river runs past the mill and turns the great wheel. Nobody has lived there for years."


def test_signal_and_odd_rows(spark):
    rows = [(GOOD + f" {i}", 1) for i in range(30)] + [(GOOD.upper().replace(" ", "!! ") + f" {i}", 0) for i in range(10)] + [(None, 1), ("", 1)]
    model = quality_classifier.fit(spark.createDataFrame(rows, "text string, label int"))
    docs = [(1, GOOD), (2, "SHOUTING!! ALL!! THE!! TIME!!"), (3, None), (4, ""), (5, GOOD * 2000), (1, GOOD)]
    got = quality_classifier.score(spark.createDataFrame(docs, "score int, text string").withColumnRenamed("score", "id"), model).collect()
    assert [r.score >= 0.5 for r in got][:2] == [True, False] and got[4].score >= 0.5 and got[0] == got[5]
    assert all(0 <= r.score <= 1 for r in got)


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, GOOD)], "id int, text string")
    for rows, want in (([], 0.5), ([("a", 1)], 0.7)):
        model = quality_classifier.fit(spark.createDataFrame(rows, "text string, label int"))
        assert quality_classifier.score(docs, model).first().score >= want


def test_held_out(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    got = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in got) >= 0.97 * len(got) > 50
