"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` labelled keys, chosen by a hash of the key.

    A key labelled more than once has its smallest label; null labels and null
    texts teach nothing. The chosen labels are few enough to broadcast, so the
    documents are not shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(rows)
    )
    return docs.where("text is not null").select(key, "text").join(F.broadcast(chosen), key).select("text", "label")
