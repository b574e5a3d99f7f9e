"""A distributed positional index: where the words of a given vocabulary stand in every document.

Only DataFrame operations are used. Words are runs of digits, ASCII letters
(lower-cased) and characters beyond ASCII. Each posting is a row of word,
document and position (from 0); one posting of the empty word per document
stands behind its last word and so holds the number of words. The postings are
written to the shared folder sorted by word within each file, so that a query
for a few words skips most of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import run_dir

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BROADCAST_ROWS = 500_000


def words(text: Column | str) -> Column:
    """The words of a text in order; a null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Lower-casing is quick for plain ASCII but would change other letters too.
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(low, _BREAKS), "")


def small(rows: DataFrame) -> DataFrame:
    """A hint to broadcast ``rows`` when they are few; otherwise Spark joins them by shuffling."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def build(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (``word``, ``doc_id``, ``pos``) of the words in ``vocabulary``, and of the empty word."""
    wanted = vocabulary.select("word").unionAll(docs.sparkSession.range(1).select(F.lit("").alias("word"))).distinct()
    every = docs.select("doc_id", F.posexplode(F.concat(words("text"), F.array(F.lit("")))).alias("pos", "word"))
    folder = run_dir(docs.sparkSession, "word-index")
    every.join(small(wanted), "word").select("word", "doc_id", "pos").sortWithinPartitions("word").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def lengths(index: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every indexed row."""
    return index.where("word = ''").select("doc_id", F.col("pos").cast("long").alias("n_words"))
