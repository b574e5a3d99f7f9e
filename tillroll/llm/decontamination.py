"""Benchmark passages in training documents, found through a positional inverted index.

Only DataFrame operations are used. A window is a run of ``window`` words of a
benchmark text; a text with fewer words is one window. The postings of all
benchmark words in the documents are stored once. For every window the
three rarest words serve as anchors: their posting lists are shifted by the
word's place in the text, and places that two of them share are candidates,
which leaves nearly only true copies. The lists of the other words are then
intersected at the places these candidates name.

A match is exact where every word of a window stands at its place. It is near
where all words of a full window but one do, or stand one word further on: that
is a copy with one word changed, left out or put in. Since two anchors of three
always remain, no near match is missed either. Near matches are given only for
texts without an exact match in the document.

Every benchmark row is searched. Rows with one ``item_id`` count as one item in
the report; the hits of rows without an id count, but no item is named for
them. Null texts and texts without words match nothing. Documents with equal
ids count as one; documents without an id are returned without matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import word_index
from tillroll.llm.word_index import small
from tillroll.workspace import cut_lineage


def _item_words(items: DataFrame, window: int) -> DataFrame:
    """One row per benchmark text (``item``) and place, with the word, the text's length and its window size."""
    texts = items.select("item_id", word_index.words("text").alias("words")).where("size(words) > 0").distinct()
    # The numbers hold because the caller stores these rows before it uses them.
    rows = texts.select(F.monotonically_increasing_id().alias("item"), "item_id", F.size("words").alias("length"), "words")
    return rows.select("item", "item_id", "length", F.least("length", F.lit(window)).alias("size"), F.posexplode("words").alias("place", "word"))


def _anchors(places: DataFrame, index: DataFrame) -> DataFrame:
    """The places that are among the three rarest of some window."""
    counts = index.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    ranked = places.join(small(counts), "word", "left").withColumn("rarity", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word"))
    starts = ranked.where("place <= length - size").select("item", F.col("place").alias("start"), "size")
    inside = starts.join(ranked.select("item", "rarity"), "item").where("rarity.place between start and start + size - 1")
    order = F.row_number().over(Window.partitionBy("item", "start").orderBy("rarity"))
    return inside.withColumn("rank", order).where("rank <= 3").select("item", "rarity.place", "rarity.word", F.least("size", F.lit(2)).alias("needed")).distinct()


def _with_next(shift: str) -> Column:
    """The two bands that hold a shift; band ``b`` holds the shifts ``b`` and ``b + 1``."""
    return F.explode(F.array(F.col(shift) - 1, F.col(shift)))


def _near(standing: DataFrame, window: int) -> DataFrame:
    """Full windows of which all words but one stand in one band of shifts."""
    words = standing.withColumn("band", _with_next("shift"))
    words = cut_lineage(words.groupBy("doc_id", "item", "item_id", "length", "band", "place").agg(F.min("pos").alias("low"), F.max("pos").alias("high")))
    run = Window.partitionBy("doc_id", "item", "band").orderBy("place")
    found = []
    # If one word is missing, the window's first or its last word stands.
    for frame, whole in ((run.rangeBetween(1 - window, 0), F.col("place") >= window - 1), (run.rangeBetween(0, window - 1), F.col("place") <= F.col("length") - window)):
        counted = words.select("doc_id", "item", "item_id", whole.alias("whole"), F.count("*").over(frame).alias("n"), F.min("low").over(frame).alias("first"), F.max("high").over(frame).alias("last"))
        found.append(counted.where(F.col("whole") & (F.col("n") >= window - 1)))
    return found[0].unionAll(found[1]).select("doc_id", "item", "item_id", "first", "last").distinct()


def _standing(index: DataFrame, shifts: DataFrame, places: DataFrame) -> DataFrame:
    """The words of each text that stand in the document at the given shift."""
    wanted = cut_lineage(shifts.distinct().join(small(places), "item").withColumn("pos", F.col("shift") + F.col("place")).where("pos >= 0"))
    return index.join(small(wanted), ["doc_id", "word", "pos"]).drop("word").distinct()


def matches(index: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """One row per matching window: ``doc_id``, ``item_id``, first and last word in the document, and ``exact``."""
    places = cut_lineage(_item_words(items, window))
    anchors = cut_lineage(_anchors(places, index))
    at = index.where("doc_id is not null").join(small(anchors), "word").select("doc_id", "item", "needed", (F.col("pos") - F.col("place")).alias("shift"))
    bands = at.withColumn("band", _with_next("shift")).groupBy("doc_id", "item", "band", "needed").agg(F.count("*").alias("n"), F.count_if(F.col("shift") == F.col("band")).alias("same"))
    candidates = cut_lineage(bands.where("n >= needed").select("doc_id", "item", "band", (F.col("same") >= F.col("needed")).alias("same")))

    run = Window.partitionBy("doc_id", "item", "shift").orderBy("place").rangeBetween(1 - window, 0)
    standing = _standing(index, candidates.where("same").select("doc_id", "item", F.col("band").alias("shift")), places)
    whole = standing.withColumn("n", F.count("*").over(run)).where("place >= size - 1 and n = size")
    exact = cut_lineage(whole.select("doc_id", "item", "item_id", (F.col("pos") - F.col("size") + 1).alias("first"), F.col("pos").alias("last")))

    full = places.where(F.col("size") == window)
    others = candidates.join(small(exact.select("doc_id", "item").distinct()), ["doc_id", "item"], "left_anti").join(small(full.select("item").distinct()), "item", "left_semi")
    near = _near(_standing(index, others.select("doc_id", "item", F.explode(F.array("band", F.col("band") + 1)).alias("shift")), full), window)
    return exact.withColumn("exact", F.lit(True)).unionAll(near.withColumn("exact", F.lit(False))).drop("item")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside exact matches), ``items`` and ``near_items`` (sorted ids as text) and ``contaminated``.

    ``near_items`` names the items that match nearly but nowhere exactly; they do not make a document contaminated.
    """
    index = word_index.build(docs, items.select(F.explode(word_index.words("text")).alias("word")))
    found = cut_lineage(matches(index, items, window))
    hits = found.where("exact").select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = lambda exact: F.array_sort(F.collect_set(F.when(F.col("exact") == exact, F.col("item_id").cast("string"))))
    named = found.groupBy("doc_id").agg(ids(True).alias("items"), ids(False).alias("near"))
    out = word_index.lengths(index).join(small(named.join(hits, "doc_id", "left")), "doc_id", "left")
    none = F.array().cast("array<string>")
    out = out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce(F.array_except("near", "items"), none).alias("near_items"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
