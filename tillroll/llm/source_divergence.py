"""Which sources of a language use different words, and which words set a source apart.

Terms are runs of letters (A-Z lower-cased; every character beyond ASCII counts
as a letter). A language keeps the terms found in ``least_docs`` or more of its
documents. A group is one source within a language, and its price of a term is
``1 + floor(10**9 * (count + 5) / (N + 5 * V))``: N occurrences of V kept terms.

1. Tasks count the terms of their texts, and one shuffle adds them up.
2. Kept terms are numbered in blocks, common terms first. Over the numbers of a
   block each group has a segment tree of its counts. Equal subtrees are one
   shared node, within a tree and between groups.
3. Two trees are walked together from the root. Equal pairs of nodes on a level
   are merged and carry how often they occur, so each is priced once. The sums
   of all blocks make the distance of two groups.

A task holds one block for at most two strips of groups, whatever the number of
terms, groups or documents. Null text, language and source are empty texts.
Repeated rows count each time. A language without kept terms has distance 0
between its sources. Equal values are ranked by the item's text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import added_up, lower, mix, range_texts, raw_bytes, slices, text_bytes, text_keys, words
from tillroll.workspace import cut_lineage

SMOOTHING = 5
SCALE = 10**9
_SLICE = 4 << 20
_BREAKS = np.zeros(256, bool)
_BREAKS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """Columns ``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs``; the empty term stands once for each group."""

    def found_in(batch):
        w = words(batch.column("text"), _BREAKS)
        _, data = raw_bytes(batch.column("text"))
        group = mix(text_keys(batch.column("lang")) * np.uint64(3) + text_keys(batch.column("source")))
        of_group, row = np.unique(group, return_index=True)
        keys, first, place, n = np.unique(mix(group[w.row] * np.uint64(3) + w.key), return_index=True, return_inverse=True, return_counts=True)
        seen = np.unique(place * np.int64(batch.num_rows) + w.row) // batch.num_rows
        side = batch.select(["lang", "source"]).take(pa.array(np.concatenate([w.row[first], row])))
        terms = pa.concat_arrays([range_texts(lower(data), w.start[first], w.end[first]), pa.array([""] * len(row))])
        counts = [pa.array(np.concatenate([x, 0 * row])) for x in (n, np.bincount(seen, minlength=len(keys)))]
        return np.concatenate([keys, of_group]), pa.RecordBatch.from_arrays([*side.columns, terms, *counts], names=["lang", "source", "term", "n", "docs"])

    def count(batches):
        yield from added_up(map(found_in, slices(batches, "text", _SLICE)), "term", ("n", "docs"))

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = docs.select(text("lang"), text("source"), text_bytes("text").alias("text")).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column | str, whole: Column | str) -> Column:
    """The exact price of a term: ``whole`` is N + 5 * V of its group."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    # ``div`` of decimals is exact, and the quotient is at most SCALE.
    return F.lit(1) + F.call_function("div", (exact(count) + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), exact(whole))


def _trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Distinct leaf counts, the root of each row, and the children of every node from the root's level down."""
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        both, parents = np.unique(nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2], return_inverse=True)
        nodes = parents.reshape(len(nodes), -1)
        levels.append((both >> 32, both & (2**32 - 1)))
    return values, nodes[:, 0], levels[::-1]


def _leaf_pairs(a: int, b: int, levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of leaves that stand at the same place below two nodes, and at how many places."""
    pairs, times = np.array([a << 32 | b], np.int64), np.array([1])
    for left, right in levels:
        one, two = pairs >> 32, pairs & (2**32 - 1)
        pairs, place = np.unique(np.concatenate([left[one] << 32 | left[two], right[one] << 32 | right[two]]), return_inverse=True)
        times = np.bincount(place, np.tile(times, 2)).astype(np.int64)
    return pairs >> 32, pairs & (2**32 - 1), times


def _distances(table: pa.Table) -> pa.Table:
    """Summed price differences of all pairs of groups from the two strips of a task, over one block of terms."""
    groups = table.to_pylist()
    terms = groups[0]["terms"]
    counts = np.zeros((len(groups), 1 << max(0, terms - 1).bit_length()), np.int64)
    for row, g in zip(counts, groups):
        row[np.array(g["places"], np.int64)] = g["counts"]
    values, roots, levels = _trees(counts)
    prices = []
    for row, g in zip(counts, groups):
        mine = np.zeros(len(values), np.int64)
        own = np.unique(row)
        mine[np.searchsorted(values, own)] = [1 + (int(c) + SMOOTHING) * SCALE // g["whole"] for c in own]
        prices.append(mine)
    out = []
    for i, g in enumerate(groups):
        for j, h in enumerate(groups):
            if g["number"] >= h["number"] or (g["strip"], h["strip"]) not in ((g["low"], g["high"]), (g["high"], g["low"])):
                continue
            one, two, times = _leaf_pairs(int(roots[i]), int(roots[j]), levels)
            value = int((np.abs(prices[i][one] - prices[j][two]) * times).sum())
            value -= (counts.shape[1] - terms) * abs(int(prices[i][0] - prices[j][0]))  # places behind the last term hold the count 0
            out.append((g["lang"], g["source"], h["source"], value))
    return pa.table({c: pa.array([r[i] for r in out], t) for i, (c, t) in enumerate((("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())))})


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, block_terms: int = 16384, strip_groups: int = 100) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most above its language.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part
    ``pair`` lists every other source, farthest first. Part ``term`` lists up to
    ``top_terms`` terms whose price exceeds that of the language, by how much.
    """
    counted = cut_lineage(term_counts(docs))
    whole = F.col("n") + SMOOTHING * F.col("v")
    kept = cut_lineage(counted.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).where(F.col("docs") >= least_docs))
    languages = kept.groupBy("lang").agg(F.sum("n_lang").alias("n"), F.count("*").alias("v")).withColumn("whole_lang", whole)
    used = cut_lineage(counted.where("term <> ''").join(kept.select("lang", "term", "n_lang"), ["lang", "term"]).select("lang", "source", "term", "n", "n_lang"))
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    # One row per group, numbered within its language.
    groups = counted.where("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").join(languages.select("lang", "v", "whole_lang"), "lang", "left").fillna(0, ["n", "v"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = cut_lineage(groups.withColumn("whole", whole).withColumn("number", number).withColumn("strip", F.floor(F.col("number") / strip_groups).cast("int")))

    priced = used.join(groups.select("lang", "source", "whole", "whole_lang"), ["lang", "source"])
    above = priced.select("lang", "source", F.col("term").alias("item"), (price("n", "whole") - price("n_lang", "whole_lang")).alias("value")).where("value > 0")

    blocks = F.ceil(F.col("v") / block_terms)
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("n_lang"), "term")) - 1
    terms = kept.join(languages.select("lang", "v"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    terms = cut_lineage(terms.withColumn("place", place).select("lang", "term", "block", "place"))
    sizes = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("terms"))
    held = used.join(terms, ["lang", "term"]).groupBy("lang", "source", "block").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"))
    strips = groups.groupBy("lang").agg(F.max("strip").alias("last"))
    every = groups.select("lang", "source", "whole", "number", "strip").join(strips, "lang").join(sizes, "lang").join(held, ["lang", "source", "block"], "left")
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind)).alias(c)
    every = every.select("lang", "source", "block", "terms", "whole", "number", "strip", none("places", "array<int>"), none("counts", "array<bigint>"), F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    every = every.withColumn("low", F.least("strip", "other")).withColumn("high", F.greatest("strip", "other")).drop("other")
    parts = every.groupBy("lang", "block", "low", "high").applyInArrow(_distances, "lang string, a string, b string, value long")
    apart = cut_lineage(parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    empty = groups.where("v = 0").select("lang", "source")  # languages without kept terms
    zero = empty.withColumnRenamed("source", "a").join(empty.withColumnRenamed("source", "b"), "lang").where("a < b").withColumn("value", F.lit(0).cast("long"))
    apart = apart.unionByName(zero)
    pairs = apart.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionAll(apart.select("lang", "b", "a", "value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", order)
    return ranked("pair", pairs).unionAll(ranked("term", above).where(F.col("rank") <= top_terms))
