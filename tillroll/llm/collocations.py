"""Collocations: word pairs and triples that stand together more often than their parts explain.

Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and
the pieces into words at blanks and tabs. Every language is mined by itself.

1. Each task belongs to one of ``shards`` shards. A phrase that occurs
   ``support`` times in all occurs ``support / shards`` times in at least one of
   them, so each shard is mined completely at that lower support. The phrases
   are hashed and spread over key ranges, so a shard may be of any size.
2. The locally frequent phrases of all shards are united into sorted hash
   arrays, which workers map into memory.
3. A second pass counts the candidates in the whole corpus, by their text.
4. A phrase is scored by its count squared over the product of its parts'
   counts, at the cut where that is lowest. Phrases that mostly occur inside one
   longer phrase are dropped.

A null text is empty and a null language is ``und``. Repeated rows count each
time. Phrases of equal score come in order of count, then text. A corpus
without frequent phrases gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import sorted_arrays as arrays
from tillroll.llm.text_arrays import added_up, lower, mix, range_texts, raw_bytes, slices, text_bytes, text_keys, words
from tillroll.workspace import cut_lineage

LONGEST = 3
_SLICE = 2 << 20
_FLUSH = 4_000_000
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BREAKS = _ENDS.copy()
_BREAKS[[9, 32]] = True


def _phrases(batch: pa.RecordBatch):
    """The words of a batch, and per length the first words and hashes of all phrases within pieces."""
    w = words(batch.column("text"), _BREAKS)
    _, data = raw_bytes(batch.column("text"))
    piece = np.cumsum(_ENDS[data]) if len(data) else np.zeros(0, np.int64)
    piece = piece[w.start] if len(w.start) else piece
    language = text_keys(batch.column("lang"))[w.row]
    found, key = [], language
    for n in range(LONGEST):
        stop = max(0, len(w.key) - n)
        key = mix(key[:stop] * np.uint64(3) + w.key[n:])
        first = np.flatnonzero((w.row[:stop] == w.row[n:]) & (piece[:stop] == piece[n:]))
        found.append((first, key[first]))
    return w, data, found


def _texts(data: np.ndarray, w, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """Phrases as text, one blank between words."""
    size = w.end - w.start
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    joined = np.full(begin[-1], 32, np.uint8)
    order = np.arange(size.sum())
    before = np.cumsum(size) - size
    joined[order + np.repeat(np.arange(len(size)), size)] = lower(data[order + np.repeat(w.start - before, size)])
    return range_texts(joined, begin[first], begin[first + length] - 1)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _candidates(source: DataFrame, folder: str, support: int, shards: int, part_bytes: int, file_bytes: int) -> int:
    """Writes the hashes of all phrases that are frequent in some shard; returns the number of files."""
    size = source.select(F.sum(F.length("text"))).first()[0] or 0
    files = max(1, -(-size // file_bytes))
    parts = files * max(1, -(-size // (files * shards * part_bytes)))
    least = -(-support // shards)

    def count(batches):
        shard = TaskContext.get().partitionId() % shards
        held, size = [], 0

        def blocks():
            keys, counts = arrays.add_up(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            edges = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(edges)):
                some = slice(edges[p], edges[p + 1])
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "part": pa.array([p], pa.int32()), "keys": [arrays.pack(keys[some])], "counts": [np.minimum(counts[some], least).astype(np.uint8).tobytes()]})

        for batch in slices(batches, "text", _SLICE):
            held.append(arrays.add_up(np.concatenate([keys for _, keys in _phrases(batch)[2]])))
            size += len(held[-1][0])
            if size > _FLUSH:
                yield from blocks()
                held, size = [], 0
        if size:
            yield from blocks()

    def frequent(table: pa.Table) -> pa.Table:
        keys = np.concatenate([arrays.unpack(x.as_buffer()) for x in table["keys"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]]).astype(np.int64)
        keys, counts = arrays.add_up(keys, counts)
        part = table["part"][0].as_py()
        return pa.table({"file": pa.array([part * files // parts], pa.int32()), "keys": [arrays.pack(keys[counts >= least])]})

    def unite(table: pa.Table) -> pa.Table:
        file = table["file"][0].as_py()
        keys = np.unique(np.concatenate([arrays.unpack(x.as_buffer()) for x in table["keys"]]))
        arrays.save(folder, str(file), keys)
        return pa.table({"file": pa.array([file], pa.int32()), "phrases": [len(keys)]})

    local = source.mapInArrow(count, "shard int, part int, keys binary, counts binary").groupBy("shard", "part").applyInArrow(frequent, "file int, keys binary")
    written = {r.file for r in local.groupBy("file").applyInArrow(unite, "file int, phrases long").collect()}
    for file in set(range(files)) - written:
        arrays.save(folder, str(file), np.zeros(0, np.uint64))
    return files


def phrase_counts(docs: DataFrame, folder: str, support: int = 10, shards: int = 4, part_bytes: int = 12_000_000, file_bytes: int = 2_000_000_000) -> DataFrame:
    """Exact counts of all phrases of one to three words with ``support`` or more occurrences.

    Columns: ``lang``, ``size`` (words), ``phrase``, ``f``. A row of size 0 per
    language holds the number of its words. ``folder`` is a new folder that all
    workers can open. ``part_bytes`` is the text one merging task stands for,
    ``file_bytes`` that of one candidate file.
    """
    if not 1 <= shards <= support <= 250 * shards:
        raise ValueError("support must be at least the number of shards, and at most 250 times it")
    folder = arrays.mounted_folder(folder)
    source = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_bytes("text").alias("text"))
    files = _candidates(source, folder, support, shards, part_bytes, file_bytes)

    def count(batches):
        lists = [arrays.load(folder, str(f)) for f in range(files)]

        def found_in(batch):
            w, data, found = _phrases(batch)
            first = np.concatenate([f for f, _ in found])
            length = np.repeat(np.arange(1, LONGEST + 1), [len(f) for f, _ in found])
            keys, at, times = np.unique(np.concatenate([k for _, k in found]), return_index=True, return_counts=True)
            edges = np.searchsorted(_part(keys, files), np.arange(files + 1))
            known = np.concatenate([arrays.find(some, keys[a:b])[1] for some, a, b in zip(lists, edges, edges[1:])])
            first, length, keys, times = first[at[known]], length[at[known]], keys[known], times[known]
            # Beside the phrases, one row per language holds the number of its words.
            of_lang, row, place = np.unique(text_keys(batch.column("lang")), return_index=True, return_inverse=True)
            total = np.bincount(place, w.per_row).astype(np.int64)
            texts = pa.concat_arrays([_texts(data, w, first, length), pa.array([""] * len(row))])
            languages = batch.column("lang").take(pa.array(np.concatenate([w.row[first], row])))
            columns = [languages, pa.array(np.concatenate([length, 0 * row]).astype(np.int32)), texts, pa.array(np.concatenate([times, total]))]
            return np.concatenate([keys, of_lang]), pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "f"])

        yield from added_up(map(found_in, slices(batches, "text", _SLICE)), "phrase", ("f",))

    counted = source.mapInArrow(count, "lang string, size int, phrase string, f long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= support) | (F.col("size") == 0))


def collocations(docs: DataFrame, folder: str, support: int = 10, inside_percent: int = 50, top: int = 2000, **mining: int) -> DataFrame:
    """The ``top`` strongest phrases of two and three words per language.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (the counts of its parts), ``n`` (words of the language) and ``score``, one
    million times a * a / (l * r) rounded down. A phrase is left out when one
    longer phrase around it has ``inside_percent`` of its count or more.
    """
    counts = cut_lineage(phrase_counts(docs, folder, support, **mining))
    part = F.split("phrase", " ")
    piece = lambda start, size: F.array_join(F.slice(part, start, size), " ")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "size", "a", cut).select("lang", "phrase", "size", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    side = lambda name, count: counts.where(F.col("size").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    millionths = whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)")
    cuts = cuts.withColumn("top", millionths).withColumn("bottom", whole("l") * whole("r")).withColumn("score", F.expr("top div bottom"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.col("size") == LONGEST).select("lang", F.explode(F.array(piece(F.lit(1), F.lit(2)), piece(F.lit(2), F.lit(2)))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))  # one row per language
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
