"""Word bigram model with interpolated modified Kneser-Ney smoothing.

Fitting counts words, then word pairs, over every training text. A text is its
words (lower-cased A-Z, split at white space) and one end mark; the end mark
also stands before the first word. The counts live in sorted hash arrays in a
shared folder:

- ``words-P``: word hashes of part P, with counts, the number of distinct
  words before each word, and how many followers were seen once, twice, or
  more often;
- ``pairs-P``: pairs of word numbers with their counts. Pairs are spread by
  their first word; those of very frequent first words by both.

Workers memory-map the arrays, so scoring needs no copy of the model in
memory and the model may grow with the corpus.

Null and empty texts consist of the end mark alone. A model of no texts gives
every word the same probability. Rows are scored one by one: repeated rows and
repeated ids get repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import sorted_arrays as arrays
from tillroll.llm.text_arrays import slices, text_bytes, words

END = np.uint64(0x5DEECE66D1234567)
_FLUSH = 4_000_000


class Model(NamedTuple):
    """What the session needs to know of a fitted model; the counts stay in ``folder``."""

    folder: str
    starts: tuple[int, ...]  # first word number of each words part, and the number of words
    tokens: int
    pair_parts: int
    split_above: int  # pairs whose first word is more frequent are spread by both words
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    pair_types: int
    unseen: float  # probability mass that the word level gives to a uniform choice

    @property
    def vocabulary(self) -> int:
        return self.starts[-1]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and end marks in text order, and the row of each."""
    found = words(column)
    rows = len(column)
    keys = np.full(len(found.key) + rows, END, np.uint64)
    keys[np.arange(len(found.key)) + found.row] = found.key
    return keys, np.repeat(np.arange(rows), found.per_row + 1)


def _blocks(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part; keys must be sorted."""
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order]
    ids, first = np.unique(part, return_index=True)
    ends = [*first[1:], len(part)]
    for p, a, b in zip(ids, first, ends):
        yield pa.RecordBatch.from_arrays(
            [pa.array([p], pa.int32()), pa.array([arrays.pack(keys[a:b])], pa.binary()), pa.array([np.ascontiguousarray(counts[a:b]).tobytes()], pa.binary())],
            names=["part", "keys", "counts"],
        )


class _Counter:
    """Counts of keys, added up now and then so that memory follows distinct keys."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = arrays.add_up(keys)
        self.keys.append(keys)
        self.counts.append(counts.astype(np.uint32))
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        keys, counts = arrays.add_up(np.concatenate(self.keys), np.concatenate(self.counts))
        self.__init__()
        return keys, counts.astype(np.uint32)


def _merge(table: pa.Table, kind: type, width: int = 1) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([arrays.unpack(x.as_buffer()) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["counts"]]).astype(np.int64)
    keys, counts = arrays.add_up(keys, counts.reshape(-1, width) if width > 1 else counts)
    return table["part"][0].as_py(), keys, counts


def _word_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of the hash, so that sorted words are in order of part."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


class _Lexicon:
    """The mapped word arrays."""

    def __init__(self, folder: str, starts: tuple[int, ...], columns: tuple[str, ...]) -> None:
        self.starts = starts
        self.parts = [[arrays.load(folder, f"words-{p}-{c}") if n else None for c in ("keys", *columns)] for p, n in enumerate(np.diff(starts))]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of each of the sorted hashes (-1: unknown), and its values in each column."""
        part = _word_part(keys, len(self.parts))
        number = np.full(len(keys), -1, np.int64)
        columns: list[np.ndarray] = []
        edges = np.searchsorted(part, np.arange(len(self.parts) + 1))
        for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a == b or self.parts[p][0] is None:
                continue
            at, known = arrays.find(self.parts[p][0], keys[a:b])
            number[a:b] = np.where(known, at + self.starts[p], -1)
            for c, values in enumerate(self.parts[p][1:]):
                if len(columns) <= c:
                    columns.append(np.zeros((len(keys), *values.shape[1:]), np.int64))
                columns[c][a:b][known] = values[at[known]]
        return number, columns


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)


def _pair_part(before: np.ndarray, word: np.ndarray, count: np.ndarray, parts: int, split_above: int) -> np.ndarray:
    return (np.where(count > split_above, before + word, before) % parts).astype(np.int32)


def _discounts(seen: np.ndarray) -> tuple[float, float, float]:
    """Discounts for counts 1, 2 and 3 or more, from how many types have counts 1 to 4."""
    n = [float(x) for x in seen]
    if min(n) <= 0:
        return 0.5, 0.75, 0.9  # too few texts to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))


def fit(texts: DataFrame, folder: str, text: str = "text", part_bytes: int = 24_000_000) -> Model:
    """Count ``texts`` into sorted hash arrays in ``folder``, a new folder that all workers can open.

    ``part_bytes`` is the text that one pairs part should stand for; the number
    of parts follows the size of the corpus.
    """
    folder = arrays.mounted_folder(folder)
    source = texts.select(text_bytes(text).alias("text"))
    size = source.select(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))

    def count_words(batches):
        counter = _Counter()
        for batch in slices(batches, "text"):
            counter.add(tokens(batch.column("text"))[0])
            if counter.size > _FLUSH:
                keys, counts = counter.take()
                yield from _blocks(_word_part(keys, parts), keys, counts)
        keys, counts = counter.take()
        yield from _blocks(_word_part(keys, parts), keys, counts)

    def write_words(table: pa.Table) -> pa.Table:
        part, keys, counts = _merge(table, np.uint32)
        arrays.save(folder, f"words-{part}-keys", keys)
        arrays.save(folder, f"words-{part}-counts", counts)
        return pa.table({"part": pa.array([part], pa.int32()), "types": [len(keys)], "tokens": [int(counts.sum())]})

    written = source.mapInArrow(count_words, arrays.BLOCKS).groupBy("part").applyInArrow(write_words, "part int, types long, tokens long").collect()
    types = dict((r.part, r.types) for r in written)
    starts = (0, *np.cumsum([types.get(p, 0) for p in range(parts)]).tolist())
    total = sum(r.tokens for r in written)
    if starts[-1] >= 2**32:
        raise ValueError("more than 2**32 distinct words")
    split_above = max(1, total // (4 * parts))

    def count_pairs(batches):
        lexicon = _Lexicon(folder, starts, ("counts",))
        counter = _Counter()

        def blocks():
            keys, counts = counter.take()
            before, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64)
            hot = np.isin(before, list(frequent))
            yield from _blocks(_pair_part(before, word, np.where(hot, split_above + 1, 0), parts, split_above), keys, counts)

        frequent: set[int] = set()
        for batch in slices(batches, "text"):
            keys, _ = tokens(batch.column("text"))
            distinct, place = np.unique(keys, return_inverse=True)
            number, (counts,) = lexicon.look_up(distinct)
            frequent.update(number[counts > split_above].tolist())
            ids = number[place]
            end = number[np.searchsorted(distinct, END)]
            counter.add(_pair(np.concatenate([[end], ids[:-1]]), ids))
            if counter.size > _FLUSH:
                yield from blocks()
        yield from blocks()

    def write_pairs(table: pa.Table) -> pa.Table:
        part, keys, counts = _merge(table, np.uint32)
        arrays.save(folder, f"pairs-{part}-keys", keys)
        arrays.save(folder, f"pairs-{part}-counts", counts.astype(np.uint32) if counts.max(initial=0) < 2**32 else counts)
        before, word = keys >> np.uint64(32), keys & np.uint64(2**32 - 1)
        seen = np.stack([counts == 1, counts == 2, counts > 2, np.zeros(len(keys), bool)], 1).astype(np.int64)
        before, followers = arrays.add_up(before, seen)
        word, preceded = arrays.add_up(word)
        numbers = np.concatenate([before, word])
        values = np.concatenate([followers, np.stack([0 * preceded] * 3 + [preceded], 1)])
        numbers, values = arrays.add_up(numbers, values)
        of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64)
        blocks = [*_blocks((np.searchsorted(starts, numbers, "right") - 1).astype(np.int32), numbers, values.astype(np.uint32))]
        blocks.append(pa.RecordBatch.from_arrays([pa.array([-1 - part], pa.int32()), pa.array([b""], pa.binary()), pa.array([np.append(of_counts, len(keys)).tobytes()], pa.binary())], names=["part", "keys", "counts"]))
        return pa.Table.from_batches(blocks)

    def write_contexts(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            return pa.table({"part": pa.array([part], pa.int32()), "values": pa.array([np.frombuffer(table["counts"][0].as_buffer(), np.int64)], pa.list_(pa.int64()))})
        _, numbers, values = _merge(table, np.uint32, 4)
        dense = np.zeros((starts[part + 1] - starts[part], 4), np.int64)
        dense[numbers.astype(np.int64) - starts[part]] = values
        arrays.save(folder, f"words-{part}-followers", dense)
        return pa.table({"part": pa.array([part], pa.int32()), "values": pa.array([np.bincount(np.minimum(dense[:, 3], 5), minlength=6)[1:6]], pa.list_(pa.int64()))})

    pairs = source.mapInArrow(count_pairs, arrays.BLOCKS).groupBy("part").applyInArrow(write_pairs, arrays.BLOCKS)
    written = pairs.groupBy("part").applyInArrow(write_contexts, "part int, values array<long>").collect()
    of_pairs = np.sum([r["values"] for r in written if r.part < 0] or [[0] * 5], axis=0)
    of_words = np.sum([r["values"] for r in written if r.part >= 0] or [[0] * 5], axis=0)
    word_discounts = _discounts(of_words[:4])
    kept_back = of_words[0] * word_discounts[0] + of_words[1] * word_discounts[1] + of_words[2:].sum() * word_discounts[2]
    return Model(folder, starts, total, parts, split_above, _discounts(of_pairs[:4]), word_discounts, int(of_pairs[4]), float(kept_back / of_pairs[4]) if of_pairs[4] else 1.0)


class Scorer:
    """Looks tokens up in the mapped arrays of a model."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.lexicon = _Lexicon(model.folder, model.starts, ("counts", "followers"))
        self.pairs: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _pair_counts(self, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> np.ndarray:
        m = self.model
        out = np.zeros(len(before), np.int64)
        known = np.flatnonzero((before >= 0) & (word >= 0))
        part = _pair_part(before[known], word[known], count[known], m.pair_parts, m.split_above)
        keys = _pair(before[known], word[known])
        order = np.lexsort((keys, part))
        edges = np.searchsorted(part[order], np.arange(m.pair_parts + 1))
        for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a == b:
                continue
            if p not in self.pairs:
                try:
                    self.pairs[p] = arrays.load(m.folder, f"pairs-{p}-keys"), arrays.load(m.folder, f"pairs-{p}-counts")
                except FileNotFoundError:  # no pair fell into this part
                    self.pairs[p] = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
            at, there = arrays.find(self.pairs[p][0], keys[order[a:b]])
            out[known[order[a:b][there]]] = self.pairs[p][1][at[there]]
        return out

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability under the add-one unigram and the model."""
        m, rows = self.model, len(column)
        keys, row = tokens(column)
        distinct, place = np.unique(keys, return_inverse=True)
        number, columns = self.lexicon.look_up(distinct)
        count, followers = columns if columns else (np.zeros(len(distinct), np.int64), np.zeros((len(distinct), 4), np.int64))
        cut = lambda c, d: np.where(c > 0, c - np.asarray((0.0, *d))[np.minimum(c, 3)], 0.0)

        base = np.log10((count + 1) / (m.tokens + m.vocabulary + 1))
        word_level = cut(followers[:, 3], m.word_discounts) / max(m.pair_types, 1) + m.unseen / (m.vocabulary + 1)
        back = np.where(count > 0, followers[:, :3] @ np.asarray(m.pair_discounts) / np.maximum(count, 1), 1.0)

        end = np.searchsorted(distinct, END)
        before = np.concatenate([[end], place[:-1]])
        pair, pair_place = np.unique(before.astype(np.int64) * len(distinct) + place, return_inverse=True)
        b, w = pair // len(distinct), pair % len(distinct)
        seen = self._pair_counts(number[b], number[w], count[b])
        model = np.log10(cut(seen, m.pair_discounts) / np.maximum(count[b], 1) + back[b] * word_level[w])
        total = lambda values: np.bincount(row, weights=values, minlength=rows)
        return {
            "n_tokens": np.bincount(row, minlength=rows),
            "n_known": total((count > 0)[place]).astype(np.int64),
            "base_score": total(base[place]),
            "score": total(model[pair_place]),
        }


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with its token counts, log10 probabilities and perplexity."""

    def run(batches):
        scorer = Scorer(model)
        for batch in slices(batches, "__text"):
            got = scorer.score(batch.column("__text"))
            got["perplexity"] = 10 ** np.minimum(-got["score"] / got["n_tokens"], 300)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *(pa.array(x) for x in got.values())], names=[*keep, *got])

    rows = docs.select(*keep, text_bytes(text).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text"), "n_tokens long, n_known long, base_score double, score double, perplexity double"])
    return rows.mapInArrow(run, schema)
