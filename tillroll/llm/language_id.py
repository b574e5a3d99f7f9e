"""Language identification by character models.

For every language a character trigram model with interpolated Kneser-Ney
smoothing is counted over all training texts and stored as sorted key arrays
in a shared folder. A text gets the language whose model gives the lowest
cross-entropy per character.

Characters are lower-cased; every run of non-letters counts as one blank, so
digits, punctuation and mark-up carry no weight. A text is accepted when its
cross-entropy lies within the range seen on all distinct training texts of that
language, with more room for short texts. Null texts and texts without a letter have no
language (``und``) and are not accepted. With no training texts every row is
``und``. Languages that tie are resolved by name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import sorted_arrays as arrays
from tillroll.llm.text_arrays import code_points, mix, slices, text_bytes

UNKNOWN = "und"
_BITS = np.uint64(21)  # of a code point
_RANGES = 128  # parts in which the counts of a language are merged
_SPREAD = 2.0  # of one character's log probability, for the extra room of short texts


class Model(NamedTuple):
    folder: str
    languages: tuple[str, ...]
    middle: tuple[float, ...]  # usual cross-entropy of each language's own texts
    width: tuple[float, ...]  # and its standard deviation


def _tables() -> np.ndarray:
    """For every code point: the lower-case letter, or 0 for anything that is no letter."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        _letters = table
    return _letters


_letters: np.ndarray | None = None


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct character trigrams of a slice, the one at each position, and each position's row."""
    codes, row = code_points(column)
    codes = _tables()[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (row[1:] != row[:-1])
    codes, row = codes[keep], row[keep]
    alphabet, small = np.unique(codes, return_inverse=True)
    size = len(alphabet)
    blank = 0  # every text ends in a blank, so it is the first of the alphabet
    before = np.concatenate([[blank], small[:-1]])
    earlier = np.concatenate([[blank, blank], small[:-2]])[: len(small)]
    earlier = np.where(before == blank, blank, earlier)  # words are modelled on their own
    index = (earlier * size + before) * size + small
    letters = (small != blank) | (before != blank)
    index, row = index[letters], row[letters]
    if size**3 <= 1 << 23:
        there = np.flatnonzero(np.bincount(index, minlength=1))
        place = np.zeros(int(there[-1]) + 1 if len(there) else 1, np.int32)
        place[there] = np.arange(len(there))
        place = place[index]
    else:
        there, place = np.unique(index, return_inverse=True)
    code = alphabet.astype(np.uint64)
    keys = (code[there // size**2] << _BITS | code[there // size % size]) << _BITS | code[there % size]
    return keys, place, row


def _estimate(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Log probabilities of one language's trigrams, its bigrams and single characters, for unseen contexts too."""
    discount = 0.75
    low = np.uint64((1 << 42) - 1)
    context, starts = np.unique(keys >> _BITS, return_index=True)
    totals, kinds = np.add.reduceat(counts, starts), np.diff([*starts, len(keys)])
    pairs, before = np.unique(keys & low, return_counts=True)  # distinct characters before each pair
    middle, first = np.unique(pairs >> _BITS, return_index=True)
    pair_totals, pair_kinds = np.add.reduceat(before, first), np.diff([*first, len(pairs)])
    letters, single = np.unique(pairs & np.uint64((1 << 21) - 1), return_counts=True)
    one = (single - discount) / single.sum()
    rest = discount * len(letters) / single.sum() / 0x10000
    one += rest
    of_pair = np.searchsorted(middle, pairs >> _BITS)
    two = (before - discount + discount * pair_kinds[of_pair] * one[np.searchsorted(letters, pairs & np.uint64((1 << 21) - 1))]) / pair_totals[of_pair]
    at = np.searchsorted(context, keys >> _BITS)
    three = (counts - discount + discount * kinds[at] * two[np.searchsorted(pairs, keys & low)]) / totals[at]
    return {
        "three": keys, "three-p": np.log(three), "context": context, "context-back": np.log(discount * kinds / totals),
        "two": pairs, "two-p": np.log(two), "middle": middle, "middle-back": np.log(discount * pair_kinds / pair_totals),
        "one": letters, "one-p": np.log(one), "rest": np.log(np.array([rest])),
    }


class _Language:
    def __init__(self, folder: str, number: int) -> None:
        self.of = lambda name: arrays.load(folder, f"language-{number}-{name}")
        self.tables = {n: (self.of(n), self.of(v)) for n, v in (("three", "three-p"), ("context", "context-back"), ("two", "two-p"), ("middle", "middle-back"), ("one", "one-p"))}
        self.rest = float(self.of("rest")[0])

    def _get(self, table: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables[table]
        at, there = arrays.find(known, keys)
        return np.where(there, values[at], 0.0), there

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        out, seen = self._get("three", keys)
        rest = np.flatnonzero(~seen)
        key = keys[rest]
        back, _ = self._get("context", key >> _BITS)
        pair = key & np.uint64((1 << 42) - 1)
        two, seen = self._get("two", pair)
        one, known = self._get("one", pair & np.uint64((1 << 21) - 1))
        wide, _ = self._get("middle", pair >> _BITS)
        out[rest] = back + np.where(seen, two, wide + np.where(known, one, self.rest))
        return out


class Scorer:
    def __init__(self, model: Model) -> None:
        self.model = model
        self.languages = [_Language(model.folder, i) for i in range(len(model.languages))]

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character under each language, and the characters that count, by row."""
        keys, place, row = trigrams(column)
        n = np.bincount(row, minlength=len(column))
        sums = [np.bincount(row, weights=x.log_probability(keys)[place], minlength=len(column)) for x in self.languages]
        return -np.stack(sums, 1) / np.maximum(n, 1)[:, None], n


def fit(docs: DataFrame, folder: str, text: str = "text", lang: str = "lang") -> Model:
    """Count the character models of all languages that ``docs`` names; rows without a language or text teach nothing."""
    folder = arrays.mounted_folder(folder)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    languages = tuple(r[0] for r in known.groupBy(lang).count().orderBy(lang).select(lang).collect())
    rows = known.select(F.col(lang).alias("lang"), text_bytes(text).alias("text"))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches):
        seen: dict[int, tuple[list, list]] = {}
        for batch in slices(batches, "text"):
            keys, place, row = trigrams(batch.column("text"))
            language = np.array([number[x] for x in batch.column("lang").to_pylist()])[row]
            for i in np.unique(language):
                counts = np.bincount(place[language == i], minlength=len(keys))
                all_keys, all_counts = seen.setdefault(int(i), ([], []))
                all_keys.append(keys[counts > 0])
                all_counts.append(counts[counts > 0])
                if len(all_keys) > 64:
                    k, c = arrays.add_up(np.concatenate(all_keys), np.concatenate(all_counts))
                    all_keys[:], all_counts[:] = [k], [c]
        for i, (all_keys, all_counts) in seen.items():
            k, c = arrays.add_up(np.concatenate(all_keys), np.concatenate(all_counts))
            of_range = mix(k) % np.uint64(_RANGES)
            order = np.argsort(of_range, kind="stable")
            ranges, starts = np.unique(of_range[order], return_index=True)
            split = lambda x: np.split(x[order], starts[1:]) if len(starts) else []
            yield blocks([i * _RANGES + int(r) for r in ranges], split(k), split(c))

    def blocks(parts: list[int], keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        packed = pa.array([arrays.pack(k) for k in keys], pa.binary()), pa.array([c.astype(np.int64).tobytes() for c in counts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *packed], names=["part", "keys", "counts"])

    def added(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return arrays.add_up(np.concatenate([arrays.unpack(x.as_buffer()) for x in table["keys"]]), np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"]]))

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = added(table)
        return pa.Table.from_batches([blocks([table["part"][0].as_py() // _RANGES], [keys], [counts])])

    def write(table: pa.Table) -> pa.Table:
        i = table["part"][0].as_py()
        keys, counts = added(table)
        if len(keys):
            for name, values in _estimate(keys, counts).items():
                arrays.save(folder, f"language-{i}-{name}", values)
        return pa.table({"part": pa.array([i] if len(keys) else [], pa.int32())})

    # The blocks of all tasks are merged by range first, so the task that writes a language gets each trigram once.
    merged = rows.mapInArrow(count, arrays.BLOCKS).groupBy("part").applyInArrow(merge, arrays.BLOCKS)
    found = {r.part for r in merged.groupBy("part").applyInArrow(write, "part int").collect()}
    if len(found) < len(languages):  # languages of texts without a letter have no model
        return fit(docs.where(F.col(lang).isin([languages[i] for i in found])), f"{folder}/again", text, lang) if found else Model(folder, (), (), ())
    model = Model(folder, languages, (0.0,) * len(languages), (1.0,) * len(languages))
    return _calibrate(model, rows)


def _calibrate(model: Model, rows: DataFrame) -> Model:
    """The usual cross-entropy of each language and its spread, from all its distinct training texts."""

    def own(batches):
        scorer = Scorer(model)
        for batch in slices(batches, "text"):
            keys, place, row = trigrams(batch.column("text"))
            language = np.array([model.languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            n, total = np.bincount(row, minlength=batch.num_rows), np.zeros(batch.num_rows)
            for i in np.unique(language):
                at = np.flatnonzero(language[row] == i)
                there = np.flatnonzero(np.bincount(place[at], minlength=len(keys)))
                p = np.zeros(len(keys))
                p[there] = scorer.languages[i].log_probability(keys[there])
                total -= np.bincount(row[at], weights=p[place[at]], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(total / np.maximum(n, 1)), pa.array(n)], names=["i", "h", "n"])

    # Equal texts have equal figures, so a text that occurs often counts once.
    each = rows.mapInArrow(own, "i long, h double, n long").where("n > 0").distinct()
    stats = each.groupBy("i").agg(F.expr("sum(h * n) / sum(n)").alias("middle"), F.coalesce(F.stddev(F.when(F.col("n") >= 200, F.col("h"))), F.lit(0.1)).alias("width"))
    by = {r.i: r for r in stats.collect()}
    pick = lambda f, other: tuple(f(by[i]) if i in by else other for i in range(len(model.languages)))
    return model._replace(middle=pick(lambda r: r.middle, 3.0), width=pick(lambda r: max(r.width, 0.05), 1.0))


def identify(docs: DataFrame, model: Model, text: str = "text", out: tuple[str, str, str] = ("lang_pred", "score", "accepted")) -> DataFrame:
    """All rows and columns, with the language, its confidence from 0 to 1, and whether the text looks like that language at all."""
    names = np.array([*model.languages, UNKNOWN], object)
    columns = [c for c in docs.columns if c not in out]

    def run(batches):
        scorer = Scorer(model)
        for batch in slices(batches, "__text"):
            rows = batch.num_rows
            best, score, accepted = np.full(rows, len(names) - 1), np.zeros(rows), np.zeros(rows, bool)
            if model.languages:
                h, n = scorer.entropies(batch.column("__text"))
                top = h.argmin(1)
                gap = np.exp(-(h - h.min(1, keepdims=True)) * np.minimum(n, 50)[:, None])
                limit = np.array(model.middle)[top] + 6 * (np.array(model.width)[top] + _SPREAD / np.sqrt(np.maximum(n, 1)))
                some = n > 0
                best[some], score[some], accepted[some] = top[some], (1 / gap.sum(1))[some], (h.min(1) <= limit)[some]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], names=[*columns, *out])

    rows = docs.select(*columns, text_bytes(text).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text"), f"`{out[0]}` string, `{out[1]}` double, `{out[2]}` boolean"])
    return rows.mapInArrow(run, schema)
