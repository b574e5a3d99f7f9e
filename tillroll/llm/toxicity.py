"""Toxicity by a weighted lexicon of word beginnings.

Texts are folded before matching: lower case, look-alike letters of other
alphabets and digits or signs in place of letters (``1d10t``) become plain
letters, and everything else separates words. The lexicon is learned from
labelled texts: beginnings of words that occur in toxic texts clearly more
often than chance allows, weighted by their log odds. An Aho-Corasick
automaton finds them all in one pass over a text. A match inside an exception
phrase (two words that only clean texts hold) does not count.

The score is the matched weight relative to the text's length, mapped to 0-1
so that 0.7 separates the training labels best. Null, empty and unmatched texts score 0;
so does everything when no label was toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import code_points, slices, text_bytes

CUT = 0.7
# Letters of other alphabets, digits and signs that stand in for Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_LENGTHS = range(4, 11)  # letters of a word beginning; whole words may be shorter


class Lexicon(NamedTuple):
    weights: dict[str, float]  # " begin" matches word beginnings, " word " whole words
    exceptions: frozenset[str]
    half: float  # weight per word that scores 0.5


_folds: np.ndarray | None = None


def _fold_table() -> np.ndarray:
    global _folds
    if _folds is None:
        table = np.full(0x110000, 32, np.uint32)
        table[10] = 10
        for i in range(0x110000):
            c = chr(i)
            if c.isalnum() or c in LOOK_ALIKES:
                low = c.lower() if len(c.lower()) == 1 else c
                table[i] = ord(LOOK_ALIKES.get(low, low))
        table[0xFF21:0xFF3B] = table[0xFF41:0xFF5B] = np.arange(97, 123)  # full-width letters
        _folds = table
    return _folds


def fold(column: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """The folded texts joined, each between blanks; the row of each character; words per row."""
    codes, row = code_points(column)
    out = _fold_table()[codes]
    out[out == 10] = 32
    start = (out != 32) & np.concatenate([[True], out[:-1] == 32])
    return " " + out.tobytes().decode("utf-32-le"), row, np.bincount(row[start], minlength=len(column))


def _terms(batches):
    """Document counts of word beginnings and words, added up per task."""
    seen: dict[str, list[int]] = {}
    for batch in slices(batches, "text"):
        for i in range(batch.num_rows):
            text, _, _ = fold(batch.column("text").slice(i, 1))
            distinct = set(text.split())
            terms = {f" {w[:n]}" for w in distinct for n in _LENGTHS if n <= len(w)} | {f" {w} " for w in distinct if 2 <= len(w) < _LENGTHS[0]}
            toxic = batch.column("label")[i].as_py()
            for t in terms:
                seen.setdefault(t, [0, 0])[toxic] += 1
    names = list(seen)
    for a in range(0, len(names), 50_000):
        part = names[a : a + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([seen[t][0] for t in part]), pa.array([seen[t][1] for t in part])], names=["term", "clean", "toxic"])


def learn(sample: DataFrame, most_terms: int = 5000) -> Lexicon:
    """A lexicon from ``text`` and ``label`` (1: toxic) of a bounded sample."""
    sample = sample.select(text_bytes("text").alias("text"), (F.col("label") > 0).cast("int").alias("label"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not toxic:
        return Lexicon({}, frozenset(), 1.0)
    share = toxic / (clean + toxic)
    counts = sample.mapInArrow(_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The more texts, the more terms there are that could stand out by chance.
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - min(share, 0.999999)))).otherwise(0.0)
    found = counts.where((F.col("toxic") >= 4) & (odds > 4) & (surprise > 3 * np.log(clean + toxic))).select("term", odds.alias("odds")).orderBy(F.desc("odds"), "term").limit(most_terms).collect()
    weights: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r.term), r.term)):
        if not any(r.term[:n] in weights for n in range(2, len(r.term))):
            weights[r.term] = r.odds
    return _calibrate(sample, Lexicon(weights, frozenset(), 1.0))


def _calibrate(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Exception phrases, then the weight per word at which toxic texts begin."""

    def phrases(batches):
        matcher = Matcher(lexicon)
        for batch in slices(batches, "text"):
            labels = batch.column("label").to_pylist()
            hits = [(phrase, labels[row]) for row, phrase, _ in matcher.matches(batch.column("text"))[0]]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in hits], pa.string()), pa.array([t for _, t in hits], pa.int32())], names=["phrase", "label"])

    both = sample.mapInArrow(phrases, "phrase string, label int").groupBy("phrase").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    exceptions = frozenset(r.phrase for r in both.where("toxic = 0 and n >= 3").orderBy(F.desc("n"), "phrase").limit(5000).collect())
    lexicon = lexicon._replace(exceptions=exceptions)

    def densities(batches):
        matcher = Matcher(lexicon)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(matcher.density(batch.column("text"))), batch.column("label")], names=["density", "label"])

    rows = sample.mapInArrow(densities, "density double, label int").toPandas().sort_values("density", ascending=False)
    values, labels = rows.density.to_numpy(), rows.label.to_numpy()
    gain = np.where(values > 0, np.cumsum(2 * labels - 1), -len(labels))
    last = np.append(values[1:] != values[:-1], True)
    at = int(np.argmax(np.where(last, gain, -len(labels))))
    below = values[at + 1] if at + 1 < len(values) else 0.0
    edge = max((values[at] + below) / 2 if below > 0 else values[at] / 2, 1e-9)
    return lexicon._replace(half=edge * (1 - CUT) / CUT)


class Matcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        self.automaton.make_automaton()

    def matches(self, column: pa.Array) -> tuple[list[tuple[int, str, float]], np.ndarray]:
        """Row, phrase (the word before and the matched word) and weight of each match; words per row."""
        text, row, words = fold(column)
        out = []
        first = np.searchsorted(row, np.arange(len(column))) + 1  # where each text begins
        if self.lexicon.weights:
            for end, (length, weight) in self.automaton.iter(text):
                start = end - length + 2  # first letter of the matched word
                word_end = text.find(" ", start)
                earlier = text[max(first[row[start - 1]], start - 60) : start].split()
                out.append((int(row[start - 1]), " ".join([*earlier[-1:], text[start:word_end]]), weight))
        return [m for m in out if m[1] not in self.lexicon.exceptions], words

    def density(self, column: pa.Array) -> np.ndarray:
        found, words = self.matches(column)
        weight = np.zeros(len(column))
        for row, _, w in found:
            weight[row] += w
        return weight / np.maximum(words, 1)


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "score") -> DataFrame:
    """All rows and columns but the text, with the toxicity score."""
    columns = [c for c in docs.columns if c not in (text, out)]

    def run(batches):
        matcher = Matcher(lexicon)
        for batch in slices(batches, "__text"):
            density = matcher.density(batch.column("__text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(density / (density + lexicon.half))], names=[*columns, out])

    rows = docs.select(*columns, text_bytes(text).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text"), f"`{out}` double"])
    return rows.mapInArrow(run, schema)
