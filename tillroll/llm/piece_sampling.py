"""SentencePiece encoding that samples several distinct segmentations of a text, and decoding.

A text is a path through the lattice of all vocabulary pieces that spell it;
characters outside the vocabulary are spelt in bytes. A piece weighs as much
as its rank in the vocabulary suggests (one over the rank, raised to
``sharpness``), and a segmentation is as likely as the product of its weights.

Segmentations are drawn without replacement by a search over perturbed
probabilities. A region is a set of paths that leave a known path within a
given stretch. The most probable region after adding Gumbel noise is split
first: it yields the next segmentation, and the paths that remain in it form
smaller regions, whose noise is drawn below that of their parent. Each
segmentation carries its log probability and an inclusion score: the log of the
chance that a draw of this size includes it, given the best one left out.

All randomness follows from the row's key, the seed and the text, so a rerun
task gives the same segmentations. Rows with equal keys and texts get equal
results. A text with fewer distinct segmentations than asked for returns them
all, each with log inclusion 0. Null and empty texts have one segmentation, with
no pieces. Decoding any segmentation gives the text back, except that the
blank mark itself (U+2581) comes back as a blank.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tillroll.llm.text_arrays import code_points, mix, range_keys, slices, text_bytes

BLANK = "▁"
_SLICE = 3 << 19
_SHIFT = np.uint64(44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """The vocabulary as arrays; small enough to travel with every task."""

    prefixes: np.ndarray  # sorted hashes of all beginnings of pieces, and a last one above them
    buckets: np.ndarray  # where the prefixes with given leading bits begin
    ids: np.ndarray  # the piece that a beginning spells in full, or -1
    weights: np.ndarray  # log weight by piece
    bytes_from: int  # id of the piece for byte 0
    longest: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash among the prefixes, and whether it is there."""
        at = self.buckets[hashes >> _SHIFT]
        low = np.flatnonzero(self.prefixes[at] < hashes)
        while len(low):
            at[low] += 1
            low = low[self.prefixes[at[low]] < hashes[low]]
        return at, self.prefixes[at] == hashes


def _longer(h: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash of a beginning that is one character longer."""
    h = h ^ code
    h += _STEP
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def read_pieces(path: str, sharpness: float = 1.0) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    spelt = {model.id_to_piece(i): i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(BLANK in p.lstrip(BLANK) for p in spelt):
        raise ValueError("this vocabulary has pieces that span several words")
    table: dict[int, int] = {}
    for piece, i in spelt.items():
        codes = np.array([ord(c) for c in piece], np.uint64)
        h = np.zeros(1, np.uint64)
        for n, c in enumerate(codes):
            h = _longer(h, c)
            table[int(h[0])] = i if n + 1 == len(codes) else table.get(int(h[0]), -1)
    keys = np.array([*sorted(table), 2**64 - 1], np.uint64)
    buckets = np.searchsorted(keys, np.arange(1 << 20, dtype=np.uint64) << _SHIFT).astype(np.int32)
    weights = -sharpness * np.log(np.arange(size) + 2.0)
    return Pieces(keys, buckets, np.array([table.get(int(k), -1) for k in keys], np.int32), weights - np.log(np.exp(weights).sum()), model.piece_to_id("<0x00>"), max(map(len, spelt)))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every range, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters and sizes of the distinct words of a slice; the word at each place; first place of each row.

    A word is a run of blanks with what follows it; no piece reaches from one
    word into the next. Every text that is not empty begins with a blank.
    """
    codes, row = code_points(column)
    opens = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    codes = np.concatenate([codes[-1:], codes[:-1]])  # the mark that closed a text now opens the next
    codes = np.where(opens | (codes == 32), np.uint32(ord(BLANK)), codes)
    empty = np.bincount(row, minlength=len(column)) == 1
    keep = ~empty[row]
    codes, row, opens = codes[keep], row[keep], opens[keep]
    blank = codes == ord(BLANK)
    start = np.flatnonzero(blank & (opens | np.concatenate([[True], ~blank[:-1]])[: len(blank)]))
    end = np.append(start[1:], len(codes))[: len(start)]
    _, index, place = np.unique(range_keys(codes, start, end), return_index=True, return_inverse=True)
    size = (end - start)[index]
    return codes[_ranges(start[index], size)], size, place, np.searchsorted(row[start], np.arange(len(column) + 1))


class Lattice:
    """Edges of all distinct words of a slice, grouped by the position they leave from.

    ``log_p`` is the probability of an edge among all ways to finish the word
    from its position, so walking along the edges samples whole words.
    """

    def __init__(self, codes: np.ndarray, size: np.ndarray, pieces: Pieces) -> None:
        n = len(codes)
        self.start = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)  # first position of each word
        left = np.repeat(self.start[1:], size) - np.arange(n, dtype=np.int32)  # characters to the end of the word
        at, h = np.arange(n, dtype=np.int32), np.zeros(n, np.uint64)
        count, found = np.zeros(n, np.int32), []
        for length in range(1, pieces.longest + 1):
            inside = left[at] >= length
            at, h = at[inside], h[inside]
            if not len(at):
                break
            h = _longer(h, codes[at + (length - 1)])
            place, known = pieces.find(h)
            at, h = at[known], h[known]
            piece = pieces.ids[place[known]]
            whole = piece >= 0
            found.append((at[whole], length, piece[whole], pieces.weights[piece[whole]], count[at[whole]]))
            count[at[whole]] += 1
            if length == 1:  # characters outside the vocabulary are spelt in bytes
                other = np.flatnonzero(count == 0).astype(np.int32)
                code = codes[other].astype(np.int32)
                width = 1 + (code > 0x7F).astype(np.int32) + (code > 0x7FF) + (code > 0xFFFF)
                found.append((other, 1, -code - 1, width * pieces.weights[pieces.bytes_from], count[other]))
                count[other] = 1

        self.first = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        edges = int(self.first[-1])
        self.leave = np.repeat(np.arange(n, dtype=np.int32), count)
        self.reach, self.piece, weight = np.empty(edges, np.int32), np.empty(edges, np.int32), np.empty(edges)
        for at, length, piece, weights, rank in found:
            slot = self.first[at] + rank
            self.reach[slot], self.piece[slot], weight[slot] = at + length, piece, weights
        del found
        self.last = self.reach - self.leave == left[self.leave]

        total = np.zeros(n + 1)  # log weight of all ways from a position to the end of its word
        order = np.argsort(np.minimum(left, 65535).astype(np.uint16), kind="stable")
        if len(left) and left.max() >= 65535:
            order = np.argsort(left, kind="stable")
        cuts = np.flatnonzero(np.diff(left[order], prepend=0))
        for a, b in zip(cuts, [*cuts[1:], n]):
            here = order[a:b]
            sums, edge, many = None, self.first[here], count[here]
            for rank in range(int(many.max())):
                more = slice(None) if sums is None else np.flatnonzero(many > rank)
                e = edge[more] + rank
                value = weight[e] + np.where(self.last[e], 0.0, total[self.reach[e]])
                if sums is None:
                    sums = value
                else:
                    sums[more] = np.logaddexp(sums[more], value)
            total[here] = sums
        self.log_p = weight + np.where(self.last, 0.0, total[self.reach]) - total[self.leave]
        summed = np.concatenate([[0], np.cumsum(np.exp(self.log_p))])
        self.below = summed[1:] - summed[self.first[self.leave]]
        self.below[self.first[1:] - 1] = np.inf  # the last edge of a position takes what rounding leaves

    def walk(self, position: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample each word from its position to its end: all edges in order, and how many each word has."""
        steps, who = [], np.arange(len(position))
        count = np.zeros(len(position), np.int64)
        n = 0
        while len(who):
            chance = (mix(seed[who] + np.uint64(n * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge = self.first[position]
            more = np.flatnonzero(chance >= self.below[edge])
            while len(more):
                edge[more] += 1
                more = more[chance[more] >= self.below[edge[more]]]
            steps.append((who, edge))
            count[who] += 1
            go = ~self.last[edge]
            who, position = who[go], self.reach[edge[go]]
            n += 1
        offset = np.concatenate([[0], np.cumsum(count)])
        out = np.empty(offset[-1], np.int32)
        for n, (who, edge) in enumerate(steps):
            out[offset[who] + n] = edge
        return out, count


class _Path(NamedTuple):
    edges: np.ndarray
    word: np.ndarray  # number of the word that each edge belongs to
    log_p: np.ndarray  # log probability of the path up to each edge, from 0


class _Region(NamedTuple):
    """Paths that follow ``path`` up to an edge in [low, high) and leave it there by an edge not in ``closed``."""

    path: _Path
    low: int
    high: int
    closed: tuple[int, ...]
    mass: float


class _Search:
    """The open regions of one text, best perturbed probability first."""

    def __init__(self, lattice: Lattice, words: np.ndarray, key: int) -> None:
        self.lattice, self.words, self.key = lattice, words, key
        self.draws = 0
        self.open: list[tuple[float, int, _Region]] = []
        self.noise = -math.log(-math.log(self.chance()))  # of the first segmentation

    def chance(self) -> float:
        self.draws += 1
        x = int(mix(np.array([(self.key + self.draws * 0xD1342543DE82EF95) % 2**64], np.uint64))[0])
        return ((x >> 11) + 0.5) * 2.0**-53

    def add(self, region: _Region, below: float) -> None:
        if region.mass > -math.inf:
            noise = -np.logaddexp(-below, math.log(-math.log(self.chance())) - region.mass)
            heapq.heappush(self.open, (-float(noise), self.draws, region))

    def stretch(self, path: _Path, low: int, high: int) -> _Region:
        part = path.log_p[high] - path.log_p[low] if high > low else 0.0
        return _Region(path, low, high, (), path.log_p[low] + math.log(-math.expm1(part)) if part < 0 else -math.inf)

    def leave(self, path: _Path, at: int, closed: tuple[int, ...]) -> _Region:
        lattice, node = self.lattice, self.lattice.leave[path.edges[at]]
        rest = sum(math.exp(lattice.log_p[e]) for e in range(lattice.first[node], lattice.first[node + 1]) if e not in closed)
        return _Region(path, at, at + 1, closed, path.log_p[at] + math.log(rest) if rest > 0 else -math.inf)

    def next(self) -> tuple[_Path, int, int] | None:
        """The path to follow, the edge at which to leave it, and the edge to take instead."""
        if not self.open:
            return None
        noise, _, region = heapq.heappop(self.open)
        self.noise = -noise
        path, at, closed = region.path, region.low, region.closed
        if not closed:
            part = path.log_p[region.high] - path.log_p[region.low]
            aim = path.log_p[region.low] + math.log1p(self.chance() * math.expm1(part))
            at = min(region.low + int(np.searchsorted(-path.log_p[region.low + 1 : region.high + 1], -aim)), region.high - 1)
            self.add(self.stretch(path, region.low, at), self.noise)
            self.add(self.stretch(path, at + 1, region.high), self.noise)
            closed = (int(path.edges[at]),)
        node = self.lattice.leave[path.edges[at]]
        choices = [e for e in range(self.lattice.first[node], self.lattice.first[node + 1]) if e not in closed]
        if not choices:
            return self.next()
        p = np.cumsum(np.exp(self.lattice.log_p[choices]))
        edge = choices[min(int(np.searchsorted(p, self.chance() * p[-1])), len(choices) - 1)]
        self.add(self.leave(path, at, (*closed, edge)), self.noise)
        return path, at, edge


def segmentations(texts: pa.Array, keys: np.ndarray, pieces: Pieces, samples: int):
    """Yields, for each draw, the rows that have one, their piece ids with offsets, log probabilities and noise; then the noise left over."""
    codes, size, place, first = distinct_words(texts)
    lattice = Lattice(codes, size, pieces)
    words = [place[a:b] for a, b in zip(first[:-1], first[1:])]
    searches = [_Search(lattice, w, int(k)) for w, k in zip(words, keys)]
    # The path each row follows at first, the edge it takes instead, and where it goes on freely.
    tasks = [(row, None, 0, -1) for row in range(len(texts))]
    for draw in range(samples):
        position, seed, per_row = [], [], []  # by row: where its free words start, their seeds and their numbers
        for row, path, at, edge in tasks:
            own = searches[row].words
            from_word = 0 if path is None else int(path.word[at]) + 1
            starts = lattice.start[own[from_word:]]
            number = np.arange(from_word, len(own))
            if path is not None and not lattice.last[edge]:
                starts = np.concatenate([[lattice.reach[edge]], starts])
                number = np.concatenate([[from_word - 1], number])
            position.append(starts)
            seed.append(mix(number.astype(np.uint64) * _STEP + np.uint64((int(keys[row]) + draw * 0xA0761D6478BD642F) % 2**64)))
            per_row.append(number)
        if not tasks:
            break
        edges, count = lattice.walk(np.concatenate(position), np.concatenate(seed))
        word_ends = np.concatenate([[0], np.cumsum(count)])
        place, paths = 0, []
        for (row, path, at, edge), number in zip(tasks, per_row):
            a, b = word_ends[place], word_ends[place + len(number)]
            own, word = edges[a:b], np.repeat(number.astype(np.int32), count[place : place + len(number)])
            place += len(number)
            if path is not None:
                own = np.concatenate([path.edges[:at], np.array([edge], np.int32), own])
                word = np.concatenate([path.word[: at + 1], word])
            new = _Path(own, word, np.concatenate([[0.0], np.cumsum(lattice.log_p[own])]))
            paths.append(new)
            search = searches[row]
            search.add(search.stretch(new, 0 if path is None else at + 1, len(own)), search.noise)
        rows = [t[0] for t in tasks]
        yield rows, *_piece_ids(lattice, [p.edges for p in paths], pieces), np.array([p.log_p[-1] for p in paths])
        if draw + 1 < samples:
            tasks = [(row, *step) for row in rows if (step := searches[row].next())]
    yield [-s.open[0][0] if s.open else -math.inf for s in searches]


def _piece_ids(lattice: Lattice, edges: list[np.ndarray], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(e) for e in edges])
    ids = lattice.piece[np.concatenate(edges)] if edges else np.zeros(0, np.int64)
    rare = np.flatnonzero(ids < 0)
    if len(rare):
        spelt = [chr(-ids[i] - 1).encode() for i in rare]
        width = np.ones(len(ids), np.int64)
        width[rare] = [len(s) for s in spelt]
        offset = np.concatenate([[0], np.cumsum(width)])
        out = np.repeat(ids, width)
        out[np.repeat(ids < 0, width)] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int64) + pieces.bytes_from
        return out.astype(np.int32), offset[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
    return ids.astype(np.int32), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def encode(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 0, sharpness: float = 1.0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per ``key`` and draw (from 1): ``pieces``, ``log_probability`` and ``log_inclusion``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path, sharpness))

    def run(batches):
        for batch in slices(batches, "__text", _SLICE):
            *draws, left = [*segmentations(batch.column("__text"), batch.column("__seed").to_numpy().view(np.uint64), shared.value, samples)]
            left = np.array(left)
            for n, (rows, ids, offsets, log_p) in enumerate(draws, 1):
                lead = np.minimum(log_p - left[rows], 700)
                inclusion = np.where(lead < -30, lead, np.log(-np.expm1(-np.exp(np.maximum(lead, -30)))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(rows)), pa.array(np.full(len(rows), n, np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(log_p), pa.array(inclusion)],
                    names=[key, "draw", "pieces", "log_probability", "log_inclusion"],
                )

    rows = docs.select(key, text_bytes(text).alias("__text"), F.xxhash64(F.col(key), F.lit(seed)).alias("__seed"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, draw int, pieces array<int>, log_probability double, log_inclusion double")


def decode(encoded: DataFrame, model_path: str, pieces: str = "pieces", out: str = "text") -> DataFrame:
    """All rows and columns with the text that the pieces spell; null stays null."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    spelt = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(model.vocab_size())]

    @pandas_udf(StringType())
    def text(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: None if ids is None else b"".join([spelt[i] for i in ids])[1:].decode("utf-8", "replace"))

    return encoded.withColumn(out, text(pieces))
