"""Text quality by a linear classifier over n-gram indicators scaled by naive Bayes.

A text's features are the words and signs it holds and the shapes (case,
length, sign, repeat of the word before) of one to three neighbours, hashed
into a fixed table and counted once each. Fitting scales each indicator by the
log ratio of its frequency in good and in poor texts, then fits a linear
model with hinge loss by dual coordinate descent. The fit uses a bounded
sample of labelled texts; scoring covers every row in full.

Null and empty texts have no features and score what the intercept gives.
Without labels of both kinds every text scores the share of good ones (0.5
when there are none).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import SPACE, mix, raw_bytes, slices, text_bytes, words

BITS = 18
_WORD = np.zeros(256, bool)  # letters, digits and every byte beyond ASCII
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Classifier(NamedTuple):
    weights: np.ndarray
    intercept: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every distinct indicator, in order of row."""
    letters = words(column, ~_WORD, lower=False)
    signs = words(column, _WORD | SPACE, lower=False)
    _, data = raw_bytes(column)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    size = letters.end - letters.start
    upper = capitals[letters.end] - capitals[letters.start]
    case = np.where(upper == 0, 0, np.where((upper > 1) & (2 * upper >= size), 2, 1))
    again = np.concatenate([[False], letters.key[1:] == letters.key[:-1]])[: len(size)]
    shape = (np.minimum(size, 24) // 6 * 3 + case + 100 * again).astype(np.uint64)

    order = np.argsort(np.concatenate([letters.start, signs.start]), kind="stable")
    shape = mix(np.concatenate([shape, signs.key])[order])
    row = np.concatenate([letters.row, signs.row])[order]
    two = mix(shape[1:] * np.uint64(3) + shape[:-1])
    three = mix(two[1:] * np.uint64(5) + shape[:-2])
    same = row[1:] == row[:-1]
    key = np.concatenate([letters.key, shape, two[same], three[row[2:] == row[:-2]]])
    rows = np.concatenate([letters.row, row, row[1:][same], row[2:][row[2:] == row[:-2]]])
    both = np.unique(rows.astype(np.uint64) << np.uint64(BITS) | key >> np.uint64(64 - BITS))
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int32)


def fit(sample: DataFrame, c: float = 1.0, passes: int = 12, seed: int = 5) -> Classifier:
    """Fit on ``text`` and ``label`` (1: good) of a bounded sample; only its hashed features reach the driver."""

    def run(batches):
        for batch in slices(batches, "text"):
            row, feature = features(batch.column("text"))
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(pa.array(edges), pa.array(feature))], names=["label", "features"])

    table = sample.select(text_bytes("text").alias("text"), (F.col("label") > 0).cast("int").alias("label")).mapInArrow(run, "label int, features array<int>").toArrow()
    y = table["label"].to_numpy() * 2 - 1
    rows = [x.values.to_numpy() for x in table["features"]]
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes(), y[i]))  # the same fit however rows arrive
    rows, y = [rows[i] for i in order], y[order]
    size = 1 << BITS
    if len(set(y.tolist())) < 2:
        share = float((y > 0).mean()) if len(y) else 0.5
        return Classifier(np.zeros(size, np.float32), 4.0 * (share - 0.5))
    good, poor = (1.0 + np.bincount(np.concatenate([r for r, t in zip(rows, y) if t == side]), minlength=size) for side in (1, -1))
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())
    scaled = [ratio[r] / max(np.sqrt((ratio[r] ** 2).sum()), 1e-9) for r in rows]

    w, intercept, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    limit = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum())) * c
    shuffled = np.random.default_rng(seed)
    for _ in range(passes):
        for i in shuffled.permutation(len(rows)):
            r, x = rows[i], scaled[i]
            step = min(max(alpha[i] - (y[i] * (w[r] @ x + intercept) - 1) / 2, 0.0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[r] += step * y[i] * x
                intercept += step * y[i]
    return Classifier(np.stack([w * ratio, ratio**2]).astype(np.float32), float(intercept))


def margins(column: pa.Array, model: Classifier) -> np.ndarray:
    row, feature = features(column)
    if model.weights.ndim == 1:
        return np.full(len(column), model.intercept)
    total, square = (np.bincount(row, weights=w[feature], minlength=len(column)) for w in model.weights)
    return total / np.maximum(np.sqrt(square), 1e-9) + model.intercept


def score(docs: DataFrame, model: Classifier, text: str = "text", out: str = "score") -> DataFrame:
    """All rows and columns but the text, with a quality score from 0 to 1; good texts score 0.5 or more."""
    columns = [c for c in docs.columns if c not in (text, out)]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def run(batches):
        for batch in slices(batches, "__text"):
            value = 1 / (1 + np.exp(-2 * margins(batch.column("__text"), shared.value)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(value)], names=[*columns, out])

    rows = docs.select(*columns, text_bytes(text).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__text"), f"`{out}` double"])
    return rows.mapInArrow(run, schema)
