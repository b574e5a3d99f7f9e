"""Texts of Arrow batches as NumPy arrays: slices of bounded size, words, and hashes.

Tasks work on whole arrays of words instead of Python strings. A slice holds
about a megabyte of text (a longer single text is a slice of its own), so
memory stays flat however many rows a batch carries.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Byte classes. White space is tab to carriage return and the blank.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20230611).integers(1, 2**64, 256, dtype=np.uint64)


def prefer_short_batches(spark: SparkSession) -> None:
    """Send texts to Python workers 1,000 at a time, unless the session has its own setting.

    Spark's default of 10,000 rows suits numbers; as many documents are tens of
    megabytes, held at once by the executor and its workers.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def _return_memory() -> None:
    """Hand freed memory back to the system: an idle worker waits beside other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_bytes(column: Column | str) -> Column:
    """The column to hand to a task: UTF-8 bytes, a null text as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a binary Arrow column."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(batches: Iterable[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that each holds about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = raw_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    _return_memory()


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, 1 << 16)
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words in text order: first and end byte within the slice, row, and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray
    per_row: np.ndarray


def words(column: pa.Array, breaks: np.ndarray = SPACE, lower: bool = True) -> Words:
    """Maximal runs of bytes outside ``breaks``; A-Z count as a-z when ``lower``."""
    offsets, data = raw_bytes(column)
    if lower:
        data = _LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * inverse[start])
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, key, np.bincount(row, minlength=len(column)))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def range_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as texts; ranges must begin and end between characters."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    chars = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(chars)).cast(pa.string())


def text_keys(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text of a column with few distinct ones."""
    coded = column.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.as_py().encode(), digest_size=8).digest(), "little") for x in coded.dictionary]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


def added_up(tables: Iterable[tuple[np.ndarray, pa.RecordBatch]], text: str, sums: tuple[str, ...], rows: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The tables with rows of equal key made one and their ``sums`` added up, some ``rows`` at a time.

    Rows whose keys are equal by chance, but whose ``text`` differs, stay apart.
    """

    def one(held):
        keys, table = np.concatenate([k for k, _ in held]), pa.Table.from_batches([b for _, b in held]).combine_chunks()
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        same = pc.equal(table[text], table[text].take(pa.array(first[place]))).to_numpy()
        place = np.where(same, place, len(first) + np.cumsum(~same) - 1)
        first = np.concatenate([first, np.flatnonzero(~same)])
        out = table.take(pa.array(first))
        for name in sums:
            total = np.zeros(len(first), np.int64)
            np.add.at(total, place, table[name].to_numpy())
            out = out.set_column(out.schema.get_field_index(name), name, pa.array(total))
        return out.to_batches()

    held, size = [], 0
    for keys, table in tables:
        held.append((keys, table))
        size += len(keys)
        if size > rows:
            yield from one(held)
            held, size = [], 0
    if size:
        yield from one(held)


def sums_by_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, weights=values, minlength=rows)


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in order, each text closed by one line break, and the row of each."""
    offsets, data = raw_bytes(column)
    joined = np.full(len(data) + len(column), 10, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(column)), np.diff(offsets))] = data
    first = (joined & 0xC0) != 0x80  # the other bytes continue a character
    row = np.repeat(np.arange(len(column)), np.diff(offsets) + 1)[first]
    return np.frombuffer(joined.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), row


def range_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the code points in each range."""
    power, inverse = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * power[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])
