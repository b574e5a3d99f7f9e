"""Nearest neighbours by cross-polytope hashing with multiprobe and exact reranking.

Each of several tables turns the unit vectors by three rounds of random signs
and a fast Hadamard transform, and files a vector under the signed axis it is
closest to. A query looks under the axes closest to it in every table, and all
vectors found there are compared with it in double precision.

Nearness is the inner product. Where lengths differ, vectors of similar length
form a band with tables of its own, and queries look in every band, so that long
vectors do not hide behind short ones of better angle. A band with hardly more
vectors than axes is one bucket, since hashing would leave most buckets empty.
A query that found fewer vectors than it is due looks under every axis of one
table, and so is compared with all vectors.

Of equal vectors only as many as can be returned are indexed, those with the
smallest ids. Large buckets are split over several tasks, and every query that
probes one visits all its parts. Vectors that are null, zero, of unusual
length, or hold null or non-finite components take no part, nor do rows without
an id; rows with equal ids and vectors count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import cut_lineage

TABLES, PROBES = 8, 16
PART_ROWS = 4096
BAND = 1.3  # longest to shortest vector of a band
BANDS = 24  # all vectors shorter than those of the other bands are in the last one


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        step *= 2
    return x


def axes(vectors: np.ndarray, table: int, seed: int, probes: int) -> np.ndarray:
    """The signed axes closest to each vector after the table's rotation, closest first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng([seed, table])
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
    both = np.concatenate([x, -x], 1)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES, seed: int = 1, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k nearest found for every query row but itself."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), is_query.alias("asks"), values.alias("v")).where(_usable(F.col("v")))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual.n if usual else 1
    rows = rows.where(F.size("v") == width)

    def to_bytes(batches):
        for batch in batches:
            flat = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asks"), pa.array([x.tobytes() for x in flat + 0.0], pa.binary()), pa.array((flat**2).sum(1))], names=["id", "asks", "v", "square"])

    rows = cut_lineage(rows.mapInArrow(to_bytes, "id long, asks boolean, v binary, square double").dropDuplicates(["id", "v"]))
    longest = rows.agg(F.max("square")).first()[0] or 1.0
    axis_count = 2 << max(1, (width - 1).bit_length())
    # Half a step is added so that lengths which differ by rounding alone share a band.
    step = F.floor(F.log(F.lit(longest) / F.col("square")) / (2 * np.log(BAND)) + 0.5)
    rows = rows.withColumn("band", F.least(F.lit(BANDS - 1), step).cast("int"))
    sizes = {r.band: r["count"] for r in rows.groupBy("band").count().collect()}
    whole = [b for b, n in sizes.items() if n <= 2 * axis_count]
    hashed = [b for b in sizes if b not in whole]

    slot = lambda band, table, axis: (band * tables + table) * axis_count + axis

    def homes(x, band):
        """The rows and slots in which vectors are filed."""
        alone = np.isin(band, whole)
        yield np.flatnonzero(alone), -1 - band[alone]
        rest = np.flatnonzero(~alone)
        for table in range(tables if len(rest) else 0):
            yield rest, slot(band[rest], table, axes(x[rest], table, seed, 1)[:, 0])

    def looks(x, tables, probes):
        """The rows and slots in which queries look."""
        every = np.arange(len(x))
        for band in whole:
            yield every, np.full(len(x), -1 - band)
        for table in range(tables if hashed else 0):
            near = axes(x, table, seed, probes)
            for band in hashed:
                yield np.repeat(every, near.shape[1]), slot(band, table, near).ravel()

    def file(places):
        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, PART_ROWS):
                    part = batch.slice(at, PART_ROWS)
                    for who, slots in places(_matrix(part.column("v")), part.column("band").to_numpy()):
                        who = pa.array(who)
                        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), part.column("id").take(who), part.column("v").take(who)], names=["slot", "id", "v"])

        return run

    filed = "slot int, id long, v binary"
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    members = rows.select("id", "v", "band").withColumn("n", first).where(F.col("n") <= k + 1).drop("n").mapInArrow(file(homes), filed)
    members = cut_lineage(members)
    # A few axes per band, table and dimension: small enough to broadcast.
    parts = F.broadcast(members.groupBy("slot").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    members = members.join(parts, "slot").select("slot", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "v", F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = table["id"].to_numpy(), _matrix(table["v"])
        own, q, others, y = ids[asks], x[asks], ids[~asks], x[~asks]
        out = []
        for at in range(0, len(own) if len(others) else 0, 512):
            near = q[at : at + 512] @ y.T
            near[own[at : at + 512, None] == others] = -np.inf
            least = np.partition(near, -k, 1)[:, -k] if near.shape[1] > k else np.full(len(near), -np.inf)
            for i, row in enumerate(near):
                found = np.flatnonzero((row >= least[i] - 1e-9 * abs(least[i])) & (row > -np.inf)) if np.isfinite(least[i]) else np.flatnonzero(row > -np.inf)
                score = (y[found] * q[at + i]).sum(1)  # summed alike wherever a pair meets
                best = np.lexsort((others[found], -score))[:k]
                out.append((own[at + i], others[found][best], score[best]))
        return pa.table([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.list_(pa.int64())), pa.array([o[2] for o in out], pa.list_(pa.float64()))], names=["query_id", "ids", "scores"])

    def merge(table: pa.Table) -> pa.Table:
        ids, index = np.unique(table["ids"].combine_chunks().flatten().to_numpy(), return_index=True)
        scores = table["scores"].combine_chunks().flatten().to_numpy()[index]
        best = np.lexsort((ids, -scores))[:k]
        return pa.table({"query_id": pa.array(np.full(len(best), table["query_id"][0].as_py())), "rank": pa.array(np.arange(1, len(best) + 1), pa.int32()), "vec_id": ids[best], "score": scores[best]})

    def search(queries: DataFrame, tables: int, probes: int) -> DataFrame:
        asked = queries.select("id", "v", "band").mapInArrow(file(lambda x, _: looks(x, tables, probes)), filed).join(parts, "slot")
        asked = asked.select("slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "v", F.lit(True).alias("asks"))
        found = members.unionAll(asked).groupBy("slot", "part").applyInArrow(compare, "query_id long, ids array<long>, scores array<double>")
        return found.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")

    near = cut_lineage(search(rows.where("asks"), tables, probes))
    due = min(k, rows.select("id").distinct().count() - 1)
    enough = near.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= due)
    short = cut_lineage(rows.where("asks").join(enough, "id", "left_anti"))
    if due < 1 or short.isEmpty():
        return near
    every = search(short, 1, axis_count)
    return near.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(every)
