"""Near-duplicate documents: sketches, banding, exact check, connected groups.

A document is the set of its distinct word shingles (words lower-cased A-Z,
split at white space; a text with fewer words than a shingle is one shingle).
Two documents are linked when the Jaccard similarity of their sets is at least
the threshold. Every link is confirmed on the full sets.

1. Sketch. Rounds of hashing throw all shingles into the coordinates; an empty
   coordinate takes the smallest value of the first round that reaches it, and
   a second series of rounds aims at each coordinate in turn, so all fill up.
2. Documents with equal sets form one class. Only one document of a class goes
   on, so exact copies cost nothing more, however many there are.
3. Bands of coordinates put similar classes into common buckets. The smallest
   class of a bucket leads it, and each class is first compared with the three
   leaders it shares most buckets with. Where a bucket still holds several
   groups after that, classes of different groups are compared: all of them in
   small buckets, and in large ones all whose shingles allow the threshold.
   Those are found by a join on each set's rarest shingles, so a passage that
   many documents share does not pair them all.
4. Links are joined to connected groups by alternating star contractions.

Texts that are null or have no words are linked with nothing. Rows with the
same id count as one document; rows without an id are never linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import mix, slices, text_bytes, words
from tillroll.llm.word_index import small
from tillroll.workspace import cut_lineage

BANDS, WIDTH = 30, 5  # a pair at 0.8 shares no bucket once in 150,000 times
SMALL_BUCKET = 24
FIRST_LEADERS = 3
PART_ROWS = 500
COPY_SHARES = 64  # tasks that may label the copies of one text
_EMPTY = np.uint64(2**64 - 1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, with an identity that is unique per row and shingle."""
    w = words(column)
    n = len(w.key)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    key = mix(w.key)
    for j in range(1, size):
        there = np.zeros(n, np.uint64)
        same = w.row[j:] == w.row[:-j]
        there[: n - j][same] = w.key[j:][same]
        key = mix(key * np.uint64(3) + there)
    first = np.concatenate([[0], np.cumsum(w.per_row)])[w.row]
    at = np.arange(n) - first
    valid = (at + size <= w.per_row[w.row]) | (at == 0)
    row, key = w.row[valid], key[valid]
    identity, index = np.unique(mix(key ^ mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
    return row[index], key[index], identity


def sketch(row: np.ndarray, key: np.ndarray, rows: int, size: int = BANDS * WIDTH) -> np.ndarray:
    """One row of ``size`` filled coordinates per set; sets without shingles stay empty."""
    cells = np.full(rows * size, _EMPTY)
    for i in range(2 * size):
        if not len(key):
            break
        h = mix(key + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if i < size else np.uint64(i - size)
        cell = row.astype(np.uint64) * np.uint64(size) + place
        both = np.sort(cell << np.uint64(32) | h & np.uint64(2**32 - 1))
        cell = (both >> np.uint64(32)).astype(np.int64)
        first = np.concatenate([[True], cell[1:] != cell[:-1]]) & (cells[cell] == _EMPTY)
        cells[cell[first]] = np.uint64(i) << np.uint64(32) | both[first] & np.uint64(2**32 - 1)
        open_rows = (cells.reshape(rows, size) == _EMPTY).any(1)
        more = open_rows[row]
        row, key = row[more], key[more]
    return cells.reshape(rows, size)


def sketches(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Per row: set size, a 128-bit fingerprint of the set, band keys, and one byte of each coordinate."""

    def run(batches):
        for batch in slices(batches, "text"):
            rows = batch.num_rows
            row, key, _ = shingles(batch.column("text"), size)
            n = np.bincount(row, minlength=rows)
            prints = np.zeros((2, rows), np.uint64)
            for p, salt in zip(prints, (17, 91)):
                np.add.at(p, row, mix(key ^ np.uint64(salt)))
            cells = sketch(row, key, rows)
            band = np.zeros((rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for j in range(WIDTH):
                band = mix(band * np.uint64(31) + cells.reshape(rows, BANDS, WIDTH)[:, :, j])
            marks = (mix(cells) >> np.uint64(56)).astype(np.uint8)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BANDS), pa.array(band.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), lists, pa.array([m.tobytes() for m in marks], pa.binary())],
                names=["doc_id", "n_shingles", "print1", "print2", "bands", "marks"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_bytes(text).alias("text")).mapInArrow(run, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, marks binary")


def _alike(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold; sketches rule out most others first."""
    side = lambda x: classes.select(F.col("label").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("marks").alias(f"marks_{x}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    least = BANDS * WIDTH * (percent / 100 - 0.17)  # five standard deviations below the threshold

    def by_sketch(batches):
        for batch in batches:
            if batch.num_rows:
                marks = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("marks_a", "marks_b")]
                yield batch.select(["a", "b"]).filter(pa.array((marks[0] == marks[1]).sum(1) >= least))

    def by_sets(batches):
        for batch in slices(batches, "text_a", 1 << 19):
            n, identities = [], []
            for c in ("text_a", "text_b"):
                row, _, identity = shingles(batch.column(c), size)
                n.append(np.bincount(row, minlength=batch.num_rows))
                identities.append((row, identity))
            (row, one), (_, two) = identities
            common = np.bincount(row[np.isin(one, two, assume_unique=True)], minlength=batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (n[0] + n[1] - common)))

    near = cut_lineage(near.select("a", "b", "marks_a", "marks_b").mapInArrow(by_sketch, "a long, b long"))
    # Only texts that a pair names are shuffled.
    named = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(small(named), "doc_id", "left_semi")
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return near.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(by_sets, "a long, b long")


def _possible(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (a, b) of classes with different roots that can reach the threshold.

    Two sets of n and m shingles need ``percent * (n + m) / (100 + percent)``
    common ones. With shingles ordered alike in all sets, the first common one
    then stands early in both. Rare shingles come first, so few sets meet there.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            row, key, _ = shingles(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(row)), pa.array(key.view(np.int64))], names=["label", "key"])

    held = texts.withColumnRenamed("doc_id", "label").join(classes, "label", "left_semi").select("label", "text")
    held = cut_lineage(held.mapInArrow(run, "label long, key long"))
    often = held.groupBy("key").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("often", "key"))
    least = lambda n, m: F.ceil(percent * (F.col(n) + F.col(m)) / (100 + percent) - 1e-9)
    early = held.join(often, "key").withColumn("at", place).where("often > 1").join(classes, "label")
    early = cut_lineage(early.where(F.col("at") <= F.col("n_shingles") - F.ceil(percent * F.col("n_shingles") / 100 - 1e-9) + 1))

    # The smaller set of a pair is dealt over parts of a frequent shingle, the larger one visits them all.
    parts = F.ceil(F.col("often") / PART_ROWS).cast("int")
    x = early.where(F.col("at") <= F.col("n_shingles") - least("n_shingles", "n_shingles") + 1)
    x = x.select("key", F.pmod(F.xxhash64("label"), parts).cast("int").alias("part"), *(F.col(c).alias(f"{c}_x") for c in ("label", "root", "n_shingles", "at")))
    y = early.select("key", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), *(F.col(c).alias(f"{c}_y") for c in ("label", "root", "n_shingles", "at")))
    needed = least("n_shingles_x", "n_shingles_y")
    smaller = F.struct("n_shingles_x", "label_x") < F.struct("n_shingles_y", "label_y")
    reach = (F.col("at_x") <= F.col("n_shingles_x") - needed + 1) & (F.col("at_y") <= F.col("n_shingles_y") - needed + 1)
    met = x.join(y, ["key", "part"]).where("root_x <> root_y").where(smaller & reach)
    # Up to the last common shingle seen all are counted; behind it no more can be common than are left.
    left = F.least(F.col("n_shingles_x") - F.max("at_x"), F.col("n_shingles_y") - F.max("at_y"))
    pairs = met.groupBy("label_x", "label_y", "n_shingles_x", "n_shingles_y").agg((F.count("*") + left).alias("most")).where(F.col("most") >= needed)
    return pairs.select(F.greatest("label_x", "label_y").alias("a"), F.least("label_x", "label_y").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """Columns ``label`` and ``root`` (smallest label reachable) for every linked label."""
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        # Every label and its larger neighbours move to the smallest label around it, then the same among smaller ones.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        lower = links.join(low, "a")
        links = cut_lineage(lower.select("a", F.col("m").alias("b")).unionAll(lower.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("label"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("label"), F.col("b").alias("root"))).distinct()


def groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` (it is that id)."""
    made = cut_lineage(sketches(docs, shingle_words, text).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SHARES)).cast("int")))
    sets = ["print1", "print2", "n_shingles"]
    usable = made.where("doc_id is not null and n_shingles > 0")
    # The copies of a text are dealt over shares, each of which gets its own row with the label.
    shares = usable.groupBy(*sets, "share").agg(F.min("doc_id").alias("label"))
    shares = cut_lineage(shares.drop("label").join(shares.groupBy(*sets).agg(F.min("label").alias("label")), sets))
    repeats = _repeats(usable)
    # An id that stands on different texts ties their classes together.
    ties = made.sparkSession.createDataFrame([], "a long, b long")
    if repeats:
        ties = usable.join(shares, [*sets, "share"]).groupBy("doc_id").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b").select("a", "b")
    labels = shares.select("label").distinct()
    classes = usable.join(labels, usable.doc_id == labels.label, "left_semi").withColumnRenamed("doc_id", "label").dropDuplicates(["label"])
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes(text).alias("text")).join(labels, F.col("doc_id") == F.col("label"), "left_semi").dropDuplicates(["doc_id"]) if repeats else docs.select(F.col("doc_id").cast("long"), text_bytes(text).alias("text"))

    fits = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)
    buckets = classes.select("label", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min(F.struct("label", "n_shingles")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    crowded = cut_lineage(buckets.join(shared, "band").select("band", "label", "n_shingles", F.col("leader.label").alias("low"), F.col("leader.n_shingles").alias("n_low"), "n"))
    leaders = crowded.where((F.col("label") != F.col("low")) & fits("n_shingles", "n_low")).groupBy(F.col("label").alias("a"), F.col("low").alias("b")).count()
    likeliest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    first = cut_lineage(leaders.withColumn("place", likeliest).where(F.col("place") <= FIRST_LEADERS).select("a", "b"))
    links = cut_lineage(_alike(first, classes, texts, shingle_words, percent).unionAll(ties))

    grouped = crowded.join(connected(links), "label", "left").withColumn("root", F.coalesce("root", "label"))
    split = grouped.groupBy("band").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 <> r2").select("band")
    grouped = cut_lineage(grouped.join(split, "band").select("band", "label", "n_shingles", "root", "n"))
    few = grouped.where(F.col("n") <= SMALL_BUCKET)
    pairs = few.alias("x").join(few.alias("y"), "band").where("x.root <> y.root and x.label > y.label").where(fits("x.n_shingles", "y.n_shingles")).select(F.col("x.label").alias("a"), F.col("y.label").alias("b"))
    large = grouped.where(F.col("n") > SMALL_BUCKET).select("label", "n_shingles", "root").distinct()
    others = _possible(large, texts, shingle_words, percent)
    tested = pairs.unionAll(others).distinct().join(first, ["a", "b"], "left_anti")
    links = links.unionAll(_alike(tested, classes, texts, shingle_words, percent))

    rooted = shares.join(connected(links), "label", "left").select(*sets, "share", F.coalesce("root", "label").alias("component_id"))
    out = made.select("doc_id", *sets, "share").join(rooted, [*sets, "share"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _repeats(rows: DataFrame) -> bool:
    """Whether an id occurs more than once."""
    return bool(rows.groupBy("doc_id").count().where("count > 1").limit(1).count())
