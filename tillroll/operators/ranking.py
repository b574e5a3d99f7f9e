"""Exact order statistics without a global sort.

A median, quintile edges, rank thresholds or a stratified split need the
value at a given 0-based rank. ``row_number()`` over an unpartitioned window
or the exact ``percentile`` aggregate would funnel every row through one task,
so instead, per group:

1. one pass computes the group size and ``percentile_approx`` (mergeable
   Greenwald-Khanna sketches) at a narrow band around each target's nominal
   fraction: a bracket [lo, hi] that should hold the target rank;
   Groups of up to ``WHOLE_GROUP`` rows need no bracket: all their rows are inside;
2. a second pass keeps, per target, the rows below the bracket (reduced to one
   count by partial aggregation) and the rows inside it grouped by value;
   a window partitioned by (group, target) over those few rows finds the
   value whose running count covers the rank;
3. a target whose bracket missed (the rank lies outside the counted range) is
   run again over its whole group, so the answer is always exact.

Only the per-group sizes, the brackets and the found values, a few rows per
group, reach the driver. The ordering key may be several columns; the
``surrogate`` is a double that never decreases along that order and only
places the brackets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

DEFAULT_ACCURACY = 10000
# Groups up to this size are ranked whole. In larger ones a bracket is wider than the sketch's error by several ranks.
WHOLE_GROUP = 20_000
# Largest small table (rows) sent to every task; beyond it the join shuffles instead.
BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within ``BROADCAST_ROWS``."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def composite_surrogate(major: Column, minor: Column) -> Column:
    """A double that never decreases along (major, minor) for bigint columns.

    Exact as DECIMAL(38,0): major x 2^64 + (minor + 2^63), then one rounding to
    double, which keeps the order (possibly merging neighbours).
    """
    exact = major.cast("decimal(38,0)") * F.lit(str(2**64)).cast("decimal(38,0)") + (
        minor.cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    )
    return exact.cast("double")


@dataclass
class RankValues:
    """Per group: its size and, per target tag, the rank and the order values found there."""

    sizes: dict[tuple, int] = field(default_factory=dict)
    values: dict[tuple, dict[str, tuple[int, tuple]]] = field(default_factory=dict)

    def get(self, group: tuple, tag: str):
        """The order values at ``tag``'s rank in ``group`` (None when the rank is out of range)."""
        found = self.values.get(group, {}).get(tag)
        return None if found is None else found[1]


def values_at_ranks(
    rows: DataFrame,
    order: Sequence[str],
    surrogate: Column,
    ranks: Callable[[int], Mapping[str, int]],
    fractions: Mapping[str, float],
    groups: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> RankValues:
    """Exact ``order`` values at the ranks ``ranks(n)`` of every group of size n.

    ``fractions[tag]`` is the target's nominal rank / (n - 1); it only places
    the bracket. Ranks outside 0..n-1 are skipped. Rows whose surrogate is null
    take no part.
    """
    spark = rows.sparkSession
    groups, order, tags = list(groups), list(order), list(fractions)
    keyed = rows.select(*groups, *order, surrogate.cast("double").alias("_s")).filter(F.col("_s").isNotNull())

    width = 4.0 / accuracy
    pcts: list[float] = []
    for tag in tags:
        f = min(max(float(fractions[tag]), 0.0), 1.0)
        pcts += [max(0.0, f - width), min(1.0, f + width)]
    approx = keyed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_s", pcts, accuracy).alias("_q")
    )

    result = RankValues()
    targets = []
    for row in approx.collect():
        g = tuple(row[c] for c in groups)
        n = int(row["_n"])
        result.sizes[g] = n
        if n == 0:
            continue
        wanted = ranks(n)
        for i, tag in enumerate(tags):
            if tag not in wanted or not 0 <= wanted[tag] < n:
                continue
            lo = None if n <= WHOLE_GROUP or pcts[2 * i] <= 0.0 else row["_q"][2 * i]
            hi = None if n <= WHOLE_GROUP or pcts[2 * i + 1] >= 1.0 else row["_q"][2 * i + 1]
            targets.append((*g, tag, int(wanted[tag]), lo, hi))

    group_fields = [rows.schema[c] for c in groups]
    bound_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in group_fields]
        + [
            T.StructField("tag", T.StringType()),
            T.StructField("rank", T.LongType()),
            T.StructField("_lo", T.DoubleType()),
            T.StructField("_hi", T.DoubleType()),
        ]
    )

    for attempt in range(12):
        if not targets:
            break
        bounds = small_side(spark.createDataFrame(targets, bound_schema), len(targets))
        found, checks = _search(keyed, bounds, groups, order)
        failed = []
        by_key = {(tuple(r[c] for c in groups), r["tag"]): r for r in checks}
        hits = {(tuple(r[c] for c in groups), r["tag"]): r for r in found}
        for t in targets:
            g, tag, rank = tuple(t[: len(groups)]), t[len(groups)], t[len(groups) + 1]
            check = by_key.get((g, tag))
            below = check["_below"] if check else 0
            inside = check["_inside"] if check else 0
            if below <= rank < below + inside and (g, tag) in hits:
                result.values.setdefault(g, {})[tag] = (rank, tuple(hits[(g, tag)][c] for c in order))
            else:
                lo, hi = t[-2:]
                if attempt < 10 and lo is not None and hi is not None:
                    # The rank lies beyond one end: look there, further out on every attempt.
                    reach = max(hi - lo, abs(lo) * 1e-6, 1e-6) * 8 ** (attempt + 1)
                    lo, hi = (lo - reach, lo) if rank < below else (hi, hi + reach)
                else:
                    lo, hi = None, None
                failed.append((*g, tag, rank, lo, hi))
        targets = failed
    if targets:
        raise RuntimeError("order statistics did not converge")
    return result


def _search(keyed: DataFrame, bounds: DataFrame, groups, order):
    """One pass: count rows below each bracket and rank the rows inside it."""
    # ``bounds`` has one row per (group, target); the caller marks it for broadcast by its size.
    joined = keyed.join(bounds, groups) if groups else keyed.crossJoin(bounds)
    below = F.col("_lo").isNotNull() & (F.col("_s") < F.col("_lo"))
    inside = (F.col("_lo").isNull() | (F.col("_s") >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col("_s") <= F.col("_hi"))
    )
    pos = F.when(below, F.lit(0)).when(inside, F.lit(1))
    tagged = joined.select(
        *groups,
        "tag",
        "rank",
        pos.alias("_pos"),
        *[F.when(inside & ~below, F.col(c)).alias(c) for c in order],
    ).filter(F.col("_pos").isNotNull())
    counted = tagged.groupBy(*groups, "tag", "rank", "_pos", *order).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(*groups, "tag")
    running = part.orderBy("_pos", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (
        counted.withColumn("_below", F.sum(F.when(F.col("_pos") == 0, F.col("_c")).otherwise(0)).over(part))
        .withColumn("_inside", F.sum(F.when(F.col("_pos") == 1, F.col("_c")).otherwise(0)).over(part))
        .withColumn("_cum", F.sum(F.when(F.col("_pos") == 1, F.col("_c")).otherwise(0)).over(running))
    )
    offset = F.col("rank") - F.col("_below")
    hit = (F.col("_pos") == 1) & (F.col("_cum") - F.col("_c") <= offset) & (offset < F.col("_cum"))
    first = F.row_number().over(part.orderBy("_pos", *order)) == 1
    # At most two rows per (group, target) reach the driver: the hit and the first row.
    picked = scored.select("*", hit.alias("_hit"), first.alias("_first")).filter(F.col("_hit") | F.col("_first"))
    rows = picked.select(*groups, "tag", "_below", "_inside", "_hit", *order).collect()
    found = [r for r in rows if r["_hit"]]
    return found, rows
