"""Market basket analysis: products bought together on one invoice.

Items are product descriptions, counted once per invoice. Only the ``top_n``
most popular descriptions take part, so a basket holds at most ``top_n``
items and at most top_n x (top_n - 1) / 2 pairs exist: the candidate tables
are bounded by the parameter, never by the data, which is what allows
broadcasting them. With ``groups=["country"]`` every market gets its own
popular products, baskets and pair ranking in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import pct
from tillroll.operators.prepare import SALES_SQL
from tillroll.workspace import stored

DENSE = 4096
PAIRS_AT_ONCE = 1 << 22


def _named_lines(sales: DataFrame, groups: list[str]) -> DataFrame:
    df = sales.filter(F.col("description").isNotNull() & F.col("invoice_no").isNotNull())
    if groups:
        df = df.filter(F.col("country").isNotNull())
    return df


def _top(df: DataFrame, groups: list[str], order, n: int) -> DataFrame:
    """First ``n`` rows in ``order``, per group (the inputs are small per-group tables)."""
    if not groups:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def popular_products(sales: DataFrame, top_n: int = 40, groups: Sequence[str] = ()) -> DataFrame:
    """The ``top_n`` descriptions on the most distinct invoices (ties by description).

    Few lines repeat a product of their invoice, so lines are dealt out by
    invoice first: a scan task would hold nearly all of its own to find them.
    """
    groups = list(groups)
    same = Window.partitionBy(*groups, "invoice_no", "description").orderBy("description")
    per = (
        _named_lines(sales, groups)
        .select(*groups, "description", "invoice_no")
        .repartition("invoice_no")
        .withColumn("_again", F.lag(F.lit(True)).over(same))
        .filter(F.col("_again").isNull())
        .groupBy(*groups, "description")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return _top(per, groups, [F.col("orders").desc(), F.col("description")], top_n)


def baskets(sales: DataFrame, top_n: int = 40, groups: Sequence[str] = ()) -> DataFrame:
    """Per invoice, the sorted set of popular descriptions on it (one-item baskets stay)."""
    groups = list(groups)
    popular = popular_products(sales, top_n, groups).select(*groups, "description")
    # ``popular`` holds at most top_n rows per group, a bound set by the parameter.
    picked = _named_lines(sales, groups).join(F.broadcast(popular), [*groups, "description"], "left_semi")
    return picked.groupBy(*groups, "invoice_no").agg(
        F.sort_array(F.collect_set("description")).alias("items")
    )


def _pairs_of_items() -> F.Column:
    """All (a, b) with a before b in the sorted ``items`` array."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("items") - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice("items", i + 1, F.size("items")),
                lambda b: F.struct(F.element_at("items", i).alias("a"), b.alias("b")),
            ),
        )
    )


def _pair_table(basket_df: DataFrame, groups: list[str]) -> DataFrame:
    exploded = basket_df.filter(F.size("items") >= 2).select(
        *groups, "invoice_no", F.explode(_pairs_of_items()).alias("_p")
    )
    return exploded.groupBy(*groups, F.col("_p.a").alias("product_a"), F.col("_p.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("pair_count"), F.min("invoice_no").alias("_first_invoice")
    )


def pair_counts(basket_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Baskets holding each unordered pair of items, product_a < product_b."""
    return _pair_table(basket_df, list(groups)).select(*groups, "product_a", "product_b", "pair_count")


def _pair_order() -> list[F.Column]:
    return [F.col("pair_count").desc(), F.col("_first_invoice"), F.col("product_a"), F.col("product_b")]


def _ranked_pairs(sales: DataFrame, top_n: int, min_count: int, limit: int, groups: list[str]) -> DataFrame:
    basket_df = baskets(sales, top_n, groups)
    pairs = _pair_table(basket_df, groups).filter(F.col("pair_count") >= min_count)
    basket_total = basket_df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_baskets"))
    item_counts = (
        basket_df.select(*groups, F.explode("items").alias("product_a"))
        .groupBy(*groups, "product_a")
        .agg(F.count(F.lit(1)).alias("_with_a"))
    )
    # Both tables hold at most top_n rows per group.
    joined = pairs.join(F.broadcast(item_counts), [*groups, "product_a"])
    joined = (
        joined.join(F.broadcast(basket_total), groups) if groups else joined.crossJoin(F.broadcast(basket_total))
    )
    scored = joined.select(
        *groups,
        "product_a",
        "product_b",
        F.col("pair_count").cast("bigint").alias("pair_count"),
        pct(F.col("pair_count"), F.col("_baskets")).alias("support_pct"),
        pct(F.col("pair_count"), F.col("_with_a")).alias("confidence_pct"),
        "_first_invoice",
    )
    return _top(scored, groups, _pair_order(), limit)


def product_pairs(
    sales: DataFrame,
    top_n: int = 40,
    min_count: int = 15,
    limit: int = 20,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Pairs bought together at least ``min_count`` times, with support and A->B confidence.

    Support divides by the baskets holding at least one popular product;
    confidence by the baskets holding product_a. Ordered by pair_count
    descending, then the first invoice holding the pair, product_a, product_b;
    the first ``limit`` pairs (per group).
    """
    groups = list(groups)
    return pair_list(_ranked_pairs(sales, top_n, min_count, limit, groups), groups)


def ranked_pairs(sales: DataFrame, top_n: int = 40, min_count: int = 15, limit: int = 20) -> DataFrame:
    """The pairs that :func:`pair_list` and :func:`bundles` are read from, for jobs that need both."""
    return _ranked_pairs(sales, top_n, min_count, limit, [])


def pair_list(ranked: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Ranked pairs in order."""
    return ranked.orderBy(*groups, *_pair_order()).drop("_first_invoice")


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``id`` < ``id2`` in the sorted lists ``ids``, with the number of lists that hold them.

    Pairs of the first ``DENSE`` ids are added up in one table for the whole task, all others a few million at a time.
    """
    table = np.zeros(DENSE * DENSE, np.int64)

    def rows(codes, n, width):
        for at in range(0, len(codes), 1_000_000):
            part = codes[at : at + 1_000_000]
            yield pa.RecordBatch.from_arrays([pa.array(part // width), pa.array(part % width), pa.array(n[at : at + 1_000_000])], names=["id", "id2", "n"])

    def add(codes):
        first, second = codes >> 32, codes & 0xFFFFFFFF
        dense = second < DENSE  # the larger of both
        table[:] += np.bincount(first[dense] * DENSE + second[dense], minlength=len(table))
        yield from rows(*np.unique(codes[~dense], return_counts=True), 1 << 32)

    held, size = [], 0
    for batch in batches:
        lists = batch.column("ids")
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        end = np.repeat(np.cumsum(lengths), lengths)
        at, step = np.arange(len(ids)), 1
        while len(at := at[at + step < end[at]]):
            held.append(ids[at] << 32 | ids[at + step])
            size, step = size + len(at), step + 1
            if size >= PAIRS_AT_ONCE:
                yield from add(np.concatenate(held))
                held, size = [], 0
    if held:
        yield from add(np.concatenate(held))
    found = np.flatnonzero(table)
    yield from rows(found, table[found], DENSE)


def product_pairs_lift(sales: DataFrame, min_count: int = 15) -> DataFrame:
    """All product pairs on at least ``min_count`` invoices, with support, confidence both ways and lift.

    Every product takes part. One that is on fewer invoices than ``min_count``
    can be in no such pair, so it is left out before pairs are formed. Products
    are numbered from the most frequent one, and each task adds up the pairs of
    its invoices before they are shuffled.
    """
    items = stored(_named_lines(sales, []).select("invoice_no", "description").distinct(), "basket-items")
    counts = items.groupBy("description").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    # One row per product.
    counts = stored(counts.withColumn("id", F.row_number().over(Window.orderBy(F.desc("n"), "description")).cast("bigint") - 1), "basket-products")
    total = items.agg(F.count_distinct("invoice_no").alias("_baskets"))
    held = items.join(counts, "description").groupBy("invoice_no").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = held.select("ids").mapInArrow(_counted_pairs, "id long, id2 long, n long").groupBy("id", "id2").agg(F.sum("n").alias("pair_count"))
    item = F.struct("description", "n")
    named = (
        pairs.filter(F.col("pair_count") >= min_count)
        .join(counts.select("id", item.alias("x")), "id")
        .join(counts.select(F.col("id").alias("id2"), item.alias("y")), "id2")
        .select("pair_count", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .crossJoin(F.broadcast(total))
    )
    count = F.col("pair_count").cast("double")
    return named.select(
        F.col("a.description").alias("product_a"),
        F.col("b.description").alias("product_b"),
        "pair_count",
        pct(F.col("pair_count"), F.col("_baskets")).alias("support_pct"),
        pct(F.col("pair_count"), F.col("a.n")).alias("confidence_ab_pct"),
        pct(F.col("pair_count"), F.col("b.n")).alias("confidence_ba_pct"),
        (count * F.col("_baskets") / (F.col("a.n").cast("double") * F.col("b.n"))).alias("lift"),
    ).orderBy(F.desc("lift"), "product_a", "product_b")


def cross_sell(
    sales: DataFrame,
    n: int = 10,
    width: int = 18,
    top_n: int = 40,
    min_count: int = 15,
    limit: int = 20,
) -> DataFrame:
    """The first ``n`` product pairs ranked 1..n with a short 'A + B' label (rank 1: the bundle).

    A label keeps the first ``width`` characters of each name.
    """
    return bundles(_ranked_pairs(sales, top_n, min_count, limit, []), n, width)


def bundles(ranked: DataFrame, n: int = 10, width: int = 18) -> DataFrame:
    """The first ``n`` of the ranked pairs with their rank and label."""
    ranked = ranked.orderBy(*_pair_order()).limit(n)
    # At most ``n`` rows reach this window.
    w = Window.orderBy(*_pair_order())
    label = F.concat(F.substring("product_a", 1, width), F.lit(" + "), F.substring("product_b", 1, width))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("pair_rank"),
        label.alias("label"),
        "product_a",
        "product_b",
        "pair_count",
        "confidence_pct",
    )


def cross_sell_targets(sales: DataFrame, bundles: DataFrame) -> DataFrame:
    """Customers who bought exactly one product of a bundle, with the one to offer them.

    ``bundles`` are the ranked pairs of :func:`cross_sell` for the same sales. A
    customer counts as having bought a product whatever the invoice.
    """
    products = bundles.select("pair_rank", "product_a", "product_b", F.explode(F.array("product_a", "product_b")).alias("description"))
    # Two rows per bundle; per customer and bundle only two flags are shuffled.
    bought = sales.select("customer_id", "description").join(F.broadcast(products), "description")
    has = lambda product: F.max(F.col("description") == F.col(product))
    flags = bought.groupBy("pair_rank", "customer_id", "product_a", "product_b").agg(has("product_a").alias("a"), has("product_b").alias("b"))
    return flags.where(F.col("a") != F.col("b")).select(
        "pair_rank",
        "customer_id",
        F.when(F.col("a"), F.col("product_a")).otherwise(F.col("product_b")).alias("owned"),
        F.when(F.col("a"), F.col("product_b")).otherwise(F.col("product_a")).alias("offer"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, default parameters.

POPULAR_PRODUCTS_SQL = f"""
SELECT description, count(DISTINCT invoice_no) AS orders
FROM ({SALES_SQL}) WHERE description IS NOT NULL AND invoice_no IS NOT NULL
GROUP BY description ORDER BY orders DESC, description LIMIT 40
"""

_BASKET_ITEMS = f"""
SELECT DISTINCT s.invoice_no, s.description
FROM ({SALES_SQL}) s JOIN ({POPULAR_PRODUCTS_SQL}) p ON s.description = p.description
WHERE s.invoice_no IS NOT NULL
"""

BASKETS_SQL = f"""
SELECT invoice_no, list_sort(list(description)) AS items FROM ({_BASKET_ITEMS}) GROUP BY invoice_no
"""

_PAIRS = f"""
WITH bi AS ({_BASKET_ITEMS})
SELECT a.description AS product_a, b.description AS product_b, count(*) AS pair_count,
       min(a.invoice_no) AS first_invoice
FROM bi a JOIN bi b ON a.invoice_no = b.invoice_no AND a.description < b.description
GROUP BY 1, 2
"""

PAIR_COUNTS_SQL = f"SELECT product_a, product_b, pair_count FROM ({_PAIRS})"

_RANKED_PAIRS = f"""
WITH bi AS ({_BASKET_ITEMS}),
nb AS (SELECT count(DISTINCT invoice_no) AS baskets FROM bi),
na AS (SELECT description, count(*) AS with_a FROM bi GROUP BY description)
SELECT p.product_a, p.product_b, p.pair_count,
       100.0 * p.pair_count / nb.baskets AS support_pct,
       100.0 * p.pair_count / na.with_a AS confidence_pct, p.first_invoice
FROM ({_PAIRS}) p JOIN na ON na.description = p.product_a CROSS JOIN nb
WHERE p.pair_count >= 15
ORDER BY p.pair_count DESC, p.first_invoice, p.product_a, p.product_b LIMIT 20
"""

PRODUCT_PAIRS_SQL = f"""
SELECT product_a, product_b, pair_count, support_pct, confidence_pct FROM ({_RANKED_PAIRS})
"""

CROSS_SELL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, first_invoice, product_a, product_b) AS INTEGER)
         AS pair_rank,
       substring(product_a, 1, 18) || ' + ' || substring(product_b, 1, 18) AS label,
       product_a, product_b, pair_count, confidence_pct
FROM ({_RANKED_PAIRS}) ORDER BY pair_rank LIMIT 10
"""

PRODUCT_PAIRS_LIFT_SQL = f"""
WITH bi AS (SELECT DISTINCT invoice_no, description FROM ({SALES_SQL}) WHERE invoice_no IS NOT NULL AND description IS NOT NULL),
nb AS (SELECT count(DISTINCT invoice_no) AS baskets FROM bi),
ni AS (SELECT description, count(*) AS n FROM bi GROUP BY description),
p AS (SELECT a.description AS product_a, b.description AS product_b, count(*) AS pair_count
      FROM bi a JOIN bi b ON a.invoice_no = b.invoice_no AND a.description < b.description GROUP BY 1, 2 HAVING count(*) >= 15)
SELECT product_a, product_b, pair_count, 100.0 * pair_count / baskets AS support_pct, 100.0 * pair_count / x.n AS confidence_ab_pct,
       100.0 * pair_count / y.n AS confidence_ba_pct, 1.0 * pair_count * baskets / (x.n * y.n) AS lift
FROM p JOIN ni x ON x.description = product_a JOIN ni y ON y.description = product_b CROSS JOIN nb
"""

PRODUCT_PAIRS_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_SQL}) WHERE country IS NOT NULL AND description IS NOT NULL AND invoice_no IS NOT NULL),
pop AS (SELECT country, description FROM (
          SELECT country, description, row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT invoice_no) DESC,
                 description) AS r
          FROM s GROUP BY country, description) WHERE r <= 40),
bi AS (SELECT DISTINCT s.country, s.invoice_no, s.description FROM s JOIN pop USING (country, description)),
nb AS (SELECT country, count(DISTINCT invoice_no) AS baskets FROM bi GROUP BY country),
na AS (SELECT country, description, count(*) AS with_a FROM bi GROUP BY country, description),
pairs AS (SELECT a.country, a.description AS product_a, b.description AS product_b, count(*) AS pair_count,
                 min(a.invoice_no) AS first_invoice
          FROM bi a JOIN bi b ON a.country = b.country AND a.invoice_no = b.invoice_no AND a.description < b.description
          GROUP BY 1, 2, 3),
ranked AS (SELECT p.*, 100.0 * p.pair_count / nb.baskets AS support_pct, 100.0 * p.pair_count / na.with_a AS confidence_pct,
                  row_number() OVER (PARTITION BY p.country ORDER BY p.pair_count DESC, p.first_invoice, p.product_a,
                                     p.product_b) AS r
           FROM pairs p JOIN nb ON nb.country = p.country
           JOIN na ON na.country = p.country AND na.description = p.product_a
           WHERE p.pair_count >= 15)
SELECT country, product_a, product_b, pair_count, support_pct, confidence_pct FROM ranked WHERE r <= 20
"""

CROSS_SELL_TARGETS_SQL = f"""
WITH pairs AS ({CROSS_SELL_SQL}),
bought AS (SELECT DISTINCT customer_id, description FROM ({SALES_SQL})),
held AS (SELECT pair_rank, customer_id, product_a, product_b, bool_or(description = product_a) AS a, bool_or(description = product_b) AS b
         FROM pairs JOIN bought ON description IN (product_a, product_b) GROUP BY ALL)
SELECT pair_rank, customer_id, CASE WHEN a THEN product_a ELSE product_b END AS owned,
       CASE WHEN a THEN product_b ELSE product_a END AS offer
FROM held WHERE a <> b
"""
