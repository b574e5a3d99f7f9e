"""RFM segmentation: recency, frequency and monetary scores and segments.

Scores are quintiles 1-5 with exact arithmetic. With ``x`` the n sorted values
of a metric (0-based) and ``j(k) = floor((n-1)k/5)``:

* ``bin(v) = 1 + #{k in 1..4 : v > x[j(k)]}``; ``r_score = 6 - bin(recency)``
  and ``m_score = bin(monetary)``;
* frequency is ranked on (frequency, customer_id): with ``i`` the 0-based
  rank, ``f_score = max(1, floor((5i + n - 2) / (n - 1)))``, so a customer's
  score only depends on which of four threshold keys it reaches;
* edge ``k`` is ``x[j] + ((n-1)k mod 5)/5 x (x[j+1] - x[j])``; if two recency
  edges or two monetary edges are equal, or n = 1, every score is 3.

The needed order statistics come from :func:`values_at_ranks`, so no global
sort or single-task window is involved, and the same code scores every
market at once when ``groups`` is ``["country"]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ranking import composite_surrogate, small_side, values_at_ranks
from tillroll.functions import ratio
from tillroll.operators.customers import RFM_METRICS_SQL
from tillroll.operators.prepare import VALID_LINES_SQL
from tillroll.schema import SUM_TYPE
from tillroll.workspace import cut_lineage

SEGMENTS = ("Champions", "Loyal", "New", "At Risk", "Lost", "Others")


def rfm_metrics(customers: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """customer_id, recency, frequency and monetary from the customer aggregate."""
    return customers.select(*groups, "customer_id", "recency", "frequency", "monetary")


def _edge_ranks(n: int) -> dict[str, int]:
    """The order statistics the edges need: x[0], x[j(k)] and x[j(k) + 1], x[n-1]."""
    ranks = {"k0": 0, "k5": n - 1}
    for k in range(1, 5):
        j = (n - 1) * k // 5
        ranks[f"k{k}a"] = j
        ranks[f"k{k}b"] = j + 1
    return ranks


EDGE_FRACTIONS = {"k0": 0.0, "k5": 1.0, **{f"k{k}{s}": k / 5 for k in range(1, 5) for s in "ab"}}


def _five_edges(n: int, x) -> list:
    """Five times each edge k = 0..5, exactly (ints or Decimals)."""
    edges = [5 * x("k0")]
    for k in range(1, 5):
        m = (n - 1) * k % 5
        lo = x(f"k{k}a")
        hi = x(f"k{k}b") if m else lo
        edges.append(5 * lo + m * (hi - lo))
    edges.append(5 * x("k5"))
    return edges


def _f_thresholds(n: int) -> dict[str, int]:
    """f_score >= s exactly when the rank i >= t_s = ceil((s(n-1) - n + 2) / 5)."""
    return {f"s{s}": -(-(s * (n - 1) - n + 2) // 5) for s in range(2, 6)}


def _score_parameters(cust: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group: the quintile cut values, the f-score keys and the fallback flag."""
    rec = values_at_ranks(cust, ["recency"], F.col("recency").cast("double"), _edge_ranks, EDGE_FRACTIONS, groups)
    mon = values_at_ranks(cust, ["monetary"], F.col("monetary").cast("double"), _edge_ranks, EDGE_FRACTIONS, groups)
    freq = values_at_ranks(
        cust,
        ["frequency", "customer_id"],
        composite_surrogate(F.col("frequency"), F.col("customer_id")),
        lambda n: {tag: t for tag, t in _f_thresholds(n).items() if 0 <= t < n},
        {f"s{s}": (s - 1) / 5 for s in range(2, 6)},
        groups,
    )
    rows = []
    for g, n in rec.sizes.items():
        if n == 0:
            continue
        def r(tag, g=g):
            return rec.get(g, tag)[0]

        def m(tag, g=g):
            return mon.get(g, tag)[0]

        r_edges, m_edges = _five_edges(n, r), _five_edges(n, m)
        fallback = n == 1 or len(set(r_edges)) < 6 or len(set(m_edges)) < 6
        thresholds = _f_thresholds(n)
        keys = []
        for s in range(2, 6):
            key = freq.get(g, f"s{s}")
            keys += [thresholds[f"s{s}"], *(key if key is not None else (None, None))]
        rows.append(
            (*g, n, fallback, *[r(f"k{k}a") for k in range(1, 5)], *[m(f"k{k}a") for k in range(1, 5)], *keys)
        )
    schema = T.StructType(
        [T.StructField(c, cust.schema[c].dataType) for c in groups]
        + [T.StructField("_n", T.LongType()), T.StructField("_fallback", T.BooleanType())]
        + [T.StructField(f"recency_x{k}", T.LongType()) for k in range(1, 5)]
        + [T.StructField(f"monetary_x{k}", cust.schema["monetary"].dataType) for k in range(1, 5)]
        + [
            f
            for s in range(2, 6)
            for f in (
                T.StructField(f"t{s}", T.LongType()),
                T.StructField(f"f{s}", T.LongType()),
                T.StructField(f"c{s}", T.LongType()),
            )
        ]
    )
    return small_side(cust.sparkSession.createDataFrame(rows, schema), len(rows))


def rfm_scores(customers: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """rfm_metrics plus r_score, f_score and m_score (INT 1-5), with the all-threes fallback."""
    groups = list(groups)
    # Scoring reads the per-customer table several times (three rank searches of
    # two passes each, then the scoring itself): materialise it once.
    cust = cut_lineage(rfm_metrics(customers, groups))
    params = _score_parameters(cust, groups)
    # One row per group, marked for broadcast by its size.
    scored = cust.join(params, groups) if groups else cust.crossJoin(params)

    def bin_of(metric: str) -> Column:
        b = F.lit(1)
        for k in range(1, 5):
            b = b + F.when(F.col(metric) > F.col(f"{metric}_x{k}"), 1).otherwise(0)
        return b

    key = F.struct("frequency", "customer_id")
    f_score = F.lit(1)
    for s in range(2, 6):
        reached = (F.col(f"t{s}") <= 0) | (
            (F.col(f"t{s}") < F.col("_n")) & (key >= F.struct(F.col(f"f{s}"), F.col(f"c{s}")))
        )
        f_score = f_score + F.when(reached, 1).otherwise(0)

    three = F.lit(3)
    fallback = F.col("_fallback")
    return scored.select(
        *groups,
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.when(fallback, three).otherwise(6 - bin_of("recency")).cast("int").alias("r_score"),
        F.when(fallback, three).otherwise(f_score).cast("int").alias("f_score"),
        F.when(fallback, three).otherwise(bin_of("monetary")).cast("int").alias("m_score"),
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """The first matching segment rule, in order."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
        .when((r >= 4) & (f <= 2), "New")
        .when((r <= 2) & (m >= 4), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .otherwise("Others")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores plus the customer's segment."""
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_stats(segments: DataFrame) -> DataFrame:
    """Customers, revenue and their shares per segment that occurs (six rows at most)."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(SUM_TYPE).alias("revenue")
    )
    totals = segments.agg(F.count(F.lit(1)).alias("_c"), F.sum("monetary").alias("_m"))
    return per.crossJoin(F.broadcast(totals)).select(
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        "revenue",
        ratio(F.col("customers"), F.col("_c")).alias("customer_share"),
        ratio(F.col("revenue"), F.col("_m")).alias("revenue_share"),
    )


def rfm_insights(stats: DataFrame, champions_share_floor: float = 0.3) -> DataFrame:
    """Champions' size and revenue share, At Risk size and value, Lost share, and a style.

    One row, none when there are no customers; an absent segment counts 0.
    """

    def of(segment: str, col: str):
        return F.max(F.when(F.col("segment") == segment, F.col(col)))

    agg = stats.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(of("Champions", "customers"), F.lit(0)).cast("bigint").alias("champions_customers"),
        F.coalesce(of("Champions", "revenue_share"), F.lit(0.0)).alias("champions_revenue_share"),
        F.coalesce(of("At Risk", "customers"), F.lit(0)).cast("bigint").alias("at_risk_customers"),
        F.coalesce(of("At Risk", "revenue"), F.lit(0)).cast(SUM_TYPE).alias("at_risk_revenue"),
        F.coalesce(of("Lost", "customer_share"), F.lit(0.0)).alias("lost_customer_share"),
    )
    style = F.when(
        (F.col("at_risk_customers") > 0) & (F.col("champions_revenue_share") < champions_share_floor),
        "warning",
    ).otherwise("info")
    return agg.filter(F.col("_rows") > 0).select(
        "champions_customers",
        "champions_revenue_share",
        "at_risk_customers",
        "at_risk_revenue",
        "lost_customer_share",
        style.alias("style"),
    )


# Reference SQL (DuckDB dialect) over ``invoice_lines``, full date range.

RFM_SCORES_SQL = f"""
WITH c AS ({RFM_METRICS_SQL}),
n AS (SELECT count(*) AS n FROM c),
rr AS (SELECT recency AS x, row_number() OVER (ORDER BY recency) - 1 AS i FROM c),
mm AS (SELECT monetary AS x, row_number() OVER (ORDER BY monetary) - 1 AS i FROM c),
fr AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) - 1 AS i FROM c),
ks AS (SELECT unnest([0, 1, 2, 3, 4, 5]) AS k),
re AS (SELECT k, a.x AS xj, 5 * a.x + ((n - 1) * k % 5) * (coalesce(b.x, a.x) - a.x) AS e5
       FROM ks CROSS JOIN n JOIN rr a ON a.i = (n - 1) * k // 5 LEFT JOIN rr b ON b.i = (n - 1) * k // 5 + 1),
me AS (SELECT k, a.x AS xj, 5 * a.x + ((n - 1) * k % 5) * (coalesce(b.x, a.x) - a.x) AS e5
       FROM ks CROSS JOIN n JOIN mm a ON a.i = (n - 1) * k // 5 LEFT JOIN mm b ON b.i = (n - 1) * k // 5 + 1),
fb AS (SELECT (SELECT n FROM n) = 1
              OR (SELECT count(DISTINCT e5) FROM re) < 6
              OR (SELECT count(DISTINCT e5) FROM me) < 6 AS fallback)
SELECT c.customer_id, c.recency, c.frequency, c.monetary,
       CAST(CASE WHEN fb.fallback THEN 3
            ELSE 6 - (1 + (SELECT count(*) FROM re WHERE re.k BETWEEN 1 AND 4 AND c.recency > re.xj)) END AS INTEGER)
         AS r_score,
       CAST(CASE WHEN fb.fallback THEN 3
            ELSE greatest(1, (5 * fr.i + n.n - 2) // (n.n - 1)) END AS INTEGER) AS f_score,
       CAST(CASE WHEN fb.fallback THEN 3
            ELSE 1 + (SELECT count(*) FROM me WHERE me.k BETWEEN 1 AND 4 AND c.monetary > me.xj) END AS INTEGER)
         AS m_score
FROM c JOIN fr ON c.customer_id = fr.customer_id CROSS JOIN n CROSS JOIN fb
"""

_SEGMENT_CASE = """
CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
     WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
     WHEN r_score >= 4 AND f_score <= 2 THEN 'New'
     WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk'
     WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
     ELSE 'Others' END
"""

RFM_SEGMENTS_SQL = f"SELECT *, {_SEGMENT_CASE} AS segment FROM ({RFM_SCORES_SQL})"

SEGMENT_STATS_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL})
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,4)) AS revenue,
       count(*) / (SELECT count(*) FROM s)::DOUBLE AS customer_share,
       CAST(sum(monetary) AS DOUBLE) / (SELECT CAST(sum(monetary) AS DOUBLE) FROM s) AS revenue_share
FROM s GROUP BY segment
"""

RFM_INSIGHTS_SQL = f"""
WITH st AS ({SEGMENT_STATS_SQL})
SELECT CAST(coalesce(max(customers) FILTER (WHERE segment = 'Champions'), 0) AS BIGINT) AS champions_customers,
       coalesce(max(revenue_share) FILTER (WHERE segment = 'Champions'), 0.0) AS champions_revenue_share,
       CAST(coalesce(max(customers) FILTER (WHERE segment = 'At Risk'), 0) AS BIGINT) AS at_risk_customers,
       CAST(coalesce(max(revenue) FILTER (WHERE segment = 'At Risk'), 0) AS DECIMAL(38,4)) AS at_risk_revenue,
       coalesce(max(customer_share) FILTER (WHERE segment = 'Lost'), 0.0) AS lost_customer_share,
       CASE WHEN coalesce(max(customers) FILTER (WHERE segment = 'At Risk'), 0) > 0
             AND coalesce(max(revenue_share) FILTER (WHERE segment = 'Champions'), 0.0) < 0.3
            THEN 'warning' ELSE 'info' END AS style
FROM st HAVING count(*) > 0
"""

RFM_SEGMENTS_BY_COUNTRY_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM v),
c AS (SELECT country, customer_id,
             (epoch_us(max(snapshot)) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
             count(DISTINCT invoice_no) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,4)) AS monetary
      FROM v, snap WHERE invoice_date IS NOT NULL AND country IS NOT NULL GROUP BY country, customer_id),
n AS (SELECT country, count(*) AS n FROM c GROUP BY country),
rr AS (SELECT country, recency AS x, row_number() OVER (PARTITION BY country ORDER BY recency) - 1 AS i FROM c),
mm AS (SELECT country, monetary AS x, row_number() OVER (PARTITION BY country ORDER BY monetary) - 1 AS i FROM c),
fr AS (SELECT country, customer_id,
              row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) - 1 AS i FROM c),
ks AS (SELECT unnest([0, 1, 2, 3, 4, 5]) AS k),
re AS (SELECT n.country, k, a.x AS xj, 5 * a.x + ((n - 1) * k % 5) * (coalesce(b.x, a.x) - a.x) AS e5
       FROM n CROSS JOIN ks JOIN rr a ON a.country = n.country AND a.i = (n - 1) * k // 5
       LEFT JOIN rr b ON b.country = n.country AND b.i = (n - 1) * k // 5 + 1),
me AS (SELECT n.country, k, a.x AS xj, 5 * a.x + ((n - 1) * k % 5) * (coalesce(b.x, a.x) - a.x) AS e5
       FROM n CROSS JOIN ks JOIN mm a ON a.country = n.country AND a.i = (n - 1) * k // 5
       LEFT JOIN mm b ON b.country = n.country AND b.i = (n - 1) * k // 5 + 1),
fb AS (SELECT n.country, n.n, n.n = 1
              OR (SELECT count(DISTINCT e5) FROM re WHERE re.country = n.country) < 6
              OR (SELECT count(DISTINCT e5) FROM me WHERE me.country = n.country) < 6 AS fallback
       FROM n),
scored AS (
  SELECT c.country, c.customer_id, c.recency, c.frequency, c.monetary,
         CAST(CASE WHEN fb.fallback THEN 3 ELSE 6 - (1 + (SELECT count(*) FROM re WHERE re.country = c.country
              AND re.k BETWEEN 1 AND 4 AND c.recency > re.xj)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN fb.fallback THEN 3 ELSE greatest(1, (5 * fr.i + fb.n - 2) // (fb.n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN fb.fallback THEN 3 ELSE 1 + (SELECT count(*) FROM me WHERE me.country = c.country
              AND me.k BETWEEN 1 AND 4 AND c.monetary > me.xj) END AS INTEGER) AS m_score
  FROM c JOIN fr ON c.country = fr.country AND c.customer_id = fr.customer_id JOIN fb ON fb.country = c.country)
SELECT *, {_SEGMENT_CASE} AS segment FROM scored
"""
