"""The sales history, extended night by night.

The first load cleans the whole line table and computes revenue, customers and
orders per market and month. Every later run adds the valid sales of newly
delivered export lines and computes anew only the months they fall in, from all
sales of those months, so a customer or invoice found in both sources counts
once. Files of other months stay as they are, and a run without new lines
changes nothing. The result does not depend on how the files are spread over
runs, nor on their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import month_start
from tillroll.operators import prepare
from tillroll.operators.feed import INGEST_FEED_SQL, accepted_lines, new_lines, rejected_lines, taken_lines, typed_lines
from tillroll.operators.kpi import monthly_kpis_by_country
from tillroll.run_tables import RunTables
from tillroll.schema import CLEAN_SCHEMA, QUARANTINE_SCHEMA, RAW_COLUMNS, SUM_TYPE, TAKEN_SCHEMA
from tillroll.workspace import cut_lineage

_MONTH = T.StructField("invoice_month", T.DateType())
SALES_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, _MONTH])
FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("revenue", SUM_TYPE),
        T.StructField("customers", T.LongType()),
        T.StructField("orders", T.LongType()),
    ]
)


@dataclass(frozen=True)
class SalesHistory:
    """Clean sales, monthly figures and the record of taken export lines below one folder."""

    folder: str

    @property
    def tables(self) -> RunTables:
        names = ("sales", "figures", "quarantine", "taken")
        return RunTables({n: f"{self.folder}/{n}" for n in names}, f"{self.folder}/commits")

    def _add(self, run: str, lines: DataFrame) -> None:
        """Write the valid sales among ``lines``, and the figures of the months they fall in."""
        spark, tables = lines.sparkSession, self.tables
        sales = prepare.filter_sales(prepare.clean_sales(lines)).withColumn("invoice_month", month_start("invoice_date"))
        tables.write(run, "sales", sales.repartitionByRange("invoice_date"), "invoice_month")
        every = tables.read(spark, "sales", SALES_SCHEMA, unfinished=run)
        # A few hundred months at most.
        months = [r[0] for r in every.where(F.col("run") == run).select("invoice_month").distinct().collect()]
        touched = every.where(F.col("invoice_month").isin(months))
        tables.write(run, "figures", monthly_kpis_by_country(touched).repartitionByRange("year_month", "country"), "year_month")

    def load(self, raw: DataFrame) -> None:
        """Begin the history with the raw line table; a history that has begun stays as it is."""
        spark, tables = raw.sparkSession, self.tables
        if tables.runs(spark).isEmpty():
            run = tables.new_run(spark)
            self._add(run, raw)
            tables.commit(spark, run)

    def extend(self, feed: DataFrame) -> None:
        """Add the lines of ``feed`` that have not been taken before."""
        spark, tables = feed.sparkSession, self.tables
        typed = cut_lineage(typed_lines(new_lines(feed, tables.read(spark, "taken", TAKEN_SCHEMA))))
        if typed.isEmpty():
            return
        run = tables.new_run(spark)
        self._add(run, accepted_lines(typed).select(*RAW_COLUMNS))
        tables.write(run, "quarantine", rejected_lines(typed))
        tables.write(run, "taken", taken_lines(typed).repartitionByRange("file_name"))
        tables.commit(spark, run)

    def sales(self, spark: SparkSession) -> DataFrame:
        """All clean sales, with ``invoice_month`` for pruning."""
        return self.tables.read(spark, "sales", SALES_SCHEMA).drop("run")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Export lines that could not be typed."""
        return self.tables.read(spark, "quarantine", QUARANTINE_SCHEMA).drop("run")

    def figures(self, spark: SparkSession) -> DataFrame:
        """Revenue, customers and orders per market and month: for every month those of its latest run."""
        figures = self.tables.read(spark, "figures", FIGURES_SCHEMA)
        latest = figures.groupBy("year_month").agg(F.max("run").alias("run"))  # one row per month
        return figures.join(F.broadcast(latest), ["year_month", "run"], "left_semi").select(*FIGURES_SCHEMA.fieldNames())


# Reference SQL (DuckDB dialect) over ``invoice_lines`` and ``invoice_feed``.

MONTHLY_FIGURES_WITH_FEED_SQL = f"""
WITH lines AS (SELECT {', '.join(RAW_COLUMNS)} FROM invoice_lines
               UNION ALL SELECT {', '.join(RAW_COLUMNS)} FROM ({INGEST_FEED_SQL}))
SELECT country, strftime(invoice_date, '%Y-%m') AS year_month,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * unit_price) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders
FROM lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND invoice_date IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
"""
