"""The churn run: features once, then overview, split, model, scores and lists.

The customer features are materialised once in the shared checkpoint folder
and every later step reads them, so a lost executor costs a re-read of that
table, not a rescan of the lines. Nothing is trained unless the overview
says the data allow it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.operators import churn
from tillroll.workspace import cut_lineage


@dataclass
class ChurnRun:
    """All churn results for one set of customers and parameters."""

    customers: DataFrame
    churn_days: int = 90
    test_size: float = 0.25
    seed: int = 42
    threshold: float = 0.7
    n: int = 50
    materialize: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def features(self) -> DataFrame:
        def build():
            feats = churn.churn_features(self.customers, self.churn_days)
            return cut_lineage(feats) if self.materialize else feats

        return self._memo("features", build)

    @property
    def overview(self) -> DataFrame:
        return self._memo("overview", lambda: churn.churn_overview(self.features))

    @property
    def trainable(self) -> bool:
        return self._memo("ok", lambda: self.overview.first()["status"] == "ok")

    @property
    def split(self) -> DataFrame:
        def build():
            split = churn.churn_split(self.features, self.test_size, self.seed)
            return cut_lineage(split) if self.materialize else split

        return self._memo("split", build)

    def _empty(self, schema: str) -> DataFrame:
        return self.customers.sparkSession.createDataFrame([], schema)

    @property
    def coefficients(self) -> DataFrame:
        def build():
            if not self.trainable:
                return self._empty("feature STRING, coefficient DOUBLE")
            return churn.churn_fit(self.split)

        return self._memo("coefficients", build)

    @property
    def scores(self) -> DataFrame:
        def build():
            if not self.trainable:
                return self._empty(
                    "customer_id BIGINT, churned INT, is_test BOOLEAN, margin DOUBLE, churn_risk DOUBLE, predicted INT"
                )
            return churn.churn_scores(self.split, self.coefficients)

        return self._memo("scores", build)

    @property
    def metrics(self) -> DataFrame:
        def build():
            if not self.trainable:
                return self._empty("test_customers BIGINT, auc DOUBLE, accuracy DOUBLE")
            return churn.churn_metrics(self.scores)

        return self._memo("metrics", build)

    @property
    def at_risk(self) -> DataFrame:
        return churn.at_risk_customers(self.scores, self.features, self.threshold, self.n)

    @property
    def factors(self) -> DataFrame:
        return churn.churn_factors(self.coefficients)

    @property
    def score_table(self) -> DataFrame:
        """Features, is_test, churn_risk and predicted for every customer (empty without a model)."""
        scores = self.scores.select("customer_id", "is_test", "churn_risk", "predicted")
        return self.features.join(scores, "customer_id").select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            "frequency",
            "monetary",
            "recency",
            "tenure",
            "churned",
            "is_test",
            "churn_risk",
            "predicted",
        )

    def write(self, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
        """Write the overview, and when a model was trained, every other table; return their paths."""
        tables = {"overview": self.overview}
        if self.trainable:
            tables.update(
                metrics=self.metrics,
                coefficients=self.coefficients,
                factors=self.factors,
                scores=self.score_table,
                at_risk=self.at_risk,
            )
        paths = {}
        for name, df in tables.items():
            path = f"{out_dir}/{name}"
            df.write.mode("errorifexists").format(fmt).save(path)
            paths[name] = path
        return paths


SCORE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_purchase", T.TimestampNTZType()),
        T.StructField("last_purchase", T.TimestampNTZType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 4)),
        T.StructField("recency", T.LongType()),
        T.StructField("tenure", T.LongType()),
        T.StructField("churned", T.IntegerType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("churn_risk", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
    ]
)
