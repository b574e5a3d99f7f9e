"""Churn model trained on an earlier period and judged on a later one.

:class:`tillroll.plans.churn_run.ChurnRun` labels customers by their recency,
which is also a feature. Here the label comes from the days after a cutoff and
the features from the sales before it, without recency, so AUC and accuracy say
how well the model foresees who will not return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import churn
from tillroll.operators.states import customer_states, latest_sale
from tillroll.schema import SUM_TYPE
from tillroll.workspace import cut_lineage

FEATURES = ("frequency", "monetary", "tenure")
SCORES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", SUM_TYPE),
        T.StructField("tenure", T.LongType()),
        T.StructField("churned", T.IntegerType()),
        T.StructField("churn_risk", T.DoubleType()),
    ]
)


def score_later_period(sales: DataFrame, out_dir: str, churn_days: int = 90) -> DataFrame:
    """Write ``scores``, ``metrics`` and ``coefficients`` below ``out_dir``; returns the scores.

    Customers are scored as they stood ``churn_days`` before the end of the
    data, by a model of the period before that. Without enough customers of
    both kinds to train on, there are no rows and nothing is written.
    """
    spark = sales.sparkSession
    none = spark.createDataFrame([], SCORES_SCHEMA)
    latest = latest_sale(sales)
    if latest is None:
        return none
    end = latest + dt.timedelta(days=1)
    cutoffs = {"train": end - dt.timedelta(days=2 * churn_days), "score": end - dt.timedelta(days=churn_days)}
    labelled = cut_lineage(customer_states(sales, cutoffs, churn_days).withColumn("churned", (~F.col("returned")).cast("int")))
    train, later = labelled.where("period = 'train'"), labelled.where("period = 'score'")
    if churn.churn_overview(train).first()["status"] != "ok":
        return none
    coefficients = churn.churn_fit(train.withColumn("is_test", F.lit(False)), FEATURES)
    scored = cut_lineage(churn.churn_scores(later.withColumn("is_test", F.lit(True)), coefficients, FEATURES))
    scores = later.join(scored.select("customer_id", "churn_risk"), "customer_id").select(SCORES_SCHEMA.fieldNames())
    for name, table in (("scores", scores), ("metrics", churn.churn_metrics(scored)), ("coefficients", coefficients)):
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{out_dir}/scores")
