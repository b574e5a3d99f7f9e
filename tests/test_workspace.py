"""Run folders live under the session's shared checkpoint folder and are never reused."""

from __future__ import annotations

from tillroll.workspace import cut_lineage, run_dir, shared_dir


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/tillroll/job/") and second.startswith(f"{base}/tillroll/job/")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    cut = cut_lineage(df.groupBy("k").count())
    assert sorted(r["count"] for r in cut.collect()) == sorted(r["count"] for r in df.groupBy("k").count().collect())
    assert spark.sparkContext.getCheckpointDir() is not None
