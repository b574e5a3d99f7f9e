"""Tables that grow by whole runs.

A run writes its rows of every table into new folders, and one commit makes them
visible together. A run that stops before its commit leaves rows that no reader
sees; the next run starts over with a folder of its own. Committed files are
never changed. One run writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RUN = T.StructField("run", T.StringType())


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files below ``path``; without any, no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class RunTables:
    """The folder of each table by name, and the folder of the commits (one row per run)."""

    folders: Mapping[str, str]
    commits: str

    def runs(self, spark: SparkSession) -> DataFrame:
        """Names of the committed runs (column ``run``)."""
        return _read(spark, self.commits, T.StructType([_RUN])).distinct()

    def new_run(self, spark: SparkSession) -> str:
        """A name for the next run; names sort in the order of the commits."""
        return f"{self.runs(spark).count():010d}-{uuid.uuid4().hex[:12]}"

    def write(self, run: str, table: str, rows: DataFrame, *partition_by: str) -> None:
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.folders[table]}/run={run}")

    def commit(self, spark: SparkSession, run: str) -> None:
        # A single file appears at once or not at all.
        spark.range(1, numPartitions=1).select(F.lit(run).alias("run")).write.mode("append").parquet(self.commits)

    def read(self, spark: SparkSession, table: str, schema: T.StructType, unfinished: str | None = None) -> DataFrame:
        """Committed rows with their ``run``; also those of the ``unfinished`` run, if given."""
        runs = self.runs(spark)
        if unfinished is not None:
            runs = runs.unionAll(spark.range(1).select(F.lit(unfinished).alias("run")))
        rows = _read(spark, self.folders[table], T.StructType([*schema.fields, _RUN]))
        # One short name per run; the join prunes the folders of runs that never finished.
        return rows.join(F.broadcast(runs), "run", "left_semi").select(*schema.fieldNames(), "run")
