"""Readers for the landed export feed (text fields keyed by file and line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import FEED_SCHEMA


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The landed feed as a static frame, read with the declared all-text schema."""
    return spark.read.schema(FEED_SCHEMA).format(fmt).options(**options).load(path)


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The landed feed as a stream of files arriving in ``source_dir``.

    ``pattern`` keeps only matching file names; ``max_files_per_trigger``
    caps a micro-batch so a large backlog is worked off in steps.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt).options(**options)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)
