"""Continuous, exactly-once landing of the export feed.

Each micro-batch is one run of :class:`FeedIngest`: its new lines are typed once,
accepted lines go to a table partitioned by ``invoice_month``, rejected ones to
the quarantine, and one commit shows both to readers.

A line counts once however often it is delivered. Which lines have been taken is
kept as stretches of line numbers per file, and a batch is compared only with
files of its own export days. So a copy that arrives much later is recognised,
no streaming state is kept, and a batch that runs again after a stop adds
nothing. Late lines land in their own sale month: nothing is dropped for lateness.

The same code serves the nightly batch: :func:`run_feed_ingest` takes every file
available now and returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.feed import accepted_lines, new_lines, rejected_lines, taken_lines, typed_lines
from tillroll.run_tables import RunTables
from tillroll.schema import LANDED_SCHEMA, QUARANTINE_SCHEMA, TAKEN_SCHEMA
from tillroll.workspace import cut_lineage


@dataclass
class FeedIngest:
    """Where the landed table, the quarantine and the job's progress live."""

    table_path: str
    quarantine_path: str
    checkpoint_dir: str

    @property
    def tables(self) -> RunTables:
        folders = {"lines": self.table_path, "quarantine": self.quarantine_path, "taken": f"{self.checkpoint_dir}/taken"}
        return RunTables(folders, f"{self.checkpoint_dir}/commits")

    def take(self, feed: DataFrame) -> None:
        """Land the lines of ``feed`` that have not been taken before."""
        spark, tables = feed.sparkSession, self.tables
        typed = cut_lineage(typed_lines(new_lines(feed, tables.read(spark, "taken", TAKEN_SCHEMA))))
        if typed.isEmpty():
            return
        run = tables.new_run(spark)
        # Sorted ranges make a few files per month, and more of them the larger the batch is.
        tables.write(run, "lines", accepted_lines(typed).repartitionByRange("invoice_month", "file_name", "line_no"), "invoice_month")
        tables.write(run, "quarantine", rejected_lines(typed))
        tables.write(run, "taken", taken_lines(typed).repartitionByRange("file_name"))
        tables.commit(spark, run)

    def start(self, feed_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Land a streaming frame of feed rows, batch by batch."""
        return (
            feed_stream.writeStream.foreachBatch(lambda batch, _: self.take(batch))
            .option("checkpointLocation", f"{self.checkpoint_dir}/stream")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def landed(self, spark: SparkSession) -> DataFrame:
        """The landed table (only committed batches are visible)."""
        return self.tables.read(spark, "lines", LANDED_SCHEMA).drop("run")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The quarantine table (only committed batches are visible)."""
        return self.tables.read(spark, "quarantine", QUARANTINE_SCHEMA).drop("run")


def run_feed_ingest(ingest: FeedIngest, feed_stream: DataFrame) -> None:
    """Take every file available now, land it, and return when done."""
    ingest.start(feed_stream, {"availableNow": True}).awaitTermination()
