"""Running revenue, customers and orders per sale day and market from the feed stream.

The stream only lands accepted lines, exactly once, partitioned by sale month.
The daily figures are computed from the landed lines when they are read, so no
day or market keeps its customers and invoices in streaming state, however many
lines it has, and a line that arrives weeks late still counts on its sale day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.feed import daily_revenue
from tillroll.streaming.feed_ingest import FeedIngest


@dataclass
class DailyRevenueStream:
    """Folder of the landed lines, and the folder of the stream's progress and rejected lines."""

    out_dir: str
    checkpoint_dir: str

    @property
    def ingest(self) -> FeedIngest:
        return FeedIngest(self.out_dir, f"{self.checkpoint_dir}/quarantine", self.checkpoint_dir)

    def start(self, feed_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return self.ingest.start(feed_stream, trigger)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The figures over all lines committed so far."""
        return daily_revenue(self.ingest.landed(spark))
