"""Streaming file sources for a landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from halfstar.functions.scale import is_valid_rating_row
from halfstar.sources.archive import read_lines
from halfstar.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming files and the trigger settings used to stream them.

    Without an ``interval`` such as '1 minute', a stream processes the available files and stops,
    which suits scheduled jobs. With an interval, it keeps running.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips new files whose modification time is more than a week old.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream lines from incoming text files."""
        return read_lines(self._reader(spark), self.folder)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Stream valid rating messages from incoming Parquet files, including redeliveries."""
        feed = self._reader(spark).schema(SCHEMAS["rating_feed"]).parquet(self.folder)
        return feed.where(is_valid_rating_row())

    def requests(self, spark: SparkSession) -> DataFrame:
        """Stream score requests from incoming Parquet files."""
        return (
            self._reader(spark).schema(SCHEMAS["score_requests"]).parquet(self.folder)
        )

    def start(
        self, rows: DataFrame, sink: Callable[[DataFrame, int], None], folder: str
    ) -> StreamingQuery:
        """Start or resume a query that passes micro-batches of ``rows`` to ``sink``.

        The checkpoint is stored with the sink's output in ``folder``, so the two stay in sync.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.foreachBatch(sink).trigger(**trigger)
        return writer.start(checkpointLocation=f"{folder}/_checkpoint")
