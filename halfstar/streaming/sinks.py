"""Sinks that process each micro-batch and each message exactly once.

Each batch is published as a new version of the output folder, with the batch ID in its metadata.
When Spark retries a batch after a failure, the sink can detect whether it was already published.

Spark's state store is not used. Stream state is kept in tables alongside the output, and each batch
reads only the partitions relevant to its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, floor, unix_seconds

from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.session import broadcast_if_small
from halfstar.sources import versions
from halfstar.sources.parts import LayeredTable
from halfstar.sources.scratch import checkpointed
from halfstar.sources.versions import Version

BatchWriter = Callable[[DataFrame, Version, Version | None], object]


class IdempotentBatchSink:
    """A ``foreachBatch`` sink that calls ``write_batch(batch, version, previous)``.

    The latest version is loaded at startup and then tracked in ``newest``. Each version lists all
    earlier unpublished attempts under ``abandoned``, so one manifest describes the full history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, write_batch: BatchWriter
    ) -> None:
        self._folder, self._write = folder, write_batch
        self.newest = versions.latest(spark, folder)

    def __call__(self, batch: DataFrame, number: int) -> None:
        previous = self.newest
        if previous and previous.notes["batch"] >= number:
            return
        with versions.publish(
            batch.sparkSession, self._folder, previous, batch=number
        ) as version:
            abandoned, previous_number = (
                (previous.notes["abandoned"], previous.number) if previous else ([], 0)
            )
            version.notes["abandoned"] = [
                *abandoned,
                *range(previous_number + 1, version.number),
            ]
            self._write(batch, version, previous)
        self.newest = version


def create_deduplicating_sink(
    spark: SparkSession, folder: str, write_batch: BatchWriter
) -> IdempotentBatchSink:
    """Create a sink that deduplicates messages by ID, no matter how late they are redelivered."""

    def write_deduplicated(
        messages: DataFrame, version: Version, previous: Version | None
    ) -> None:
        # A redelivery is an exact copy, so it has the same arrival day as the original.
        arrival_day = floor(unix_seconds("arrived_at") / SECONDS_PER_DAY)
        write_batch(
            deduplicate_across_batches(
                messages, ["message_id"], arrival_day, version, previous
            ),
            version,
            previous,
        )

    return IdempotentBatchSink(spark, folder, write_deduplicated)


def deduplicate_across_batches(
    df: DataFrame,
    keys: list[str],
    partition_expr: Column,
    version: Version,
    previous: Version | None,
) -> DataFrame:
    """Return distinct rows with unseen keys. The keys count as seen once ``version`` is published.

    ``partition_expr`` must give the same integer for equal keys. Seen keys are partitioned by it,
    and only the few files of the partitions that occur in ``df`` are read.
    """
    seen_keys = LayeredTable(f"seen_{'_'.join(keys)}", keys)
    batch = checkpointed(
        df.distinct().withColumn("part", partition_expr), parts=collect_set("part")
    )
    new_rows = batch.frame
    if previous:
        batch_keys = broadcast_if_small(new_rows.select(*keys), batch.size)
        duplicate_keys = seen_keys.read(previous, batch.stats["parts"]).join(
            batch_keys, keys, "left_semi"
        )
        new_rows = checkpointed(new_rows.join(duplicate_keys, keys, "left_anti")).frame
    seen_keys.add(new_rows.select(*keys, "part"), version, previous)
    return new_rows.select(*df.columns)


def update_running_sums(
    increments: DataFrame, table_name: str, version: Version, previous: Version | None
) -> DataFrame:
    """Add ``increments`` to the previous sums, grouped by the first column, and write the result."""
    if previous:
        increments = increments.unionByName(previous.read(table_name).frame)
    key_col, *value_cols = increments.columns
    return version.write(
        table_name,
        increments.groupBy(key_col).agg(*(F.sum(c).alias(c) for c in value_cols)),
    ).frame


def read_latest(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    """Read a table that each batch overwrites. The result is empty before the first batch."""
    version = versions.latest(spark, folder)
    return (
        version.read(table_name).frame if version else spark.createDataFrame([], schema)
    )


def read_appended(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    """Read a table that each batch appends to. The result is empty before the first batch."""
    version = versions.latest(spark, folder)
    return (
        read_appended_up_to(version, table_name)
        if version
        else spark.createDataFrame([], schema)
    )


def read_appended_up_to(version: Version, table_name: str, after: int = 0) -> DataFrame:
    """Read rows appended by versions in ``(after, version.number]``, using a single manifest."""
    version_numbers = set(range(after + 1, version.number + 1)).difference(
        version.notes["abandoned"]
    )
    return version.read_numbered(sorted(version_numbers), table_name)
