"""Maintain the latest rating for each user and movie from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.keyed_table import ROWS_PER_RANGE, KeyedTable
from halfstar.sources.scratch import checkpointed
from halfstar.sources.tables import USER_MOVIE_KEY, SCHEMAS
from halfstar.sources.versions import Version
from halfstar.streaming.inbox import Inbox
from halfstar.streaming.sinks import create_deduplicating_sink

_SCHEMA = f"{SCHEMAS['ratings']}, message_id bigint, n_messages bigint"


def start(
    spark: SparkSession, inbox: Inbox, folder: str, rows_per_range: int = ROWS_PER_RANGE
) -> StreamingQuery:
    """Upsert the latest rating per user and movie, breaking timestamp ties by highest message ID.

    The result is independent of arrival order, so a late message never overwrites a newer one. Each
    batch reads only the key ranges that contain its users.
    """
    table = KeyedTable(spark, folder, USER_MOVIE_KEY, rows_per_range=rows_per_range)

    def upsert_batch(
        messages: DataFrame, version: Version, previous: Version | None
    ) -> None:
        updates = _newest(messages.withColumn("n_messages", lit(1)))
        if previous:
            batch_latest = checkpointed(updates).frame
            updates = _newest(
                batch_latest.unionByName(
                    table.rows_of(batch_latest.select(*USER_MOVIE_KEY), previous)
                )
            )
        table.write(updates, version, previous)

    return inbox.start(
        inbox.deliveries(spark),
        create_deduplicating_sink(spark, folder, upsert_batch),
        folder,
    )


def _newest(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct("ts", "message_id", "rating")).alias("newest")
    aggregated = rows.groupBy(*USER_MOVIE_KEY).agg(
        latest_record, F.sum("n_messages").alias("n_messages")
    )
    return aggregated.select(
        *USER_MOVIE_KEY, "newest.rating", "newest.ts", "newest.message_id", "n_messages"
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating, its message ID and the message count for each user and movie."""
    table = KeyedTable(spark, folder, USER_MOVIE_KEY)
    if table.revision() is None:
        return spark.createDataFrame([], _SCHEMA)
    return table.read().drop("revision")
