"""Streaming aggregation of daily rating volume, active users and mean rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.calendar import is_more_than_one_day_after, utc_date
from halfstar.sources.versions import Version
from halfstar.streaming import sinks
from halfstar.streaming.inbox import Inbox

# Late messages span hundreds of days, so user activity is partitioned by period rather than by day.
DAYS_PER_PERIOD = 14

_SUMS_SCHEMA = "utc_day date, n bigint, n_users bigint, stars double, n_late bigint"


def start(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Aggregate messages by UTC event date. Late messages are never dropped."""
    return inbox.start(
        inbox.deliveries(spark),
        sinks.create_deduplicating_sink(spark, folder, _update_daily_totals),
        folder,
    )


def _update_daily_totals(
    messages: DataFrame, version: Version, previous: Version | None
) -> None:
    is_late = is_more_than_one_day_after(col("arrived_at"), col("ts"))
    dated_messages = messages.withColumns(
        {"utc_day": utc_date(col("ts")), "late": is_late}
    )
    dedup_keys = ["utc_day", "user_id"]
    period = floor(unix_date("utc_day") / DAYS_PER_PERIOD)
    new_user_days = sinks.deduplicate_across_batches(
        dated_messages.select(dedup_keys), dedup_keys, period, version, previous
    )
    increments = dated_messages.selectExpr(
        "utc_day", "1 AS n", "0 AS n_users", "rating AS stars", "int(late) AS n_late"
    ).union(new_user_days.selectExpr("utc_day", "0", "1", "0D", "0"))
    sinks.update_running_sums(increments, "days", version, previous)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics. ``n_late`` counts messages that arrived more than a day late."""
    daily_totals = sinks.read_latest(spark, folder, "days", _SUMS_SCHEMA)
    return daily_totals.selectExpr(
        "utc_day", "n", "n_users", "stars / n AS mean_rating", "n_late"
    )
