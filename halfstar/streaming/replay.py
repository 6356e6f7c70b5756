"""Backfill a stream's output by replaying a stored table through it.

Rows are written unchanged to ``<output_dir>/inbox/<table>`` in several batches, in their original
order. The stream is started for each batch and resumes from its checkpoint, as it would under a
scheduler. After the backfill it can continue with live files in the same landing zone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.sources import archive, files
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import read_table, table_path
from halfstar.streaming import launch
from halfstar.streaming.inbox import Inbox

DELIVERIES = 3

# Maps each replayable table to its ordering expression and file writer.
_LANDINGS = {
    "rating_feed": (
        "unix_seconds(arrived_at)",
        lambda df, path: df.write.parquet(path),
    ),
    "rating_lines": ("line_no", archive.write_lines),
    "score_requests": ("ts", lambda df, path: df.write.parquet(path)),
}


def replay_stream(
    spark: SparkSession,
    name: str,
    tables: list[str],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay ``tables`` through the stream ``name`` and return its output."""
    output_dir = resolve_output_dir(spark, output_dir)
    start_stream = launch.prepare_stream(spark, name, data_dir, output_dir)
    batch_iterators = (
        _deliver_batches(spark, table, data_dir, f"{output_dir}/inbox")
        for table in tables
    )
    for _ in zip_longest(*batch_iterators):
        start_stream(
            *(Inbox(f"{output_dir}/inbox/{table}") for table in tables)
        ).awaitTermination()
    return launch.STREAMS[name].read(spark, f"{output_dir}/{name}")


def _deliver_batches(
    spark: SparkSession, table: str, data_dir: str, folder: str
) -> Iterator[str]:
    """Write a table to its landing zone under ``folder`` batch by batch, yielding each path."""
    source_df = read_table(spark, data_dir, table)
    order_expr, write_batch = _LANDINGS[table]
    min_value, max_value = (
        bound or 0
        for bound in source_df.selectExpr(
            f"min({order_expr})", f"max({order_expr})"
        ).first()
    )
    files.create_dir(spark, f"{folder}/{table}")
    # Batch paths include the source files' fingerprint, so a rerun skips batches already written.
    fingerprint = files.fingerprint(spark, table_path(data_dir, table))
    step = (max_value - min_value) // DELIVERIES + 1
    for lower_bound in range(min_value, max_value + 1, step):
        path = f"{folder}/{table}/{fingerprint}-from-{lower_bound}"
        if not files.exists(spark, path):
            # Stage outside the landing zone, so an interrupted write leaves no partial batch there.
            staging_path = f"{folder}/drafts/{uuid.uuid4().hex}"
            write_batch(
                source_df.where(
                    expr(order_expr).between(
                        lower_bound, min(lower_bound + step - 1, max_value)
                    )
                ),
                staging_path,
            )
            files.commit_path(spark, staging_path, path)
        yield path


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ``rating_lines`` as text files into modelling rows, quarantining invalid lines."""
    return replay_stream(spark, "line_ingest", ["rating_lines"], data_dir, output_dir)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return the latest rating for each user and movie."""
    return replay_stream(spark, "latest_ratings", ["rating_feed"], data_dir, output_dir)


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return daily rating, user and late-message counts and mean rating."""
    return replay_stream(spark, "daily_ratings", ["rating_feed"], data_dir, output_dir)


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed on top of the rating log to update the mean and regularized movie effects."""
    return replay_stream(spark, "live_effects", ["rating_feed"], data_dir, output_dir)


def stream_model_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed and return the stored additive model's error by arrival date."""
    return replay_stream(spark, "error_monitor", ["rating_feed"], data_dir, output_dir)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the requests and the feed together, joining each prediction to the next rating."""
    tables = ["rating_feed", "score_requests"]
    return replay_stream(spark, "request_outcomes", tables, data_dir, output_dir)


def stream_factor_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed to retrain the rating log's factor model and return the final vectors."""
    return replay_stream(spark, "retraining", ["rating_feed"], data_dir, output_dir)
