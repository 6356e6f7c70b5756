"""Incrementally update the global mean rating and the regularized movie effects.

Both are derived from per-movie rating counts and sums. The historical rating log is aggregated once
and each batch adds to those totals, so the log is never rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from halfstar.models.additive import SHRUNK
from halfstar.sources import versions
from halfstar.sources.scratch import checkpointed
from halfstar.sources.versions import Version
from halfstar.streaming import sinks
from halfstar.streaming.inbox import Inbox


def _aggregate_movie_totals(ratings: DataFrame, fresh: bool) -> DataFrame:
    rating_count = count("*")
    feed_count = rating_count if fresh else lit(0).cast("long")
    agg_exprs = (
        rating_count.alias("n"),
        feed_count.alias("n_fresh"),
        F.sum("rating").alias("total"),
    )
    return ratings.groupBy("movie_id").agg(*agg_exprs)


def _compute_movie_effects(totals: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("n", "n_fresh", "total"))
    movie_totals = checkpointed(
        totals.groupBy("movie_id").agg(*agg_exprs), mu=F.sum("total") / F.sum("n")
    )
    effect = expr(SHRUNK.effect("b_i", "total - n * mu", "n")).alias("b_i")
    with_mean = movie_totals.frame.withColumn(
        "mu", lit(movie_totals.stats["mu"]).cast("double")
    )
    return with_mean.select("movie_id", "n", "n_fresh", "mu", effect)


def _read_log_totals(spark: SparkSession, folder: str) -> DataFrame:
    return (
        versions.get_current_version(spark, f"{folder}/log_totals")
        .read("log_totals")
        .frame
    )


def start(
    spark: SparkSession, inbox: Inbox, log: DataFrame, folder: str
) -> StreamingQuery:
    """Publish all movie effects after each batch. ``log`` is read only on the first run."""
    if versions.latest(spark, f"{folder}/log_totals") is None:
        versions.publish_table(
            _aggregate_movie_totals(log, fresh=False), folder, "log_totals"
        )

    def write_batch(
        messages: DataFrame, version: Version, previous: Version | None
    ) -> None:
        increments = _aggregate_movie_totals(messages, fresh=True)
        if not previous:
            increments = increments.union(_read_log_totals(spark, folder))
        version.write(
            "effects",
            _compute_movie_effects(
                sinks.update_running_sums(increments, "totals", version, previous)
            ),
        )

    sink = sinks.create_deduplicating_sink(spark, folder, write_batch)
    return inbox.start(inbox.deliveries(spark), sink, folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's total and feed rating counts with the current ``mu`` and ``b_i``."""
    version = versions.latest(spark, folder)
    return (
        version.read("effects").frame
        if version
        else _compute_movie_effects(_read_log_totals(spark, folder))
    )
