"""Deduplication and upsert logic for ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from halfstar.functions.text import release_year
from halfstar.operators.lookup import split_by_bloom_filter
from halfstar.session import fits_broadcast
from halfstar.sources.scratch import checkpointed
from halfstar.sources.tables import USER_MOVIE_KEY


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking timestamp ties by the higher rating."""
    latest = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.max(struct("ts", "rating")).alias("latest")
    )
    return latest.select(*USER_MOVIE_KEY, "latest.rating", "latest.ts")


def compute_rating_changes(existing: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the upserted rating and ``outcome`` for each user-movie pair with a valid message.

    Messages are deduplicated to the latest per pair, breaking timestamp ties by the greater
    ``message_id``. That message replaces the existing rating unless it is older, so redelivery is
    idempotent.
    """
    latest_message = F.max(struct("ts", "message_id", "rating")).alias("fresh")
    updates = checkpointed(
        messages.groupBy(*USER_MOVIE_KEY)
        .agg(latest_message)
        .select(*USER_MOVIE_KEY, "fresh.*")
    )
    if fits_broadcast(existing.sparkSession, updates.size):
        # Pre-filter so that only existing rows with a matching update are shuffled.
        existing = existing.join(
            broadcast(updates.frame.select(*USER_MOVIE_KEY)),
            list(USER_MOVIE_KEY),
            "left_semi",
        )
    else:
        existing, _ = split_by_bloom_filter(existing, updates.select(*USER_MOVIE_KEY))
    merged = updates.frame.select(
        *USER_MOVIE_KEY, struct("rating", "ts").alias("fresh")
    ).join(
        existing.select(*USER_MOVIE_KEY, "rating", "ts"), list(USER_MOVIE_KEY), "left"
    )
    outcome = (
        when(col("ts").isNull(), "inserted")
        .when(col("fresh.ts") < col("ts"), "stale")
        .otherwise("updated")
    )
    should_upsert = outcome != "stale"
    return merged.select(
        *USER_MOVIE_KEY,
        when(should_upsert, col("fresh.rating"))
        .otherwise(col("rating"))
        .alias("rating"),
        when(should_upsert, col("fresh.ts")).otherwise(col("ts")).alias("ts"),
        outcome.alias("outcome"),
    )


def merge_catalogue(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing catalogue. Both must have one row per movie.

    Movies missing from ``updates`` are kept. Each row includes its ``outcome`` and the release
    year before and after the merge.
    """
    attributes = struct("title", "genres")
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "same")
        .otherwise("updated")
    )
    merged = coalesce(new, old)
    return (
        existing.select("movie_id", attributes.alias("old"))
        .join(updates.select("movie_id", attributes.alias("new")), "movie_id", "full")
        .select(
            "movie_id",
            merged["title"].alias("title"),
            merged["genres"].alias("genres"),
            outcome.alias("outcome"),
            release_year(old["title"]).alias("old_year"),
            release_year(merged["title"]).alias("new_year"),
        )
    )


def with_affected_ratings(merged: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_affected`` to a merged catalogue: the count of ratings whose release year changed."""
    year_changed = ~col("old_year").eqNullSafe(col("new_year"))
    n_affected = coalesce(when(year_changed, col("count")), lit(0)).alias("n_affected")
    with_counts = merged.join(ratings.groupBy("movie_id").count(), "movie_id", "left")
    return with_counts.select(*merged.columns, n_affected)
