"""Jobs that compute descriptive statistics for the ratings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profiling
from halfstar.operators.features import (
    MODELLING_COLUMNS,
    with_rating_time,
    with_time_features,
)
from halfstar.plans.inputs import load_release_years, load_ratings_with_features
from halfstar.sources.tables import usable_ratings


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six modelling rows, ordered by user, movie, timestamp and rating."""
    preview = profiling.preview(usable_ratings(spark, data_dir))
    preview_with_features = with_time_features(
        preview, load_release_years(spark, data_dir)
    )
    return preview_with_features.select("place", *MODELLING_COLUMNS)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles, mean and null count of each modelling column."""
    return profiling.summary(load_ratings_with_features(spark, data_dir))


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the other modelling columns by rating year in one pass, approximating quartiles."""
    columns = [name for name in MODELLING_COLUMNS if name != "year_rating"]
    return profiling.approximate_summary(
        load_ratings_with_features(spark, data_dir), "year_rating", columns
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling table's size and each column's type, description and cardinality."""
    return profiling.describe_schema(load_ratings_with_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each of the 21 pairs of modelling columns."""
    return profiling.compute_correlations(load_ratings_with_features(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, movies and user-movie pairs, and the mean rating."""
    return profiling.compute_matrix_stats(usable_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active users and rated movies per month, per year and overall."""
    return profiling.approximate_activity(
        with_rating_time(usable_ratings(spark, data_dir))
    )


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct users for each rated movie."""
    return profiling.count_by_key(
        usable_ratings(spark, data_dir), "movie_id", "user_id", "n_users"
    )


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct rated movies for each user."""
    return profiling.count_by_key(
        usable_ratings(spark, data_dir), "user_id", "movie_id", "n_movies"
    )


def rating_shares_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and shares of whole-star and extreme ratings by each time column."""
    return profiling.compute_rating_shares(load_ratings_with_features(spark, data_dir))
