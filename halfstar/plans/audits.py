"""Data quality jobs that audit the ratings before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from halfstar.functions.scale import whole_stars
from halfstar.operators import changes, quality
from halfstar.operators.features import with_time_features
from halfstar.plans.inputs import load_release_years
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import read_table, read_valid_messages, usable_ratings
from halfstar.sources.versions import publish_table


def rating_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that fail each of ten checks and publish those rows to ``failing_ratings``."""
    ratings = read_table(spark, data_dir, "ratings")
    failing_rows = quality.find_failing_rows(
        ratings, read_table(spark, data_dir, "movies")
    )
    published = publish_table(
        failing_rows, resolve_output_dir(spark, output_dir), "failing_ratings"
    )
    return quality.count_failures(published, ratings.count())


def release_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies rated before the release year in their title, which causes negative ages."""
    movies = read_table(spark, data_dir, "movies")
    return quality.find_rated_before_release(usable_ratings(spark, data_dir), movies)


def rating_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate noise from users' repeat ratings of a movie, as a lower bound on model error."""
    return changes.summarize_rating_revisions(usable_ratings(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in stars, release decade and movie age between stored ratings and the feed."""
    release_years = load_release_years(spark, data_dir)
    features = {
        "stars": whole_stars(col("rating")),
        "release_decade": floor(col("year_release") / 10) * 10,
        "decades_lapsed": floor(col("years_lapsed") / 10),
    }
    baseline = with_time_features(usable_ratings(spark, data_dir), release_years)
    return changes.compute_feature_drift(
        baseline,
        with_time_features(read_valid_messages(spark, data_dir), release_years),
        features,
    )
