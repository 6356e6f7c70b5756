"""Jobs that parse raw lines and derive model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.features import with_matrix_indexes, with_titles
from halfstar.plans.inputs import load_ratings_with_features
from halfstar.sources.archive import parse_movie_lines, parse_rating_lines
from halfstar.sources.tables import RATING_COLUMNS, read_table, usable_ratings


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of ``rating_lines`` into four typed columns and a validation status."""
    lines = read_table(spark, data_dir, "rating_lines")
    return parse_rating_lines(lines).select("line_no", *RATING_COLUMNS, "status")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of ``movie_lines`` into a typed id, a title and a genre list."""
    return parse_movie_lines(read_table(spark, data_dir, "movie_lines")).drop(
        "raw_line"
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to every rating, including invalid ones."""
    ratings = read_table(spark, data_dir, "ratings")
    return with_titles(ratings, read_table(spark, data_dir, "movies"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings with their UTC month and year, and the movie's release year and age."""
    return load_ratings_with_features(spark, data_dir)


def interaction_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings as a sparse matrix, for tools that need contiguous 32-bit indexes."""
    indexed = with_matrix_indexes(usable_ratings(spark, data_dir))
    return indexed.select("user_index", "movie_index", "rating", "user_id", "movie_id")
