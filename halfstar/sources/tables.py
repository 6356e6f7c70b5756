"""Read input tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid_rating_row

USER_MOVIE_KEY = ("user_id", "movie_id")
RATING_COLUMNS = (*USER_MOVIE_KEY, "rating", "ts")

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_no bigint, raw_line string",
    "movie_lines": "line_no bigint, raw_line string",
    "rating_feed": (
        "message_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, "
        "arrived_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without filtering or cleaning it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete rating log rows with in-range ratings. Duplicates are kept."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating_row())


def read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete feed messages with in-range ratings, deduplicating redeliveries by ID."""
    feed_df = read_table(spark, data_dir, "rating_feed")
    return feed_df.where(is_valid_rating_row()).dropDuplicates(["message_id"])
