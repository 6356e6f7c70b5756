"""Derive model features from ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from halfstar.functions.calendar import utc_date
from halfstar.functions.text import release_year
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import add_row_index
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    MaterializedTable,
    checkpointed,
    compute_table_stats,
)

TIME_COLUMNS = ("month_rating", "year_release", "year_rating", "years_lapsed")
MODELLING_COLUMNS = ("user_id", "movie_id", "rating", *TIME_COLUMNS)

MAX_INDEXED_IDS = 2**31


def with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``. Ratings of unknown movies are kept, with nulls in both."""
    catalogue = compute_table_stats(movies.select("movie_id", "title", "genres"))
    return lookup(ratings, catalogue, "movie_id").select(
        *ratings.columns, "title", "genres"
    )


def extract_release_years(movies: DataFrame) -> MaterializedTable:
    """Extract each movie's ``year_release``. Titles are parsed once per movie, then dropped."""
    year = release_year(col("title")).alias("year_release")
    return checkpointed(movies.select("movie_id", year))


def with_rating_time(df: DataFrame) -> DataFrame:
    """Add ``month_rating`` and ``year_rating``, the UTC month and year of ``ts``."""
    rating_date = utc_date(col("ts"))
    return df.withColumns(
        {"month_rating": month(rating_date), "year_rating": F.year(rating_date)}
    )


def with_time_features(df: DataFrame, years: MaterializedTable) -> DataFrame:
    """Add the four time columns to a DataFrame with ``movie_id`` and ``ts``.

    ``years`` comes from :func:`extract_release_years`. ``years_lapsed`` is null if the release
    year is unknown, and negative values caused by data entry errors are kept.
    """
    return (
        with_rating_time(lookup(df, years, "movie_id"))
        .withColumn("years_lapsed", col("year_rating") - col("year_release"))
        .select(*df.columns, *TIME_COLUMNS)
    )


def with_matrix_indexes(ratings: DataFrame) -> DataFrame:
    """Add contiguous 32-bit ``user_index`` and ``movie_index`` columns that preserve id order."""
    users, movies = run_concurrently(
        ratings.sparkSession,
        lambda: _build_id_index(ratings, "user_id", "user_index"),
        lambda: _build_id_index(ratings, "movie_id", "movie_index"),
    )
    return lookup(lookup(ratings, users, "user_id"), movies, "movie_id")


def _build_id_index(ratings: DataFrame, key: str, index_col: str) -> MaterializedTable:
    ids = add_row_index(ratings.select(key).distinct(), [key], index_col)
    if ids.rows > MAX_INDEXED_IDS:
        raise OverflowError(
            f"{ids.rows} distinct values of {key} do not fit a 32-bit index."
        )
    return ids.select(key, col(index_col).cast("int"))
