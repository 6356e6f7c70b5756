"""Data quality checks for null, invalid and duplicate values in the ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.functions.calendar import utc_date
from halfstar.functions.scale import field_error_conditions, is_valid_rating_row
from halfstar.functions.text import release_year
from halfstar.operators.features import (
    extract_release_years,
    with_time_features,
    with_titles,
)
from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import checkpointed
from halfstar.sources.tables import RATING_COLUMNS

CHECKS = (
    "null_user",
    "null_movie",
    "null_rating",
    "null_ts",
    "off_scale",
    "unknown_movie",
    "no_release_year",
    "before_release",
    "exact_copy",
    "repeated_pair",
)


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def find_unusable_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null field or an off-scale rating, along with their ``failed_checks``."""
    return df.where(~is_valid_rating_row()).withColumn(
        "failed_checks", _failed_check_names(field_error_conditions())
    )


def find_failing_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rows that fail any check, along with their ``failed_checks``.

    Among exact duplicates, all but one fail 'exact_copy'. Among a user's ratings of the same movie,
    all but the earliest fail 'repeated_pair'. Duplicates that fail the same checks are collapsed
    into one row, with their count in ``copies``.
    """
    rating_event = struct("ts", "rating")
    duplicate_pairs = checkpointed(
        ratings.groupBy("user_id", "movie_id")
        .agg(count("*").alias("n"), F.min(rating_event).alias("earliest"))
        .where(col("n") > 1)
    )
    catalogue = extract_release_years(movies).select(
        "*", lit(True).alias("listed"), extra_values=1
    )
    joined = lookup(ratings, duplicate_pairs, "user_id", "movie_id", match_nulls=True)
    joined = lookup(joined, catalogue, "movie_id")

    row_checks = field_error_conditions() | {
        "unknown_movie": col("movie_id").isNotNull() & col("listed").isNull(),
        "no_release_year": col("listed") & col("year_release").isNull(),
        "before_release": F.year(utc_date(col("ts"))) < col("year_release"),
    }
    has_both_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    duplicate_checks = {
        "exact_copy": col("is_copy"),
        "repeated_pair": has_both_ids
        & (col("is_copy") | (rating_event != col("earliest"))),
    }
    original_and_duplicates = array_from_exprs(
        [
            "struct(false AS is_copy, 1L AS copies)",
            "struct(true AS is_copy, n - 1 AS copies)",
        ]
    )
    return (
        joined.where(greatest(col("earliest").isNotNull(), *row_checks.values()))
        .groupBy(*RATING_COLUMNS, "earliest", "listed", "year_release")
        .agg(count("*").alias("n"))
        .select("*", inline(original_and_duplicates))
        .where(col("copies") > 0)
        .withColumn("failed_checks", _failed_check_names(row_checks | duplicate_checks))
        .where(size("failed_checks") > 0)
        .select(*RATING_COLUMNS, "copies", "failed_checks")
    )


def count_failures(failing_rows: DataFrame, n_rows: int) -> DataFrame:
    """Count :func:`find_failing_rows` failures per check, out of ``n_rows``, including zeros."""
    counts = array_from_exprs(
        f"struct('{name}' AS check_name, "
        f"coalesce(sum(if(array_contains(failed_checks, '{name}'), copies, 0)), 0) AS n_failed)"
        for name in CHECKS
    )
    return (
        failing_rows.agg(counts.alias("counts"))
        .select(inline("counts"), lit(n_rows).cast("long").alias("n_rows"))
        .withColumn("failed_share", try_divide("n_failed", "n_rows"))
    )


def find_rated_before_release(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies with ratings dated before the release year in their title.

    Many early raters suggest an incorrect title; a single one suggests an incorrect timestamp.
    """
    is_early = col("years_lapsed") < 0
    conflicts = (
        with_time_features(ratings, extract_release_years(movies))
        .groupBy("movie_id")
        .agg(
            count("*").alias("n"),
            count_if(is_early).alias("n_early"),
            count_distinct(when(is_early, col("user_id"))).alias("n_early_users"),
            F.min("years_lapsed").alias("min_years_lapsed"),
        )
        .where(col("n_early") > 0)
    )
    year = release_year(col("title")).alias("year_release")
    return with_titles(conflicts, movies).select(
        "movie_id", "title", year, *conflicts.columns[1:]
    )
