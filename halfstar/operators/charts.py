"""Data for the standard rating charts, independent of any plotting library.

Functions that take a ``weight`` column also accept pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log10

from halfstar.functions.scale import whole_stars
from halfstar.operators.distributions import (
    density_shares,
    histogram,
    shared_bandwidth_densities,
)

# Years are integers, so their densities need a wider bandwidth to look smooth.
YEAR_BANDWIDTH_MULTIPLIER = 7


def _with_stars(df: DataFrame) -> DataFrame:
    return df.withColumn("stars", whole_stars(col("rating")))


def activity_histogram(ratings: DataFrame, key: str) -> DataFrame:
    """Bin users or movies by the base-10 logarithm of their rating count."""
    activity = ratings.groupBy(key).agg(log10(count("*")).alias("activity"))
    return histogram(activity, "activity")


def star_histogram(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Bin ratings by value."""
    return histogram(df, "rating", weight=weight)


def year_histogram(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Bin ratings by the year they were given, stacked by whole stars."""
    return histogram(_with_stars(df), "year_rating", "stars", weight)


def monthly_densities(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Estimate the density of rating values for each calendar month."""
    return shared_bandwidth_densities(df, "rating", "month_rating", weight)


def stacked_star_densities(
    df: DataFrame, year_col: str, weight: str | None = None
) -> DataFrame:
    """Estimate stacked densities of a year column, one per whole-star rating."""
    return density_shares(
        _with_stars(df), year_col, "stars", YEAR_BANDWIDTH_MULTIPLIER, weight
    )
