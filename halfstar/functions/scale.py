"""Rating scale bounds, validation and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, greatest, least, length, lit, rint

MIN_RATING = 0.0
MAX_RATING = 5.0


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is between 0 and 5 inclusive. NaN is out of range."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_valid_rating_row() -> Column:
    """Check whether a row has a user, movie, timestamp and in-range rating. Never returns null."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("ts").isNotNull()
        & col("rating").isNotNull()
        & is_in_rating_range(col("rating"))
    )


def field_error_conditions() -> dict[str, Column]:
    """Return the conditions that fail :func:`is_valid_rating_row`, keyed by error name."""
    return {
        "null_user": col("user_id").isNull(),
        "null_movie": col("movie_id").isNull(),
        "null_rating": col("rating").isNull(),
        "null_ts": col("ts").isNull(),
        "off_scale": ~is_in_rating_range(col("rating")),
    }


def whole_stars(rating: Column) -> Column:
    """Round a rating to whole stars, using half-to-even so that half stars add no overall bias."""
    return rint(rating).cast("int")


def clip_prediction(prediction: Column) -> Column:
    """Clip a non-null prediction to the rating range."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), prediction))


def floor_to_power(count: Column, base: int) -> Column:
    """Round a positive count down to the nearest power of ``base``.

    Counting digits is exact, whereas a floating-point logarithm can fall just below an integer.
    """
    n_digits = length(conv(count.cast("string"), 10, base))
    return F.pow(lit(base), n_digits - 1).cast("long")
