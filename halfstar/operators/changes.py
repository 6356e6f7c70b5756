"""Rating changes: per-user revisions over time, and feature drift between two tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.functions.scale import floor_to_power


def summarize_rating_revisions(ratings: DataFrame) -> DataFrame:
    """Compare each user's first and last rating of a movie, bucketed by the days between them.

    ``days_band`` is the largest power of ten not above the gap, with the gap rounded up to whole
    days. If both ratings are the user's true opinion plus independent noise, ``noise`` is the
    standard deviation of that noise, which is a lower bound on any predictor's error.

    Band 0 holds user-movie pairs with different ratings in the same second. Their order is unknown,
    so ``mean_change`` is null. Pairs with only exact duplicates count as rated once and are excluded.
    """
    event = struct("ts", "rating")
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.min(event).alias("first"), F.max(event).alias("last")
    )
    gap_days = ceil((col("last.ts").cast("double") - col("first.ts")) / SECONDS_PER_DAY)
    change = col("last.rating") - col("first.rating")
    return (
        pairs.where("first != last")
        .groupBy(
            when(gap_days > 0, floor_to_power(gap_days, 10))
            .otherwise(0)
            .alias("days_band")
        )
        .agg(
            count("*").alias("n_pairs"),
            count_if(change != 0).alias("n_changed"),
            avg(when(gap_days > 0, change)).alias("mean_change"),
            sqrt(avg(change * change) / 2).alias("noise"),
        )
    )


def compute_feature_drift(
    before: DataFrame, after: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Return the row count and share of each integer feature value in both tables.

    ``distance`` is the feature's total variation distance: the share of rows that would have to
    change value to make the two distributions equal. Null is treated as a separate value.
    """
    feature_cols = [
        feature.cast("int").alias(name) for name, feature in features.items()
    ]
    combined = before.select(*feature_cols, lit(False).alias("later")).union(
        after.select(*feature_cols, lit(True))
    )
    counts = combined.groupBy(*features).agg(
        count_if(~col("later")).alias("n_before"), count_if("later").alias("n_after")
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        f"share_{side}": try_divide(
            f"n_{side}", F.sum(f"n_{side}").over(feature_window)
        )
        for side in ("before", "after")
    }
    share_diff = F.abs(col("share_after") - col("share_before"))
    return (
        counts.unpivot(["n_before", "n_after"], list(features), "feature", "key_value")
        .groupBy("feature", "key_value")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .withColumns(shares)
        .withColumn("distance", F.sum(share_diff).over(feature_window) / 2)
    )
