"""Point-in-time movie and user effects for every timestamp in the rating log.

Each rating is predicted from strictly earlier ones, so there is no target leakage. The outputs can
be used as features for another model, or to measure error without a holdout set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from halfstar.models.additive import SHRUNK
from halfstar.operators.timelines import (
    ROWS_PER_TIME_BUCKET,
    TimeBuckets,
    with_prior_totals,
)
from halfstar.sources.scratch import staged
from halfstar.sources.tables import RATING_COLUMNS, SCHEMAS

_SUMS_SCHEMA = "slab int, key bigint, n bigint, total double"
_OUTPUT_COLUMNS = ("n_movie", "n_user", "mu", "b_i", "b_u", "pred")
_OUTPUT_SCHEMA = (
    "n_movie bigint, n_user bigint, mu double, b_i double, b_u double, pred double"
)
# Values of the "kind" column, which identifies the type of running total.
_OVERALL, _MOVIE, _USER = range(3)


def replay_ratings(
    ratings: DataFrame,
    penalty: float = SHRUNK.penalty,
    rows_per_slab: range = ROWS_PER_TIME_BUCKET,
) -> DataFrame:
    """Add point-in-time features and the resulting ``pred`` to each valid rating.

    ``mu`` is the mean of all prior ratings. ``b_i`` is the regularised mean deviation of the
    movie's ``n_movie`` prior ratings from ``mu``. ``b_u`` is the regularised mean residual of the
    user's ``n_user`` prior ratings, each using ``mu`` and ``b_i`` as of its own timestamp. Ratings
    at the earliest timestamp have no mean or prediction, and contribute a residual of 0.
    """

    def regularised_mean(total: pd.Series, count: pd.Series) -> pd.Series:
        return (total / (count + penalty).replace(0, np.nan)).fillna(0.0)

    def with_movie_effects(
        bucket: pd.DataFrame, prior_totals: pd.DataFrame
    ) -> pd.DataFrame:
        overall_totals, movie_totals = (
            prior_totals[prior_totals["kind"] == kind] for kind in (_OVERALL, _MOVIE)
        )
        bucket = with_prior_totals(
            bucket.assign(all=0), "all", "rating", "n_all", "stars", overall_totals
        )
        bucket["mu"] = bucket["stars"] / bucket["n_all"]
        bucket = with_prior_totals(
            bucket, "movie_id", "rating", "n_movie", "stars", movie_totals
        )
        bucket["b_i"] = regularised_mean(
            bucket["stars"] - bucket["n_movie"] * bucket["mu"], bucket["n_movie"]
        )
        bucket["residual"] = (bucket["rating"] - bucket["mu"] - bucket["b_i"]).fillna(
            0.0
        )
        return bucket

    def sum_user_residuals(
        bucket: pd.DataFrame, prior_totals: pd.DataFrame
    ) -> pd.DataFrame:
        by_user = with_movie_effects(bucket, prior_totals).groupby(
            ["slab", "user_id"], as_index=False
        )
        return (
            by_user["residual"]
            .agg(n="size", total="sum")
            .rename(columns={"user_id": "key"})
        )

    def compute_features(
        bucket: pd.DataFrame, prior_totals: pd.DataFrame
    ) -> pd.DataFrame:
        bucket = with_movie_effects(
            bucket.sort_values("ts", ignore_index=True), prior_totals
        )
        user_totals = prior_totals[prior_totals["kind"] == _USER]
        bucket = with_prior_totals(
            bucket, "user_id", "residual", "n_user", "residuals", user_totals
        )
        bucket["b_u"] = regularised_mean(bucket["residuals"], bucket["n_user"])
        bucket["pred"] = bucket["mu"] + bucket["b_i"] + bucket["b_u"]
        return bucket[[*RATING_COLUMNS, *_OUTPUT_COLUMNS]]

    buckets = TimeBuckets.of(ratings, rows_per_slab)
    bucketed = buckets.assign(
        ratings.select(*RATING_COLUMNS), salt=xxhash64(*RATING_COLUMNS)
    )
    by_movie = bucketed.groupBy("slab", col("movie_id").alias("key"))
    movie_sums = staged(
        by_movie.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    ).frame
    overall_sums = movie_sums.groupBy("slab").agg(
        lit(0), F.sum("n"), F.sum("total"), lit(_OVERALL)
    )
    rating_sums = movie_sums.withColumn("kind", lit(_MOVIE)).union(overall_sums)
    prior_ratings = staged(buckets.before(rating_sums, "kind", "key")).frame

    # Residuals depend on the prior rating totals, so the time buckets are processed twice.
    first_pass = buckets.grouped(bucketed).cogroup(buckets.grouped(prior_ratings))
    prior_residuals = buckets.before(
        first_pass.applyInPandas(sum_user_residuals, _SUMS_SCHEMA), "key"
    )
    all_prior_totals = prior_ratings.unionByName(
        prior_residuals.withColumn("kind", lit(_USER))
    )
    second_pass = buckets.grouped(bucketed).cogroup(buckets.grouped(all_prior_totals))
    return second_pass.applyInPandas(
        compute_features, f"{SCHEMAS['ratings']}, {_OUTPUT_SCHEMA}"
    )
