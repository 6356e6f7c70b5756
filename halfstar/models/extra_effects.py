"""Candidate effects on top of the additive model, evaluated on the validation set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    first,
    floor,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.functions.scale import floor_to_power
from halfstar.functions.text import genre_list
from halfstar.models.additive import AdditiveModel
from halfstar.operators.lookup import lookup
from halfstar.operators.splitting import Holdout
from halfstar.sources.scratch import checkpointed


def _residual_moments(
    model: AdditiveModel, split: Holdout, *keys: Column | str
) -> DataFrame:
    """Compute each group's training residual sum and validation residual mean and variance.

    These statistics suffice to fit and evaluate any effect that is constant within each group,
    which avoids joining the new effect back to the ratings.
    """
    is_train = col("side") == "train"
    residual = col("residual")
    return (
        model.attach(split.labelled())
        .withColumn("residual", col("rating") - model.estimate())
        .groupBy(*keys)
        .agg(
            count_if(is_train).alias("n_train"),
            F.sum(when(is_train, residual).otherwise(0.0)).alias("train_sum"),
            count_if(~is_train).alias("n"),
            avg(when(~is_train, residual)).alias("mean"),
            var_pop(when(~is_train, residual)).alias("variance"),
        )
    )


def _regularized_effect(model: AdditiveModel) -> Column:
    return try_divide(F.sum("train_sum"), F.sum("n_train") + model.variants[0].penalty)


def _adjusted_mse(adjustment: Column | float) -> Column:
    """Return an aggregate for the validation MSE after adding ``adjustment`` to the predictions."""
    sum_squared_errors = col("n") * (col("variance") + (col("mean") - adjustment) ** 2)
    return try_divide(F.sum(sum_squared_errors), F.sum("n"))


def evaluate_genre_effect(
    model: AdditiveModel, split: Holdout, movies: DataFrame
) -> DataFrame:
    """Return each genre's effect ``b_g`` and its validation RMSE before and after adding genres.

    Each movie is adjusted by the mean effect of its genres and is counted in each of them.
    """
    movie_genres = movies.select(
        "movie_id", explode(genre_list(col("genres"))).alias("genre")
    )
    movie_moments = checkpointed(
        _residual_moments(model, split, "movie_id").join(movie_genres, "movie_id")
    )
    genre_effects = checkpointed(
        movie_moments.frame.where(col("n_train") > 0)
        .groupBy("genre")
        .agg(_regularized_effect(model).alias("b_g"))
    )
    return (
        lookup(movie_moments.frame, genre_effects, "genre")
        .where(col("b_g").isNotNull())
        .withColumn("adjustment", avg("b_g").over(Window.partitionBy("movie_id")))
        .groupBy("genre")
        .agg(
            F.sum("n_train").alias("n_train"),
            first("b_g").alias("b_g"),
            F.sum("n").alias("n"),
            sqrt(_adjusted_mse(0.0)).alias("rmse_before"),
            sqrt(_adjusted_mse(col("adjustment"))).alias("rmse_after"),
        )
    )


def evaluate_daily_activity_effect(model: AdditiveModel, split: Holdout) -> DataFrame:
    """Return each daily activity band's effect ``b_d`` and validation RMSE before and after it.

    Bands bin the number of ratings per user and UTC day by powers of two. They distinguish
    deliberate, one-off ratings from those made in bulk sessions.
    """
    day = floor(col("ts") / SECONDS_PER_DAY).alias("day")
    band = floor_to_power(col("n_train") + col("n"), 2).alias("band")
    band_stats = (
        _residual_moments(model, split, "user_id", day)
        .groupBy(band)
        .agg(
            F.sum("n_train").alias("n_train"),
            coalesce(_regularized_effect(model), lit(0.0)).alias("b_d"),
            F.sum("n").alias("n"),
            try_divide(F.sum(col("n") * col("mean")), F.sum("n")).alias("mean"),
            _adjusted_mse(0.0).alias("before"),
        )
    )
    mse_after = col("before") + col("b_d") * (col("b_d") - 2 * col("mean"))
    return band_stats.select(
        "band",
        "n_train",
        "b_d",
        "n",
        sqrt("before").alias("rmse_before"),
        sqrt(F.abs(mse_after)).alias("rmse_after"),
    )
