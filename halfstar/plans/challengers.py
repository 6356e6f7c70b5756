"""Challenger jobs that aim to outperform the additive model with extra features or other models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import additive, extra_effects, neighbourhood
from halfstar.models.boosting import predict_with_boosting
from halfstar.models.stacking import predict_stacked
from halfstar.operators.features import TIME_COLUMNS
from halfstar.plans.inputs import load_holdout_with_features, load_holdout
from halfstar.sources.tables import read_table, usable_ratings


def model_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each genre's effect on top of the regularised model, with RMSE before and after."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    movies = read_table(spark, data_dir, "movies")
    return extra_effects.evaluate_genre_effect(
        additive.fit(holdout.train), holdout, movies
    )


def model_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the effect of a user's daily rating count, with RMSE before and after adding it."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return extra_effects.evaluate_daily_activity_effect(
        additive.fit(holdout.train), holdout
    )


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbours by cosine similarity of rating residuals."""
    return neighbourhood.fit(usable_ratings(spark, data_dir)).neighbours


def model_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the validation set using each user's training ratings of similar movies."""
    holdout = load_holdout(spark, data_dir, output_dir)
    return neighbourhood.fit(holdout.train).predict(holdout.validation)


def model_bias_plus_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the validation set with the regularised model plus a factorisation of its residuals."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return predict_stacked(holdout.train, holdout.validation).drop(*TIME_COLUMNS)


def model_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the validation set with boosted trees trained on movie, user and time features."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return predict_with_boosting(holdout.train, holdout.validation).drop(*TIME_COLUMNS)
