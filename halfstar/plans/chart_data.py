"""Jobs that each compute the data for one chart from the full ratings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.models import additive
from halfstar.models.additive import TIME_EFFECTS, UNSHRUNK, AdditiveModel
from halfstar.operators import charts
from halfstar.operators.features import with_rating_time
from halfstar.operators.trends import fit_binned_trends, fit_calendar_trends
from halfstar.plans.inputs import load_ratings_with_features
from halfstar.sources.tables import usable_ratings


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating counts per movie on a log scale."""
    return charts.activity_histogram(usable_ratings(spark, data_dir), "movie_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating counts per user on a log scale."""
    return charts.activity_histogram(usable_ratings(spark, data_dir), "user_id")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating values."""
    return charts.star_histogram(usable_ratings(spark, data_dir))


def rating_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating years, stacked by whole-star rating."""
    return charts.year_histogram(with_rating_time(usable_ratings(spark, data_dir)))


def rating_density_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating density per calendar month, using a shared bandwidth for comparability."""
    return charts.monthly_densities(with_rating_time(usable_ratings(spark, data_dir)))


def release_year_density_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release year density per whole-star rating, with its share of the total."""
    return charts.stacked_star_densities(
        load_ratings_with_features(spark, data_dir), "year_release"
    )


def years_lapsed_density_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movie age density per whole-star rating, with its share of the total."""
    return charts.stacked_star_densities(
        load_ratings_with_features(spark, data_dir), "years_lapsed"
    )


def fit_time_trends(model: AdditiveModel) -> DataFrame:
    """Fit a LOESS curve to each time effect of a model, weighting all non-null keys equally."""
    points = model.effect_rows(TIME_EFFECTS).where(col("key_value").isNotNull())
    return fit_calendar_trends(
        points.selectExpr("effect", "double(key_value) x", "effect_value y")
    )


def fit_id_trends(model: AdditiveModel) -> DataFrame:
    """Fit LOESS curves to user effects by user ID and to movie effects by log10 of movie ID."""
    x_expr = "if(effect = 'b_i', log10(key_value), key_value) AS x"
    points = model.effect_rows(["b_i", "b_u"]).selectExpr(
        "effect", x_expr, "effect_value AS y"
    )
    return fit_binned_trends(points.where(col("x").isNotNull()))


def time_effect_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LOESS curves with 95% confidence bands for the four unregularised time effects."""
    return fit_time_trends(
        additive.fit(load_ratings_with_features(spark, data_dir), [UNSHRUNK])
    )


def id_effect_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LOESS curves with 95% confidence bands for movie and user effects by ID."""
    return fit_id_trends(
        additive.fit(usable_ratings(spark, data_dir), [UNSHRUNK], depth=2)
    )
