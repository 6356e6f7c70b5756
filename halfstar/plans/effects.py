"""Jobs that fit the additive model on all ratings and use it for scoring and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.models import additive, content, joint, popularity
from halfstar.models.additive import SHRUNK, TIME_EFFECTS, UNSHRUNK, AdditiveModel
from halfstar.operators.features import with_time_features, with_titles
from halfstar.plans.inputs import load_release_years, load_ratings_with_features
from halfstar.sources import versions
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import read_table, usable_ratings

MODEL_FOLDER = "additive_model"


def publish_model(train: DataFrame, output_dir: str) -> DataFrame:
    """Fit and publish the regularised model as the current ``additive_model``; return its rows."""
    model = additive.fit(train)
    with versions.publish(
        train.sparkSession, f"{output_dir}/{MODEL_FOLDER}"
    ) as version:
        return model.save(version)


def load_or_fit_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> AdditiveModel:
    """Load the current ``additive_model``, or fit one on all ratings and publish it if missing."""
    model_dir = f"{output_dir}/{MODEL_FOLDER}"
    if versions.latest(spark, model_dir) is None:
        publish_model(load_ratings_with_features(spark, data_dir), output_dir)
    return AdditiveModel.load(versions.get_current_version(spark, model_dir))


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating minus the global mean."""
    return additive.fit(
        usable_ratings(spark, data_dir), [UNSHRUNK], depth=1
    ).effect_table("b_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean residual after subtracting the movie means from their ratings."""
    return additive.fit(
        usable_ratings(spark, data_dir), [UNSHRUNK], depth=2
    ).effect_table("b_u")


def time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularised month, release year, rating year and age effects, net of movie and user."""
    effects = additive.fit(
        load_ratings_with_features(spark, data_dir), [UNSHRUNK]
    ).effect_rows(TIME_EFFECTS)
    return effects.withColumn("key_value", col("key_value").cast("int"))


def shrunk_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the global mean and the six effects, regularised with penalty 5."""
    return publish_model(
        load_ratings_with_features(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def joint_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six effects jointly by regularised least squares with penalty 5."""
    return joint.fit(load_ratings_with_features(spark, data_dir)).effect_rows()


def bias_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every request with the saved model and publish ``request_predictions``.

    Unseen keys, such as a new user or a future year, contribute zero to the prediction and are
    counted in ``n_unseen``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model = load_or_fit_model(spark, data_dir, output_dir)
    requests = read_table(spark, data_dir, "score_requests")
    scored = model.score(
        with_time_features(requests, load_release_years(spark, data_dir))
    )
    predictions = scored.select("request_id", "pred", "n_unseen")
    return versions.publish_table(predictions, output_dir, "request_predictions")


def best_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies, with and without regularisation.

    Regularisation keeps movies with very few ratings from dominating the lists.
    """
    model = additive.fit(usable_ratings(spark, data_dir), [UNSHRUNK, SHRUNK], depth=1)
    ranked_movies = with_titles(
        popularity.get_best_and_worst_movies(model),
        read_table(spark, data_dir, "movies"),
    )
    return ranked_movies.select(
        "lam", "list_name", "place", "movie_id", "title", "n", "b_i"
    )


def bias_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated catalogue movies by regularised movie effect."""
    ratings = usable_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return popularity.recommend(additive.fit(ratings, depth=1), ratings, movies)


def content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unrated catalogue movies that best match each user's genre preferences."""
    ratings = usable_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return content.recommend(additive.fit(ratings, depth=1), ratings, movies)
