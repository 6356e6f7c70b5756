"""Jobs that train, evaluate and apply the matrix factorisation model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.metrics import rmse
from halfstar.models import factors, recommending
from halfstar.models.factor_tuning import run_grid_search
from halfstar.models.factors import FactorModel
from halfstar.plans.inputs import load_holdout
from halfstar.session import run_concurrently
from halfstar.sources import versions
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import checkpointed, resolve_output_dir
from halfstar.sources.tables import read_table, read_valid_messages, usable_ratings

MODEL_FOLDER = "factor_model"

logger = logging.getLogger(__name__)


def publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactorModel:
    """Fit the model on all ratings, publish it as ``factor_model`` and return the saved copy."""
    model = factors.fit(usable_ratings(spark, data_dir))
    with versions.publish(
        spark, f"{resolve_output_dir(spark, output_dir)}/{MODEL_FOLDER}"
    ) as version:
        return model.save(version)


def load_or_fit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactorModel:
    """Load the current ``factor_model``, or fit one on all ratings and publish it if missing."""
    version = output_dir and versions.latest(spark, f"{output_dir}/{MODEL_FOLDER}")
    return (
        FactorModel.load(version)
        if version
        else publish_model(spark, data_dir, output_dir)
    )


def mf_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, publish and return ten latent factors for every user and movie in the ratings."""
    return publish_model(spark, data_dir, output_dir).vectors()


def mf_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training RMSE, objective and relative objective decrease for each iteration.

    The objective never increases. Once the decrease is negligible, further iterations are not
    worth their cost.
    """
    rows, prev_objective = [], None
    for iteration, metrics in enumerate(
        factors.fit(usable_ratings(spark, data_dir)).curve, 1
    ):
        objective_drop = (
            1 - metrics.objective / prev_objective if prev_objective else None
        )
        rows.append((iteration, metrics.train_rmse, metrics.objective, objective_drop))
        prev_objective = metrics.objective
    schema = "pass_no int, train_rmse double, objective double, objective_drop double"
    return create_literal_df(spark, rows, schema)


def model_factorization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the validation set with a factor model fitted on the training set.

    Publishes the predictions and their RMSE to ``factor_validation`` and logs the RMSE.
    """
    holdout = load_holdout(spark, data_dir, output_dir)
    predictions = factors.fit(holdout.train).predict(holdout.validation)
    validation_dir = f"{resolve_output_dir(spark, output_dir)}/factor_validation"
    with versions.publish(spark, validation_dir) as version:
        written = version.write("predictions", predictions, rmse=rmse(col("pred")))
        metrics = (written.rows, written.stats["rmse"])
        version.write(
            "error", create_literal_df(spark, [metrics], "n bigint, rmse double")
        )
    logger.info("Factorisation on %s validation rows: RMSE %s", *metrics)
    return written.frame


def mf_tuning_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return errors for a 3x3 rank and penalty grid within the training set, flagging the best."""
    return run_grid_search(load_holdout(spark, data_dir, output_dir).train)


def mf_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every request with the saved model, falling back to the mean if a vector is missing."""
    requests = read_table(spark, data_dir, "score_requests").drop("ts")
    return load_or_fit_model(spark, data_dir, output_dir).score(requests)


def mf_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend each user's top ten unrated catalogue movies, as scored by the saved model."""
    model = load_or_fit_model(spark, data_dir, output_dir)
    movies = read_table(spark, data_dir, "movies")
    return recommending.recommend(model, usable_ratings(spark, data_dir), movies=movies)


def mf_similar_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each rated movie's ten nearest neighbours by cosine similarity of saved vectors."""
    return recommending.find_similar_movies(
        load_or_fit_model(spark, data_dir, output_dir)
    )


def mf_fold_in_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute vectors for new users in the feed from saved movie vectors, without retraining."""
    return load_or_fit_model(spark, data_dir, output_dir).fold_in(
        read_valid_messages(spark, data_dir)
    )


def mf_hit_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count how many of each user's liked validation movies are in their top ten recommendations."""
    holdout = load_holdout(spark, data_dir, output_dir)
    model, liked_pairs = run_concurrently(
        spark,
        lambda: factors.fit(holdout.train),
        lambda: checkpointed(
            recommending.get_new_liked_pairs(holdout.train, holdout.validation)
        ).frame,
    )
    return recommending.compute_hit_rates(
        recommending.recommend(model, holdout.train, users=liked_pairs), liked_pairs
    )
