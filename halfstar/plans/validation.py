"""Jobs that tune the additive model on the training set and evaluate it on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.models import additive, backtest, diagnostics, evaluation, online, tuning
from halfstar.models.additive import UNSHRUNK, ModelVariant
from halfstar.operators.features import TIME_COLUMNS, with_rating_time
from halfstar.operators.splitting import TUNING_SAMPLE_SPEC
from halfstar.plans.inputs import load_holdout_with_features
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import usable_ratings
from halfstar.sources.versions import publish_table


def bias_ladder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate seven nested unregularized models: the global mean, then one more effect each."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    model = additive.fit(holdout.train, [UNSHRUNK])
    return evaluation.ladder(model, holdout.train, holdout.validation)


def lambda_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each penalty from 0 to 10 on 20% of the training set and flag the best."""
    return tuning.sweep(
        load_holdout_with_features(
            spark, data_dir, output_dir, TUNING_SAMPLE_SPEC
        ).for_tuning()
    )


def lambda_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate each penalty on the training set; return its five-fold error and spread."""
    return tuning.cross_validate(
        load_holdout_with_features(spark, data_dir, output_dir).train
    )


def model_regularized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty, refit on the full training set and return one row of validation metrics."""
    holdout = load_holdout_with_features(
        spark, data_dir, output_dir, TUNING_SAMPLE_SPEC
    )
    penalty = tuning.best_penalty(tuning.sweep(holdout.for_tuning()))
    model = additive.fit(holdout.train, [ModelVariant(penalty)])
    metrics = evaluation.errors(model.attach(holdout.validation), [model.prediction()])
    return metrics.select(
        lit(penalty).alias("lam"),
        lit(model.n).cast("long").alias("n_train"),
        lit(model.mu).cast("double").alias("mu"),
        *metrics.columns[1:],
    )


def prediction_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``validation_predictions`` with each row's prediction and contributing effects."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    predictions = (
        additive.fit(holdout.train).explain(holdout.validation).drop(*TIME_COLUMNS)
    )
    return publish_table(
        predictions, resolve_output_dir(spark, output_dir), "validation_predictions"
    )


def error_by_support(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down the regularized model's errors by user and movie training rating counts."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return diagnostics.errors_by_support(
        additive.fit(holdout.train), holdout.validation
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare predicted and actual ratings, and measure the gain from clipping to the scale."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return diagnostics.compute_calibration(
        additive.fit(holdout.train), holdout.validation
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the regularized model without each effect in turn and return the validation errors."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return diagnostics.run_ablation(holdout.train, holdout.validation)


def ladder_gain_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each added effect's gain with a 95% confidence interval to assess significance."""
    holdout = load_holdout_with_features(spark, data_dir, output_dir)
    return diagnostics.compute_gain_intervals(
        additive.fit(holdout.train, [UNSHRUNK]), holdout.validation
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie-and-user model on each year, training on all earlier years."""
    return backtest.compute_yearly_errors(
        with_rating_time(usable_ratings(spark, data_dir))
    )


def replay_rating_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``replayed_ratings``: each rating with the online model's state just before it."""
    replayed = online.replay_ratings(usable_ratings(spark, data_dir))
    return publish_table(
        replayed, resolve_output_dir(spark, output_dir), "replayed_ratings"
    )
