"""Error analysis, calibration and ablation for the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, inline, sqrt, try_divide

from halfstar.functions.arrays import array_from_exprs
from halfstar.functions.metrics import Z_95, rmse, squared_error
from halfstar.functions.scale import clip_prediction, floor_to_power
from halfstar.models import additive
from halfstar.models.additive import EFFECT_KEYS, AdditiveModel, ModelVariant
from halfstar.models.evaluation import errors, label, ladder_predictions
from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import checkpointed

CALIBRATION_BINS_PER_STAR = 4


def _predict_validation(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    predictions = model.attach(validation).withColumn("pred", model.prediction())
    return predictions.where(col("pred").isNotNull())


def errors_by_support(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    """Compute error metrics by user and movie training count, binned by powers of ten."""
    error = col("pred") - col("rating")
    return (
        _predict_validation(model, validation)
        .groupBy(
            floor_to_power(col("n_b_u"), 10).alias("user_band"),
            floor_to_power(col("n_b_i"), 10).alias("movie_band"),
        )
        .agg(
            count("*").alias("n"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mae"),
            rmse(col("pred")).alias("rmse"),
            rmse(col("mu")).alias("rmse_mean"),
        )
    )


def compute_calibration(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    """Compute the mean rating and the raw and clipped RMSE per quarter-star prediction bin."""
    pred = col("pred")
    return (
        _predict_validation(model, validation)
        .groupBy(floor(pred * CALIBRATION_BINS_PER_STAR).cast("int").alias("bin"))
        .agg(
            count("*").alias("n"),
            avg(pred).alias("mean_pred"),
            avg("rating").alias("mean_rating"),
            rmse(pred).alias("rmse"),
            rmse(clip_prediction(pred)).alias("rmse_clipped"),
        )
    )


def run_ablation(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute the validation RMSE of the full model and of a refit without each effect in turn."""
    keys = list(EFFECT_KEYS.values())
    model = additive.fit(train, [ModelVariant(left_out=key) for key in [None, *keys]])
    estimates = [model.estimate(variant) for variant in range(len(model.variants))]
    metrics = errors(model.attach(validation), estimates)
    return metrics.select(label(["none", *keys]).alias("left_out"), "n", "rmse")


def compute_gain_intervals(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    """Compute the MSE reduction from adding each effect in turn, with a 95% confidence interval.

    A user's ratings are not independent, so the standard error is clustered by user.
    """
    predictions = ladder_predictions(model)
    squared_errors = (
        squared_error(p).alias(f"e{step}") for step, p in enumerate(predictions, 1)
    )
    step_sums = array_from_exprs(
        f"struct({step} AS step, count(e{step}) AS n_user, sum(e{step - 1} - e{step}) AS gain, "
        f"sum(e{step}) AS after)"
        for step in range(2, len(predictions) + 1)
    )
    per_user = (
        model.attach(validation).select("user_id", *squared_errors).groupBy("user_id")
    )
    clusters = checkpointed(per_user.agg(step_sums.alias("sums"))).frame.select(
        inline("sums")
    )

    mse_ratio = try_divide(F.sum("after"), F.sum("after") + F.sum("gain"))
    step_gains = checkpointed(
        clusters.groupBy("step").agg(
            try_divide(F.sum("gain"), F.sum("n_user")).alias("mean_gain"),
            (100 * (1 - sqrt(mse_ratio))).alias("rmse_drop_percent"),
        )
    )
    all_steps = validation.sparkSession.range(2, len(predictions) + 1, numPartitions=1)
    padded = clusters.unionByName(
        all_steps.selectExpr("int(id) AS step", "0L AS n_user"),
        allowMissingColumns=True,
    )
    deviation = col("gain") - col("n_user") * col("mean_gain")
    std_error = try_divide(sqrt(F.sum(deviation * deviation)), F.sum("n_user"))
    margin = Z_95 * col("std_error")
    return (
        lookup(padded, step_gains, "step")
        .groupBy("step", "mean_gain", "rmse_drop_percent")
        .agg(F.sum("n_user").alias("n"), std_error.alias("std_error"))
        .withColumns({"lo": col("mean_gain") - margin, "hi": col("mean_gain") + margin})
        .select("step", "n", "mean_gain", "std_error", "lo", "hi", "rmse_drop_percent")
    )
