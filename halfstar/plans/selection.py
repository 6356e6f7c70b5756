"""Model selection for scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.metrics import rmse
from halfstar.models import additive, factors
from halfstar.models.additive import AdditiveModel
from halfstar.models.factors import FactorModel
from halfstar.plans.inputs import get_or_create_split
from halfstar.session import map_concurrently
from halfstar.sources import versions
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import resolve_output_dir

BEST_FOLDER = "best_model"

# Fit function and model class for each model family, in tie-break order.
_FAMILIES = {
    "additive": (additive.fit, AdditiveModel),
    "factors": (factors.fit, FactorModel),
}
_SCHEMA = (
    "model string, n_train bigint, n bigint, n_parameters bigint, rmse double, exact_rmse double, "
    "published boolean"
)


def publish_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both final models on the stored split, and publish the better one as ``best_model``.

    Both are saved under ``candidates`` and reloaded before evaluation. Nothing is published if the
    validation set is empty. ``exact_rmse`` is null when the RMSE depends on the solver.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    split = get_or_create_split(spark, data_dir, output_dir)
    train = split.read("train")
    validation = split.read("validation")

    def fit_and_evaluate(
        family: str,
    ) -> tuple[AdditiveModel | FactorModel, float | None]:
        fit, model_cls = _FAMILIES[family]
        with versions.publish(spark, f"{output_dir}/candidates/{family}") as version:
            fit(train.frame).save(version)
        saved_model = model_cls.load(version)
        return (
            saved_model,
            saved_model.score(validation.frame).agg(rmse(col("pred"))).first()[0],
        )

    results = dict(zip(_FAMILIES, map_concurrently(spark, fit_and_evaluate, _FAMILIES)))
    best_family = (
        min(results, key=lambda family: results[family][1]) if validation.rows else None
    )
    if best_family:
        model, validation_rmse = results[best_family]
        metadata = {"family": best_family, "rmse": validation_rmse, "split": split.path}
        with versions.publish(
            spark, f"{output_dir}/{BEST_FOLDER}", **metadata
        ) as version:
            model.save(version)

    rows = []
    for family, (model, validation_rmse) in results.items():
        counts = train.rows, validation.rows, model.n_parameters
        exact_rmse = validation_rmse if family == "additive" else None
        rows.append(
            (family, *counts, validation_rmse, exact_rmse, family == best_family)
        )
    return create_literal_df(spark, rows, _SCHEMA)


def best_model(spark: SparkSession, output_dir: str) -> AdditiveModel | FactorModel:
    """Load the published best model. Either type can ``score`` rows with the modelling columns."""
    version = versions.get_current_version(spark, f"{output_dir}/{BEST_FOLDER}")
    _, model_cls = _FAMILIES[version.notes["family"]]
    return model_cls.load(version)
