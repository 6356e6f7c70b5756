"""Gradient-boosted regression trees over movie, user and time features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from halfstar.models import additive
from halfstar.models.additive import AdditiveModel
from halfstar.models.trees import fit as fit_trees
from halfstar.operators.features import TIME_COLUMNS

FEATURE_COLUMNS = ("b_i", "b_u", "n_b_i", "n_b_u", *TIME_COLUMNS)

NUM_TREES = 6
TREE_DEPTH = 4
STEP_SIZE = 0.25

# Sentinel for a missing year or age. It is below every real value, so one split can isolate it.
_MISSING_VALUE = -1e9


def predict_with_boosting(
    train: DataFrame,
    rows: DataFrame,
    num_trees: int = NUM_TREES,
    leave_one_out: bool = False,
) -> DataFrame:
    """Fit boosted trees on ``train``, and add ``b_i``, ``b_u`` and ``pred`` to ``rows``.

    A training row's own rating leaks into its effects, so the trees overfit to the effects of
    users with few ratings. ``leave_one_out`` removes that target leakage from the training features.
    """
    effects = additive.fit(train, depth=2)
    features = {
        f"x_{name}": coalesce(name, lit(_MISSING_VALUE)) for name in FEATURE_COLUMNS
    }
    scoring_df = _with_effects(effects, rows).withColumns(features)
    if not effects.n:
        return scoring_df.select(*rows.columns, "b_i", "b_u", col("mu").alias("pred"))

    train_with_effects = (
        _with_leave_one_out_effects if leave_one_out else _with_effects
    )(effects, train)
    training_df = train_with_effects.withColumns(features)
    ensemble = fit_trees(
        training_df, list(features), "rating", num_trees, TREE_DEPTH, STEP_SIZE
    )
    return ensemble.predict(scoring_df).select(*rows.columns, "b_i", "b_u", "pred")


def _with_effects(effects: AdditiveModel, rows: DataFrame) -> DataFrame:
    return effects.attach(rows).withColumns(
        {"b_i": expr("b_i[0]"), "b_u": expr("b_u[0]")}
    )


def _with_leave_one_out_effects(effects: AdditiveModel, train: DataFrame) -> DataFrame:
    """Add effects and counts that exclude each training row's own rating."""
    row_residuals = {"b_i": expr("rating - mu"), "b_u": expr("rating - mu - b_i")}
    columns = {}
    for name, residual in row_residuals.items():
        weight = col(f"n_{name}") + effects.variants[0].penalty
        columns[name] = (col(name) * weight - residual) / (weight - 1)
        columns[f"n_{name}"] = col(f"n_{name}") - 1
    return _with_effects(effects, train).withColumns(columns)
