"""Stacked model: a matrix factorisation fitted to the additive model's residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from halfstar.models import additive, factors
from halfstar.models.packed import pack_ratings
from halfstar.sources.scratch import staged


def predict_stacked(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit both models on ``train``; add the additive ``base`` and combined ``pred`` to ``rows``."""
    packed = pack_ratings(train)
    additive_model = additive.fit(train, packed=packed)
    if packed and additive.can_broadcast_movie_effects(additive_model):
        residuals = additive.residuals(additive_model, packed)
    else:
        columns = "user_id", "movie_id", "rating - base AS rating"
        residuals = staged(
            additive_model.score(train, "base").selectExpr(*columns)
        ).frame
    factor_model = factors.fit(residuals)
    pred = col("base") + coalesce("product", lit(0.0))
    scored = factor_model.predict(additive_model.score(rows, "base"), "product")
    return scored.select(*rows.columns, "base", pred.alias("pred"))
