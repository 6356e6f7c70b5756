"""Tests for histogram-based gradient-boosted trees, using MLlib as the reference."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from halfstar.models import trees


def test_histogram_tree_predictions_match_mllib(spark):
    train_df = spark.range(4_000).selectExpr(
        "pmod(hash(id, 1), 12) AS a",
        "pmod(hash(id, 2), 20) / 4 - 2 AS b",
        "sin(a) * b + hash(id, 3) / pow(2, 32) AS label",
    )
    actual_df = trees.fit(
        train_df, ["a", "b"], "label", count=2, depth=3, step=0.25
    ).predict(train_df)
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(actual_df)
    estimator = GBTRegressor(maxIter=2, maxDepth=3, stepSize=0.25)
    prediction_pairs = (
        estimator.fit(assembled_df)
        .transform(assembled_df)
        .select("pred", "prediction")
        .collect()
    )
    np.testing.assert_allclose(*np.transpose(prediction_pairs), atol=1e-9)
