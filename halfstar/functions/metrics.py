"""Error metrics and the constants used to compare them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, sqrt

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96

# Round sums to this many decimals before ranking, so that summation order cannot break ties.
COMPARISON_DECIMALS = 9


def squared_error(prediction: Column) -> Column:
    """Return the squared difference between a prediction and the ``rating`` column."""
    error = prediction - col("rating")
    return error * error


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null predictions."""
    return sqrt(avg(squared_error(prediction)))
