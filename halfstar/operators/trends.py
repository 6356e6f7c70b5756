"""LOESS trend curves with 95% confidence bands, using local quadratic fits (Cleveland, 1979).

Spark aggregates each curve's points into bins (``cells``) with a count, mean and variance. The
regression runs on these bins, whose number does not grow with the number of points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    floor,
    percentile_approx,
    signum,
    var_pop,
    when,
)

from halfstar.functions.metrics import Z_95
from halfstar.operators.lookup import lookup
from halfstar.operators.quantiles import QUARTILES
from halfstar.sources.scratch import checkpointed

GRID_POINTS = 80
LOESS_SPAN = 0.75
MIN_POINTS = 8
CELLS_PER_IQR = 8_192

_SCHEMA = "effect string, grid_idx int, x double, fit double, lo double, hi double"


def fit_calendar_trends(points: DataFrame) -> DataFrame:
    """Fit an exact LOESS curve of ``y`` on ``x`` per ``effect``, where ``x`` is a month or year."""
    return _fit_curves(points, cell=col("x"))


def fit_binned_trends(points: DataFrame) -> DataFrame:
    """Fit a LOESS curve of ``y`` on ``x`` per ``effect``, binning ``x`` to handle large inputs.

    Bin width increases with distance from the median. Every local fit spans the interquartile
    range, so no bin is wider than 1/2,800 of the radius of any fit that uses it, even with
    extreme outliers.
    """
    quartiles = percentile_approx("x", list(QUARTILES), 1_000).alias("middle")
    effect_quartiles = checkpointed(points.groupBy("effect").agg(quartiles))
    q1, median, q3 = (col("middle")[i] for i in range(3))
    scaled_x = (col("x") - median) / when(q3 > q1, q3 - q1).otherwise(1.0)
    cell = floor(signum(scaled_x) * asinh(F.abs(scaled_x)) * CELLS_PER_IQR)
    return _fit_curves(lookup(points, effect_quartiles, "effect"), cell)


def _fit_curves(points: DataFrame, cell: Column) -> DataFrame:
    cells = points.groupBy("effect", cell.alias("cell")).agg(
        count("*").alias("n"),
        F.min("x").alias("x_low"),
        avg("x").alias("x"),
        F.max("x").alias("x_high"),
        avg("y").alias("y"),
        var_pop("y").alias("y_variance"),
    )
    return cells.groupBy("effect").applyInPandas(_fit_curve, _SCHEMA)


def _fit_curve(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("x")
    counts, x, y = (cells[name].to_numpy(float) for name in ("n", "x", "y"))
    if counts.sum() < MIN_POINTS:
        return pd.DataFrame()

    grid = np.linspace(cells["x_low"].min(), cells["x_high"].max(), GRID_POINTS)
    fit = np.empty(GRID_POINTS)
    leverage = np.empty(GRID_POINTS)
    for i, grid_x in enumerate(grid):
        weights = _smoother_weights(x - grid_x, counts)
        fit[i], leverage[i] = (counts * weights) @ y, counts @ weights**2

    cell_mse = cells["y_variance"].to_numpy() + (y - np.interp(x, grid, fit)) ** 2
    margin = Z_95 * np.sqrt(np.average(cell_mse, weights=counts) * leverage)
    return pd.DataFrame(
        {
            "effect": cells["effect"].iat[0],
            "grid_idx": np.arange(GRID_POINTS, dtype=np.int32),
            "x": grid,
            "fit": fit,
            "lo": fit - margin,
            "hi": fit + margin,
        }
    )


def _smoother_weights(offset: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return each bin's per-point smoother weight for the local fit at offset zero."""
    distance = np.abs(offset)
    order = np.argsort(distance, kind="stable")
    radius = distance[
        order[np.searchsorted(n[order].cumsum(), np.floor(LOESS_SPAN * n.sum()))]
    ]
    if radius == 0:
        return (distance == 0) / n[distance == 0].sum()
    weight = (1 - np.minimum(distance / radius, 1) ** 3) ** 3
    if not weight.any():
        return (distance == radius) / n[distance == radius].sum()

    # Standardise by the weighted mean and standard deviation to keep the system well conditioned
    # even when all points lie far to one side of the evaluation point.
    centre = np.average(offset, weights=n * weight)
    scale = np.sqrt(np.average((offset - centre) ** 2, weights=n * weight)) or radius
    design_matrix = np.vander(np.where(weight > 0, offset - centre, 0) / scale, 3)
    basis_at_zero = np.vander([-centre / scale], 3)[0]
    moments = design_matrix.T @ (design_matrix * (n * weight)[:, None])
    return weight * (
        design_matrix @ (np.linalg.pinv(moments, hermitian=True) @ basis_at_zero)
    )
