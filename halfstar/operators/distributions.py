"""Histograms and kernel density estimates for distribution charts.

Rows are first aggregated to value counts. This is exact, takes one pass, and makes the cost of
later steps independent of the row count. ``group_col`` identifies the series of a chart and is
expected to have low cardinality. ``weight`` names a column with the number of rows that each input
row represents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.operators.quantiles import Series, compute_quantiles
from halfstar.sources.scratch import MaterializedTable, checkpointed

HISTOGRAM_BINS = 30
DENSITY_POINTS = 512

# Values up to this many bin widths above an edge are treated as lying on the edge.
_EDGE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class _GroupStats:
    """Per-group statistics needed for kernel density estimation."""

    n: int
    low: float
    high: float
    bandwidth: float


def _value_counts(
    df: DataFrame, value_col: str, group_cols: list[str], weight: str | None
) -> MaterializedTable:
    n = count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*group_cols, col(value_col).cast("double").alias("x")).agg(
        n.alias("n")
    )
    mean = F.sum(col("x") * col("n")) / F.sum("n")
    return checkpointed(counts.dropna(), low=F.min("x"), high=F.max("x"), mean=mean)


def histogram(
    df: DataFrame,
    value_col: str,
    group_col: str | None = None,
    weight: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count non-null values in equal-width, right-closed bins, including empty bins.

    Bins are centred on multiples of their width and shared by all groups. If all values are equal,
    there is a single zero-width bin. Returns ``bin``, the group column, ``lo``, ``hi`` and ``n``.
    """
    group_cols = [group_col] if group_col else []
    counts = _value_counts(df, value_col, group_cols, weight)
    low = counts.stats["low"] or 0.0
    high = counts.stats["high"] or 0.0
    if low == high:
        bins, width, origin, bin_idx = 1, 0.0, low, lit(0)
    else:
        width = (high - low) / (bins - 1)
        origin = width / 2 + width * math.floor((low - width / 2) / width)
        bin_idx = greatest(
            ceil((col("x") - origin) / width - _EDGE_TOLERANCE) - 1, lit(0)
        )

    lo = origin + col("bin") * width
    return (
        counts.frame.withColumn("place", bin_idx)
        .groupBy(*group_cols)
        .agg(
            array_from_exprs(f"sum(if(place = {i}, n, 0))" for i in range(bins)).alias(
                "heights"
            )
        )
        .select(*group_cols, posexplode("heights").alias("bin", "n"))
        .where(col("n").isNotNull())
        .select("bin", *group_cols, lo.alias("lo"), (lo + width).alias("hi"), "n")
    )


def shared_bandwidth_densities(
    df: DataFrame, value_col: str, group_col: str, weight: str | None = None
) -> DataFrame:
    """Estimate a Gaussian kernel density per group, using the mean of the per-group bandwidths.

    The grid extends three bandwidths beyond the data. Groups with one observation are excluded.
    """
    counts = _value_counts(df, value_col, [group_col], weight)
    group_stats = _compute_group_stats(counts, group_col)
    bandwidth = (
        fmean(stats.bandwidth for stats in group_stats.values()) if group_stats else 0.0
    )
    bandwidths = dict.fromkeys(group_stats, bandwidth)
    return _kernel_sums(
        counts, group_col, group_stats, bandwidths, margin=3 * bandwidth
    )


def density_shares(
    df: DataFrame,
    value_col: str,
    group_col: str,
    smoothing: float,
    weight: str | None = None,
) -> DataFrame:
    """Estimate a Gaussian kernel density per group, with its ``share`` of the total at each point.

    Each group's bandwidth is multiplied by ``smoothing``. Every density integrates to 1, so the
    shares compare the groups' shapes rather than their sizes.
    """
    counts = _value_counts(df, value_col, [group_col], weight)
    group_stats = _compute_group_stats(counts, group_col)
    bandwidths = {
        key: smoothing * stats.bandwidth for key, stats in group_stats.items()
    }
    total_density = F.sum("density").over(Window.partitionBy("grid_idx"))
    densities = _kernel_sums(counts, group_col, group_stats, bandwidths, margin=0.0)
    return densities.withColumn("share", try_divide("density", total_density))


def _compute_group_stats(
    counts: MaterializedTable, group_col: str
) -> dict[object, _GroupStats]:
    """Compute size, range and Silverman's bandwidth for groups with at least two observations."""
    centred = col("x") - (counts.stats["mean"] or 0.0)
    n = F.sum("n")
    centred_sum = F.sum(col("n") * centred)
    squared_deviations = (
        F.sum(col("n") * centred * centred) - centred_sum * centred_sum / n
    )
    moments = (
        counts.frame.groupBy(group_col)
        .agg(n.alias("n"), F.min("x"), F.max("x"), squared_deviations)
        .where(col("n") > 1)
        .collect()
    )
    series = {
        key: Series(when(col(group_col) == key, col("x")), low, high)
        for key, _, low, high, _ in moments
    }
    quartiles = compute_quantiles(counts.frame, series, (0.25, 0.75), weight=col("n"))

    group_stats = {}
    for key, size, low, high, sum_of_squares in moments:
        _, (q1, q3) = quartiles[key]
        stddev = math.sqrt(max(sum_of_squares, 0.0) / (size - 1)) if low < high else 0.0
        scale = min(stddev, (q3 - q1) / 1.34) or stddev or abs(low) or 1.0
        group_stats[key] = _GroupStats(size, low, high, 0.9 * scale * size**-0.2)
    return group_stats


def _kernel_sums(
    counts: MaterializedTable,
    group_col: str,
    group_stats: Mapping[object, _GroupStats],
    bandwidths: Mapping[object, float],
    margin: float,
) -> DataFrame:
    def lookup_by_group(mapping: Mapping[object, float]) -> Column:
        entries = map(lit, chain.from_iterable(mapping.items()))
        return (
            create_map(*entries)[col(group_col)]
            if mapping
            else lit(None).cast("double")
        )

    start = min((stats.low for stats in group_stats.values()), default=0.0) - margin
    end = max((stats.high for stats in group_stats.values()), default=0.0) + margin
    grid_point = start + (end - start) * col("grid_idx") / (DENSITY_POINTS - 1)
    z = (grid_point - col("x")) / col("bandwidth")
    kernel = exp(-0.5 * z * z) / (col("bandwidth") * math.sqrt(2 * math.pi))
    sizes = {key: stats.n for key, stats in group_stats.items()}
    return (
        counts.frame.where(col(group_col).isin(list(group_stats)))
        .withColumns(
            {
                "bandwidth": lookup_by_group(bandwidths),
                "mass": col("n") / lookup_by_group(sizes),
            }
        )
        .withColumn("grid_idx", explode(sequence(lit(0), lit(DENSITY_POINTS - 1))))
        .groupBy(group_col, "grid_idx", "bandwidth")
        .agg(F.sum(col("mass") * kernel).alias("density"))
        .select(group_col, "grid_idx", grid_point.alias("x"), "bandwidth", "density")
    )
