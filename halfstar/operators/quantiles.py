"""Exact order statistics and quantiles without sorting or collecting the values.

Each pass builds a histogram with a fixed number of equal-width buckets and records each bucket's
min and max. This identifies the bucket containing a target rank, and the next pass subdivides only
that bucket. Low-cardinality columns take one pass, and 64-bit ids take two to five. Only the bucket
aggregates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from halfstar.functions.arrays import array_from_exprs

BUCKETS_PER_INTERVAL = 16_384
QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Series:
    """A finite numeric expression that is null for rows outside the series.

    ``low`` and ``high`` are the initial search bounds. A poor estimate adds passes but does not
    affect accuracy.
    """

    value: Column
    low: float
    high: float


@dataclass
class OrderStatistics:
    """A series' value count and its values at the requested zero-based ranks."""

    n: int = 0
    at: dict[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Interval:
    """A value range to subdivide. ``below`` is the series' count of smaller values, once known."""

    name: Hashable
    low: float
    high: float
    below: int | None = None


def compute_order_statistics(
    df: DataFrame,
    series: Mapping[Hashable, Series],
    get_ranks: Callable[[int], Iterable[int]],
    weight: Column | None = None,
) -> dict[Hashable, OrderStatistics]:
    """Find the values at ``get_ranks(n)`` in each series of n values. All series share each pass.

    ``weight`` is a frequency weight: the number of values a row represents.
    """
    results = {name: OrderStatistics() for name in series}
    pending = {
        _Interval(name, spec.low, spec.high): [] for name, spec in series.items()
    }
    while pending:
        intervals = list(pending)
        narrowed: dict[_Interval, list[int]] = {}
        for interval_index, buckets in _count_buckets(
            df, series, intervals, weight
        ).groupby("slot"):
            interval = intervals[interval_index]
            stats = results[interval.name]
            ranks = pending[interval]
            end_ranks = (interval.below or 0) + buckets["n"].to_numpy().cumsum()
            if interval.below is None:
                stats.n = int(end_ranks[-1])
                ranks = set(get_ranks(stats.n))
            for rank in ranks:
                index = np.searchsorted(end_ranks, rank, side="right")
                low = float(buckets["low"].iat[index])
                high = float(buckets["high"].iat[index])
                start_rank = int(end_ranks[index] - buckets["n"].iat[index])
                if low == high or rank == start_rank:
                    stats.at[rank] = low
                elif rank == end_ranks[index] - 1:
                    stats.at[rank] = high
                else:
                    narrowed.setdefault(
                        _Interval(interval.name, low, high, start_rank), []
                    ).append(rank)
        pending = narrowed
    return results


def _count_buckets(
    df: DataFrame,
    series: Mapping[Hashable, Series],
    intervals: Sequence[_Interval],
    weight: Column | None,
) -> pd.DataFrame:
    """Return up to ``BUCKETS_PER_INTERVAL`` buckets per interval, plus underflow and overflow."""
    values = []
    for interval in intervals:
        value = series[interval.name].value.cast("double")
        if interval.below is not None:
            value = when(value.between(interval.low, interval.high), value)
        values.append(value)

    interval_index = col("slot")
    low = array_from_exprs(f"{float(bounds.low)!r}D" for bounds in intervals)[
        interval_index
    ]
    width = array_from_exprs(
        f"{float(bounds.high - bounds.low) or 1.0!r}D" for bounds in intervals
    )[interval_index]
    position = (col("value") - low) / width * BUCKETS_PER_INTERVAL
    bucket = floor(
        greatest(lit(-1.0), least(position, lit(float(BUCKETS_PER_INTERVAL))))
    )
    weight = lit(1) if weight is None else weight
    buckets = (
        df.select(
            weight.alias("weight"), posexplode(array(*values)).alias("slot", "value")
        )
        .where(col("value").isNotNull())
        .groupBy("slot", bucket.alias("cell"))
        .agg(
            F.sum("weight").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return buckets.toArrow().to_pandas().sort_values(["slot", "cell"])


def compute_quantiles(
    df: DataFrame,
    series: Mapping[Hashable, Series],
    probabilities: Sequence[float],
    weight: Column | None = None,
) -> dict[Hashable, tuple[int, list[float]]]:
    """Return the count and exact quantiles of each non-empty series.

    Quantile p interpolates linearly at zero-based position p(n - 1) of the sorted values.
    """

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, probability: float) -> float:
        position = probability * (stats.n - 1)
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: (stats.n, [interpolate(stats, p) for p in probabilities])
        for name, stats in compute_order_statistics(
            df, series, get_adjacent_ranks, weight
        ).items()
        if stats.n
    }
