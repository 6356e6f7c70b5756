"""Additive model steps that need all of a user's ratings, implemented on packed ratings.

A user's effect depends only on their own ratings and the movie effects. Each step recomputes it
within the block, which avoids joining the ratings to the user table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.arrays import array_from_exprs, to_list_array
from halfstar.models.packed import NULL_KEY, RatingBlock, PackedRatings
from halfstar.operators.features import TIME_COLUMNS


class MovieBaselines(NamedTuple):
    """Sorted movie ids, with each variant's baselines (mean plus movie effect) and penalty."""

    ids: np.ndarray
    levels: np.ndarray
    penalties: Sequence[float]


def compute_user_effects(packed: PackedRatings, movies: MovieBaselines) -> DataFrame:
    """Return the rating count ``n`` and each variant's effect ``value`` per ``user_id``."""
    schema = "user_id bigint, n bigint, value array<double>"
    return packed.to_frame(partial(_user_effect_columns, movies=movies), schema)


def aggregate_time_cells(packed: PackedRatings, movies: MovieBaselines) -> DataFrame:
    """Return ``n`` and each variant's row count ``seen`` and ``residual`` sum per time cell."""
    key_fields = (f"{name} int" for name in TIME_COLUMNS)
    variants = range(len(movies.penalties))
    schema = ", ".join([*key_fields, "n bigint", "residual array<double>"])
    partial_sums = packed.to_frame(partial(_time_cell_columns, movies=movies), schema)
    return partial_sums.groupBy(*TIME_COLUMNS).agg(
        F.sum("n").alias("n"),
        array_from_exprs("sum(n)" for _ in variants).alias("seen"),
        array_from_exprs(f"sum(residual[{i}])" for i in variants).alias("residual"),
    )


def subtract_effects(
    packed: PackedRatings, movies: MovieBaselines, times: Sequence[dict[int, float]]
) -> PackedRatings:
    """Subtract the first variant's effects. ``times`` holds the effects of each time column."""
    return packed.changed(partial(_subtract_block_effects, movies=movies, times=times))


def _predict_variants(
    entries: RatingBlock, movies: MovieBaselines
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each variant's user effects and per-entry predictions (baseline plus user effect)."""
    # A block also lists ids from other parts. They have no entries, so any index is safe for them.
    movie_idx = np.searchsorted(movies.ids, entries.movie_ids).clip(
        max=len(movies.ids) - 1
    )
    n = np.maximum(entries.per_user(entries.n), 1)
    for baselines, penalty in zip(movies.levels, movies.penalties):
        baseline = baselines[movie_idx].take(entries.movie)
        user_effects = entries.per_user(entries.total - entries.n * baseline) / (
            n + penalty
        )
        yield user_effects, baseline + user_effects.take(entries.user)


def _user_effect_columns(
    entries: RatingBlock, movies: MovieBaselines
) -> dict[str, Any]:
    n = entries.per_user(entries.n)
    values = np.column_stack(
        [effects[n > 0] for effects, _ in _predict_variants(entries, movies)]
    )
    return {
        "user_id": entries.user_ids[n > 0],
        "n": n[n > 0],
        "value": to_list_array(values),
    }


def _time_cell_columns(entries: RatingBlock, movies: MovieBaselines) -> dict[str, Any]:
    n = entries.per_cell(entries.n)
    residuals = (
        entries.total - entries.n * pred
        for _, pred in _predict_variants(entries, movies)
    )
    residual_sums = np.column_stack(
        [entries.per_cell(residual)[n > 0] for residual in residuals]
    )
    keys = (
        pa.array(values, mask=values == NULL_KEY) for values in entries.cells[:, n > 0]
    )
    return {
        **dict(zip(TIME_COLUMNS, keys)),
        "n": n[n > 0],
        "residual": to_list_array(residual_sums),
    }


def _subtract_block_effects(
    entries: RatingBlock, movies: MovieBaselines, times: Sequence[dict[int, float]]
) -> RatingBlock:
    cell_effects = np.zeros(entries.cells.shape[1])
    for keys, effects in zip(entries.cells, times):
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        cell_effects += np.take(
            [effects.get(key, 0.0) for key in distinct_keys.tolist()], inverse
        )
    _, base_pred = next(_predict_variants(entries, movies))
    estimate = base_pred + cell_effects.take(entries.cell)
    residual = entries.total - entries.n * estimate
    return entries._replace(
        total=residual, squares=entries.squares - estimate * (entries.total + residual)
    )
