"""Ratings with time features, packed into blocks by user so that several fits share one shuffle.

The additive model needs ratings co-located by user twice, and the factorisation once more. With
packed ratings, each of these steps only reads the stored blocks. Tasks emit only aggregates per
block and key, and one row per user.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.arrays import compact
from halfstar.operators.blocks import (
    Columns,
    assign_block,
    build_sort_key,
    map_blocks,
    pack_sums_by_user,
    repack_blocks,
)
from halfstar.operators.features import TIME_COLUMNS
from halfstar.sources.scratch import MaterializedTable
from halfstar.sources.tables import USER_MOVIE_KEY

# Sentinel for a null time key, far outside the range of any month, year or age.
NULL_KEY = -(2**31)
# A user with more rows than this requires the skew-aware joins instead.
MAX_ROWS_PER_USER = 2_000_000

_COUNTED_GROUPS = 1_024
_SUMS = ("n", "total", "squares")
_SUMS_SCHEMA = "n bigint, total double, squares double"


class RatingBlock(NamedTuple):
    """A block's ratings, aggregated and sorted by user, movie, time cell and part.

    ``user`` and ``movie`` index into the id arrays. ``cell`` indexes the columns of ``cells``,
    which has one row per time column. Each entry holds the rating count ``n``, their sum ``total``
    and their sum of ``squares``.
    """

    user_ids: np.ndarray
    movie_ids: np.ndarray
    cells: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    cell: np.ndarray
    part: np.ndarray
    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    def per_user(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by user, aligned with ``user_ids``."""
        return np.bincount(self.user, values, len(self.user_ids)).astype(values.dtype)

    def per_movie(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by movie, aligned with ``movie_ids``."""
        return np.bincount(self.movie, values, len(self.movie_ids)).astype(values.dtype)

    def per_cell(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by time cell, aligned with ``cells``."""
        return np.bincount(self.cell, values, self.cells.shape[1]).astype(values.dtype)


@dataclass(frozen=True)
class PackedRatings:
    """Stored rating blocks, with an optional part filter (``only``) and lazy transformations."""

    blocks: MaterializedTable
    only: int | None = None
    changes: tuple[Callable[[RatingBlock], RatingBlock], ...] = ()

    def part(self, number: int) -> PackedRatings:
        """Select the ratings of one input DataFrame by its zero-based index."""
        return replace(self, only=number)

    def changed(self, transform: Callable[[RatingBlock], RatingBlock]) -> PackedRatings:
        """Lazily apply ``transform`` to each block. Any data it captures must fit in a broadcast."""
        return replace(self, changes=(*self.changes, transform))

    def to_frame(
        self, transform: Callable[[RatingBlock], dict[str, Any]], schema: str
    ) -> DataFrame:
        """Map each block to the columns of ``schema``."""
        return map_blocks(
            self.blocks, self._steps(transform), _apply_transforms, schema
        )

    def by_movie(self) -> DataFrame:
        """Aggregate ``n``, ``total`` and ``squares`` by ``movie_id``."""
        partial_sums = self.to_frame(
            _aggregate_by_movie, f"movie_id bigint, {_SUMS_SCHEMA}"
        )
        return partial_sums.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in _SUMS)
        )

    def by_pair(self) -> DataFrame:
        """Aggregate ``n``, ``total`` and ``squares`` by ``user_id`` and ``movie_id``."""
        return self.to_frame(
            _aggregate_by_pair, f"user_id bigint, movie_id bigint, {_SUMS_SCHEMA}"
        )

    def blocks_by_pair(
        self, build_block: Callable[[Columns], Any]
    ) -> MaterializedTable:
        """Apply ``build_block`` to each block's :meth:`by_pair` aggregates and store the results."""
        return repack_blocks(
            self.blocks, self._steps(_aggregate_by_pair, build_block), _apply_transforms
        )

    def _steps(self, *final_steps: Callable) -> tuple[Callable, ...]:
        return partial(_read_block, part=self.only), *self.changes, *final_steps


def pack_ratings(*parts: DataFrame) -> PackedRatings | None:
    """Pack DataFrames of valid ratings with time columns into shared blocks, in one shuffle.

    Return None if the input is empty or a user has too many rows for one block. The fits then
    fall back to the unpacked rows.
    """
    columns = (
        *(f"bigint({key}) AS {key}" for key in USER_MOVIE_KEY),
        *(f"coalesce(int({name}), {NULL_KEY}) AS {name}" for name in TIME_COLUMNS),
        "double(rating) AS total",
        "double(rating) * rating AS squares",
    )
    tagged_parts = (
        part.selectExpr(*columns, f"{i} AS part") for i, part in enumerate(parts)
    )
    rows = reduce(DataFrame.union, tagged_parts)
    # Detect skew: a hot user's hash bucket exceeds the median by about that user's row count.
    bucket_counts = (
        rows.groupBy(assign_block("user_id", _COUNTED_GROUPS)).count().collect()
    )
    sizes = np.pad(
        [row["count"] for row in bucket_counts],
        (0, _COUNTED_GROUPS - len(bucket_counts)),
    )
    n_rows = int(sizes.sum())
    if not n_rows or sizes.max() - np.median(sizes) > MAX_ROWS_PER_USER:
        return None
    return PackedRatings(
        pack_sums_by_user(
            rows, [*USER_MOVIE_KEY, *TIME_COLUMNS, "part"], n_rows, _build_rating_block
        )
    )


def _build_rating_block(sums: Columns) -> RatingBlock:
    (user_idx, user_ids), (movie_idx, movie_ids) = (
        pd.factorize(sums[key], sort=True) for key in USER_MOVIE_KEY
    )
    time_keys = [sums[name] for name in TIME_COLUMNS]
    cell_idx, distinct_cells = pd.factorize(build_sort_key(time_keys))
    representative_rows = np.empty(len(distinct_cells), int)
    representative_rows[cell_idx] = np.arange(len(cell_idx))
    cells = np.stack([values[representative_rows] for values in time_keys])
    int_columns = map(compact, (user_idx, movie_idx, cell_idx, sums["part"], sums["n"]))
    float_columns = map(_downcast_if_lossless, (sums["total"], sums["squares"]))
    return RatingBlock(user_ids, movie_ids, cells, *int_columns, *float_columns)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to float32 if no precision is lost, as with sums of half-star ratings."""
    downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _read_block(stored: RatingBlock, part: int | None) -> RatingBlock:
    """Upcast a stored block's entries to 64 bits, optionally filtering to one part."""
    selection = slice(None) if part is None else np.flatnonzero(stored.part == part)
    int_dtypes = dict.fromkeys(("user", "movie", "cell", "part", "n"), np.int64)
    dtypes = int_dtypes | {"total": float, "squares": float}
    upcast = {
        name: getattr(stored, name)[selection].astype(dtype)
        for name, dtype in dtypes.items()
    }
    return stored._replace(**upcast)


def _apply_transforms(block: Any, steps: Sequence[Callable]) -> Any:
    for step in steps:
        block = step(block)
    return block


def _aggregate_by_movie(entries: RatingBlock) -> Columns:
    sums = {name: entries.per_movie(getattr(entries, name)) for name in _SUMS}
    columns = {"movie_id": entries.movie_ids, **sums}
    return {name: values[sums["n"] > 0] for name, values in columns.items()}


def _aggregate_by_pair(entries: RatingBlock) -> Columns:
    is_first = (
        np.diff(entries.user * len(entries.movie_ids) + entries.movie, prepend=-1) != 0
    )
    pair_idx = is_first.cumsum() - 1
    sums = {name: getattr(entries, name) for name in _SUMS}
    return {
        "user_id": entries.user_ids[entries.user[is_first]],
        "movie_id": entries.movie_ids[entries.movie[is_first]],
        **{
            name: np.bincount(pair_idx, values).astype(values.dtype)
            for name, values in sums.items()
        },
    }
