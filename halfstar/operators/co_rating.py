"""Nearest neighbours of each movie by exact cosine similarity of sparse matrix columns.

Per-user movie pairs are never materialized as rows. Each task is assigned a strip (a strided subset
of the movies), streams blocks of complete users into a single accumulator of the strip's dot
products with all movies, and emits the result once. Every strip reads the stored blocks in place,
so the ratings are shuffled only once, regardless of the number of strips and cores. Neither users
nor co-rated movies (partners) are capped or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from halfstar.functions.arrays import run_lengths
from halfstar.functions.metrics import COMPARISON_DECIMALS
from halfstar.operators.blocks import Columns, pack_by_user, task_count, unpack_blocks
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import add_row_index
from halfstar.sources.scratch import MaterializedTable

MAX_ENTRIES_PER_BATCH = 1_000_000
CELLS_PER_STRIP = 16_000_000
# Bounds the cost of retrying a task, yet is large enough to amortize emitting its accumulator.
ENTRIES_PER_TASK = 256_000_000

# To use otherwise idle cores, several tasks read the same users, each for a different strip.
_MAX_STRIPS = 32
_TERMS_PER_CHUNK = 1 << 15
_ROWS_PER_MERGE = 8
_CELLS_PER_BATCH = 1 << 20

_PRODUCTS_SCHEMA = "movie int, partners binary, products binary, common binary"
_NEIGHBOURS_SCHEMA = (
    "movie int, place int, neighbour int, similarity double, n_common bigint"
)


class _DotProducts(NamedTuple):
    """A movie's dot products and common-user counts with its partners, over a subset of users."""

    movie: int
    partners: np.ndarray
    products: np.ndarray
    common: np.ndarray


def find_nearest_movies(
    entries: MaterializedTable,
    length: int,
    min_common: int,
    tasks: int | None = None,
    entries_at_once: int = MAX_ENTRIES_PER_BATCH,
) -> DataFrame:
    """Return up to ``length`` neighbours per movie with positive cosine similarity, nearest first.

    ``entries`` has one ``value`` per ``user_id`` and ``movie_id``. Neighbours share at least
    ``min_common`` users, and ties are broken by the smaller id. Returns ``movie_id``, ``place``,
    ``neighbour_id``, ``similarity`` and ``n_common``. ``tasks`` is the approximate minimum
    parallelism and defaults to the core count; more tasks are used as entries and movies grow.
    """
    norms = (
        entries.frame.groupBy("movie_id")
        .agg(count("*").alias("raters"), expr("sqrt(sum(value * value)) AS norm"))
        .where((col("raters") >= min_common) & (col("norm") > 0))
    )
    movies = add_row_index(norms.drop("raters"), ["movie_id"], "movie")
    normalized_entries = (
        lookup(entries.frame, movies, "movie_id")
        .where(col("movie").isNotNull())
        .selectExpr("user_id", "int(movie) AS movie", "value / norm AS value")
    )

    packed = pack_by_user(normalized_entries, entries.rows, _build_block)
    spark = entries.frame.sparkSession
    width = movies.rows
    stored_partitions = task_count(spark, entries.rows)
    tasks = tasks or min(packed.stats["blocks"], spark.sparkContext.defaultParallelism)
    user_groups, strips = _plan_partitioning(
        entries.rows, stored_partitions, width, tasks
    )
    blocks = (
        packed.frame
        if user_groups == stored_partitions
        else packed.frame.coalesce(user_groups)
    )
    compute_products = partial(
        _compute_task_products,
        width=width,
        strips=strips,
        entries_at_once=entries_at_once,
    )
    select_top = partial(_select_top_neighbours, length=length, min_common=min_common)

    def map_strips(
        func: Callable[[Iterable[pa.RecordBatch]], Iterator], schema: str
    ) -> DataFrame:
        strip_dfs = (blocks.withColumn("strip", lit(strip)) for strip in range(strips))
        # The coalesce stops Spark from running a union of single-partition DataFrames as one task.
        results = (
            df.mapInArrow(func, schema).coalesce(user_groups + 1) for df in strip_dfs
        )
        return reduce(DataFrame.union, results)

    if user_groups == 1:
        neighbours = map_strips(
            lambda rows: select_top(compute_products(rows)), _NEIGHBOURS_SCHEMA
        )
    else:
        neighbours = (
            map_strips(
                lambda rows: _encode_products(compute_products(rows)), _PRODUCTS_SCHEMA
            )
            .repartition("movie")
            .sortWithinPartitions("movie")
            .mapInArrow(
                lambda rows: select_top(_merge_products(_decode_products(rows), width)),
                _NEIGHBOURS_SCHEMA,
            )
        )

    for index_col, id_col in (("movie", "movie_id"), ("neighbour", "neighbour_id")):
        id_mapping = movies.select(
            expr(f"int(movie) AS {index_col}"), col("movie_id").alias(id_col)
        )
        neighbours = lookup(neighbours, id_mapping, index_col)
    return neighbours.select(
        "movie_id", "place", "neighbour_id", "similarity", "n_common"
    )


def _plan_partitioning(
    entries: int, stored_partitions: int, width: int, tasks: int
) -> tuple[int, int]:
    """Return the number of user groups and movie strips to split the work into.

    Memory determines the minimum number of strips, and the entry count that of groups. Idle cores
    get extra strips first: a strip only rereads the blocks, whereas each group shuffles its dot
    products for all movies.
    """
    user_groups = max(math.ceil(entries / ENTRIES_PER_TASK), 1)
    strips = max(
        math.ceil(width * width / CELLS_PER_STRIP),
        min(tasks // user_groups, _MAX_STRIPS),
        1,
    )
    return min(max(user_groups, tasks // strips), stored_partitions), strips


def _sum_by_partner(
    movie: int,
    partners: np.ndarray,
    products: np.ndarray,
    common: np.ndarray | None,
    width: int,
) -> _DotProducts:
    """Sum products and counts by partner. Runtime does not grow with ``width`` for sparse input."""
    if 16 * len(partners) < width:
        distinct, inverse = np.unique(partners, return_inverse=True)
        return _DotProducts(
            movie,
            distinct,
            np.bincount(inverse, products),
            np.bincount(inverse, common),
        )
    counts = np.bincount(partners, common)
    distinct = np.flatnonzero(counts > 0)
    return _DotProducts(
        movie, distinct, np.bincount(partners, products)[distinct], counts[distinct]
    )


def _build_block(entries: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run_lengths(entries["user_id"]), entries["movie"], entries["value"]


class _StripAccumulator:
    """In-place accumulator of the dot products between a strip of movies and all movies.

    Preallocates 12 bytes per cell, regardless of how many users are added.
    """

    def __init__(self, movies: range, width: int) -> None:
        self._movies = movies
        self._products = np.zeros((len(movies), width))
        self._common = np.zeros((len(movies), width), np.int32)

    def add(self, blocks: list[tuple]) -> None:
        """Accumulate dot products over the blocks' users, per movie in cache-sized chunks."""
        user_sizes, movie, value = map(np.concatenate, zip(*blocks))
        strips = self._movies.step
        width = self._products.shape[1]
        strip_idx = np.flatnonzero(movie % strips == self._movies.start)
        if not len(strip_idx):
            return
        strip_idx = strip_idx[np.argsort(movie[strip_idx], kind="stable")]
        user_ends = user_sizes.cumsum()
        user = np.repeat(np.arange(len(user_sizes), dtype=np.int32), user_sizes)[
            strip_idx
        ]
        strip_movie = movie[strip_idx]
        strip_value = value[strip_idx]
        spans = user_sizes[user]
        span_ends = user_ends[user]

        chunk_ids = spans.cumsum() // max(_TERMS_PER_CHUNK, width)
        boundaries = np.flatnonzero(np.diff(strip_movie) | np.diff(chunk_ids)) + 1
        for start, end in pairwise([0, *boundaries, len(strip_idx)]):
            # Gather the indices of all entries from the users in this chunk who rated the movie.
            counts = spans[start:end]
            entry_idx = np.repeat(span_ends[start:end] - counts.cumsum(), counts)
            entry_idx += np.arange(len(entry_idx))
            products = value[entry_idx]
            products *= np.repeat(strip_value[start:end], counts)
            row = strip_movie[start] // strips
            partners = movie[entry_idx].astype(int)
            self._products[row] += np.bincount(partners, products, width)
            self._common[row] += np.bincount(partners, minlength=width)

    def __iter__(self) -> Iterator[_DotProducts]:
        for movie, products, common in zip(self._movies, self._products, self._common):
            if len(partners := np.flatnonzero(common)):
                yield _DotProducts(
                    movie, partners, products[partners], common[partners]
                )


def _compute_task_products(
    batches: Iterable[pa.RecordBatch], width: int, strips: int, entries_at_once: int
) -> Iterable[_DotProducts]:
    """Compute the dot products for a task's strip, accumulating its blocks in batches."""
    accumulator = None
    for strip, blocks in _batch_blocks(batches, entries_at_once):
        accumulator = accumulator or _StripAccumulator(
            range(strip, width, strips), width
        )
        accumulator.add(blocks)
    return accumulator or ()


def _batch_blocks(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[tuple[int, list[tuple]]]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    strip, blocks = first_batch["strip"][0].as_py(), []
    for block in unpack_blocks(chain([first_batch], batches)):
        blocks.append(block)
        if sum(len(values) for *_, values in blocks) >= entries:
            yield strip, blocks
            blocks = []
    if blocks:
        yield strip, blocks


def _encode_products(rows: Iterable[_DotProducts]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(pending: list[_DotProducts]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "movie": pa.array([row.movie for row in pending], pa.int32()),
                "partners": [
                    row.partners.astype(np.int32).tobytes() for row in pending
                ],
                "products": [row.products.tobytes() for row in pending],
                "common": [row.common.astype(np.int32).tobytes() for row in pending],
            }
        )

    pending, num_cells = [], 0
    for row in rows:
        pending.append(row)
        num_cells += len(row.partners)
        if num_cells >= _CELLS_PER_BATCH:
            yield to_record_batch(pending)
            pending, num_cells = [], 0
    if pending:
        yield to_record_batch(pending)


def _decode_products(batches: Iterable[pa.RecordBatch]) -> Iterator[_DotProducts]:
    for batch in batches:
        for movie, *arrays in zip(*batch.columns):
            buffers = (array.as_py() for array in arrays)
            yield _DotProducts(
                movie.as_py(), *map(np.frombuffer, buffers, ("i4", "f8", "i4"))
            )


def _merge_products(rows: Iterable[_DotProducts], width: int) -> Iterator[_DotProducts]:
    """Merge each movie's consecutive partial results, a few at a time to bound memory."""
    for movie, partials in groupby(rows, attrgetter("movie")):
        total = next(partials)
        while chunk := list(islice(partials, _ROWS_PER_MERGE)):
            _, *terms = zip(total, *chunk)
            total = _sum_by_partner(movie, *map(np.concatenate, terms), width)
        yield total


def _select_top_neighbours(
    rows: Iterable[_DotProducts], length: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    neighbour_lists = []
    for movie, partners, cosines, common in rows:
        rounded = np.round(cosines, COMPARISON_DECIMALS)
        eligible = np.flatnonzero(
            (common >= min_common) & (rounded > 0) & (partners != movie)
        )
        top_idx = eligible[np.argsort(-rounded[eligible], kind="stable")[:length]]
        source_movie = np.full(len(top_idx), movie)
        ranks = np.arange(1, len(top_idx) + 1)
        neighbour_lists.append(
            (source_movie, ranks, partners[top_idx], cosines[top_idx], common[top_idx])
        )
    if neighbour_lists:
        names = ("movie", "place", "neighbour", "similarity", "n_common")
        columns = zip(names, zip(*neighbour_lists), ("i4", "i4", "i4", "f8", "i8"))
        yield pa.record_batch(
            {name: np.concatenate(c).astype(dtype) for name, c, dtype in columns}
        )
