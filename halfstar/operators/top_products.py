"""Exact top-k maximum inner product search between query and item vectors.

Queries are hash-partitioned into blocks and items into shards, both of bounded size. Each task
processes one tile (a block and a shard) and returns only the top k per query. Results are then
merged across shards. Items that fit the broadcast threshold are broadcast once; otherwise each
shard is replicated to every block through a shuffle. Queries are streamed in batches along with
their exclusions, so task memory does not grow with the total number of queries or exclusions.

A dot product is bounded by the product of the two norms. Each task therefore scores items in
descending norm order and stops early for a query once no remaining item can reach its top k
(Teflioudi et al., 2015). For most users, this prunes most of the catalogue.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    rint,
    row_number,
    sequence,
)

from halfstar.functions.arrays import to_matrix
from halfstar.operators.blocks import assign_block, task_count
from halfstar.session import fits_broadcast
from halfstar.sources.scratch import MaterializedTable

QUERIES_PER_BLOCK = range(500, 100_000)
ITEMS_PER_SHARD = 50_000

_FIRST_SHORTLIST = 1_024
_LANES = 64
_SCORES_AT_ONCE = 1 << 17
_RELATIVE_SLACK = 1e-12
_SCHEMA = "query bigint, place int, item bigint, score double"


def top_k_dot_products(
    queries: MaterializedTable,
    items: MaterializedTable,
    excluded: DataFrame,
    length: int,
    items_per_shard: int = ITEMS_PER_SHARD,
    decimals: int | None = None,
) -> DataFrame:
    """Return up to ``length`` rows of ``place``, ``item`` and ``score`` per ``query``, best first.

    ``queries`` has columns ``query`` and ``factors``, and ``items`` has ``item`` and ``factors``.
    ``excluded`` lists the (``query``, ``item``) pairs to omit. Ties are broken by ascending item
    id. If ``decimals`` is set, scores are rounded for comparison but returned unrounded.
    """
    spark = queries.frame.sparkSession
    n_blocks = task_count(spark, queries.rows, QUERIES_PER_BLOCK)
    n_shards = max(math.ceil(items.rows / items_per_shard), 1)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def with_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned = df.withColumn("block", block).withColumn("shard", shard)
        return assigned.select(*df.columns, expr(f"block * {n_shards} + shard AS tile"))

    block = assign_block("query", n_blocks)
    shard = assign_block("item", n_shards)
    # Encode a query's exclusions as an extra row with an empty vector. Shard size bounds the set.
    exclusions = (
        with_tile(excluded, block, shard)
        .groupBy("query", "tile")
        .agg(collect_set("item"))
    )
    query_side = (
        with_tile(queries.frame, block, explode_range(n_shards))
        .select("query", "tile", array().alias("banned"), "factors")
        .union(exclusions.withColumn("factors", array()))
    )
    search_input, broadcast_items = query_side.withColumn("asks", lit(True)), None
    if fits_broadcast(spark, items.size):
        catalogue = with_tile(items.frame, lit(0), shard).select(
            "item", "factors", "tile"
        )
        broadcast_items = spark.sparkContext.broadcast(catalogue.toArrow())
    else:
        item_side = with_tile(items.frame, explode_range(n_blocks), shard)
        search_input = search_input.union(
            item_side.select("item", "tile", array(), "factors", lit(False))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch, shard_items in _iter_complete_queries(batches):
            if broadcast_items is not None:
                shard_id = query_batch["tile"][0].as_py() % n_shards
                shard_items = broadcast_items.value.filter(
                    pc.equal(broadcast_items.value["tile"], shard_id)
                )
            yield from _search_batch(
                query_batch, shard_items, length, decimals
            ).to_batches()

    tiles = search_input.repartitionById(
        n_blocks * n_shards, "tile"
    ).sortWithinPartitions("asks", "query")
    shard_top_k = tiles.mapInArrow(search_partition, _SCHEMA)
    if n_shards == 1:
        return shard_top_k
    # Match exactly the rounding that NumPy applies within a shard.
    sort_score = (
        col("score") if decimals is None else rint(col("score") * 10.0**decimals)
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(sort_score.desc(), "item")
    )
    return shard_top_k.withColumn("place", rank).where(col("place") <= length)


def _iter_complete_queries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield batches of queries from a sorted tile, each with the item rows that precede them.

    The last query of each batch is buffered, since its other row may start the next batch.
    """
    item_batches, buffered = [], []
    for batch in filter(len, batches):
        n_items = batch["asks"].false_count
        if n_items or not item_batches:
            item_batches.append(batch[:n_items].select(["query", "factors"]))
            shard = pa.Table.from_batches(item_batches).rename_columns(
                ["item", "factors"]
            )
        query_rows = pa.Table.from_batches([*buffered, batch[n_items:]])
        is_last_query = pc.is_in(
            query_rows["query"], batch["query"][-1:]
        ).combine_chunks()
        if is_last_query.false_count:
            yield query_rows[: is_last_query.false_count], shard
        buffered = list(filter(len, query_rows.filter(is_last_query).to_batches()))
    if buffered:
        yield pa.Table.from_batches(buffered), shard


def _search_batch(
    query_side: pa.Table, item_side: pa.Table, length: int, decimals: int | None
) -> pa.Table:
    query_table = query_side.filter(
        pc.greater(pc.list_value_length(query_side["factors"]), 0)
    )
    if not len(query_table) or not len(item_side):
        return pa.table({})
    n_factors = len(item_side["factors"][0])
    queries, items = to_matrix(query_table["factors"], n_factors), to_matrix(
        item_side["factors"], n_factors
    )
    norm_order = np.argsort(-np.linalg.norm(items, axis=1))
    items, ids = items[norm_order], item_side["item"].take(norm_order)

    parent_indices = pc.list_parent_indices(query_side["banned"].combine_chunks())
    rows = pc.index_in(query_side["query"], query_table["query"]).take(parent_indices)
    columns = pc.index_in(pc.list_flatten(query_side["banned"]), ids)
    exclusions = np.array(
        pa.table({"row": rows, "column": columns}).drop_null().sort_by("row"), int
    ).T

    item_ids = ids.to_numpy()
    margin = 0.0 if decimals is None else 10.0**-decimals
    top_k_batches = (
        _rank_candidates(
            rows, item_ids[columns], queries[rows] * items[columns], length, decimals
        )
        for rows, columns in generate_candidates(
            queries, items, exclusions, length, margin
        )
    )
    rows, ranks, top_item_ids, scores = map(np.concatenate, zip(*top_k_batches))
    arrays = [
        query_table["query"].take(rows),
        pa.array(ranks + 1, pa.int32()),
        top_item_ids,
        scores,
    ]
    return pa.table(arrays, names=["query", "place", "item", "score"])


def generate_candidates(
    queries: np.ndarray,
    items: np.ndarray,
    exclusions: np.ndarray,
    length: int,
    margin: float,
    initial_size: int = _FIRST_SHORTLIST,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, item) indices guaranteed to include each query's top ``length``.

    ``items`` must be sorted by descending norm. ``exclusions`` is a 2 x n array of sorted query
    indices and their excluded item indices. Shortlisted items are assigned round-robin to lanes.
    Each lane's maximum comes from a different item, so the ``length``-th highest maximum is a lower
    bound on the top scores, and few other items exceed it.
    """
    n_lanes = max(_LANES, 2 * length)
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    tolerance = margin + _RELATIVE_SLACK * query_norms * item_norms[0]
    pending = np.ones(len(queries), bool)
    size = initial_size
    while pending.any():
        for rows, scores in _iter_score_batches(
            queries, np.flatnonzero(pending), items[:size], exclusions, n_lanes
        ):
            maxima = scores.max(axis=1)
            threshold = np.nan_to_num(np.sort(maxima)[:, -length] - tolerance[rows])
            needs_more_items = (
                size < len(items) and threshold <= query_norms[rows] * item_norms[size]
            )
            pending[rows] = needs_more_items
            threshold = np.where(needs_more_items, np.inf, threshold)[:, None]
            row, lane = np.nonzero(maxima >= threshold)
            hit, lane_offset = np.nonzero(scores[row, :, lane] >= threshold[row])
            yield rows[row[hit]], lane_offset * n_lanes + lane[hit]
        size *= 3


def _iter_score_batches(
    queries: np.ndarray,
    rows: np.ndarray,
    items: np.ndarray,
    exclusions: np.ndarray,
    n_lanes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``rows`` with their scores reshaped into lanes. Excluded pairs score -inf."""
    excluded_rows, excluded_cols = exclusions[
        :, np.isin(exclusions[0], rows) & (exclusions[1] < len(items))
    ].copy()
    padded = np.pad(items, [(0, -len(items) % n_lanes), (0, 0)]).T.copy()
    buffer = np.empty((max(_SCORES_AT_ONCE // len(items), 1), padded.shape[1]))
    for chunk in np.split(rows, range(len(buffer), len(rows), len(buffer))):
        scores = np.matmul(queries[chunk], padded, out=buffer[: len(chunk)])
        chunk_slice = slice(*np.searchsorted(excluded_rows, [chunk[0], chunk[-1] + 1]))
        scores[
            np.searchsorted(chunk, excluded_rows[chunk_slice]),
            excluded_cols[chunk_slice],
        ] = -np.inf
        scores[:, len(items) :] = -np.inf
        yield chunk, scores.reshape(len(chunk), -1, n_lanes)


def _rank_candidates(
    rows: np.ndarray,
    item_ids: np.ndarray,
    terms: np.ndarray,
    length: int,
    decimals: int | None,
) -> tuple[np.ndarray, ...]:
    """Return the row, rank, item and score of each query's top candidates. ``rows`` must be sorted.

    Unlike a matrix product, summing the terms directly gives identical vectors identical scores.
    """
    scores = terms.sum(axis=1)
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    in_top_k = ranks < length
    sort_scores = scores if decimals is None else scores.round(decimals)
    top_indices = np.lexsort((item_ids, -sort_scores, rows))[in_top_k]
    return (
        rows[top_indices],
        ranks[in_top_k],
        item_ids[top_indices],
        scores[top_indices],
    )
