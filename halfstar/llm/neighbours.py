"""Approximate nearest neighbour search by inner product, using a vantage-point tree per shard.

Vectors are hash-partitioned by id, so duplicate vectors do not cause shard skew. Each shard's tree
is stored as a single row and is never shuffled again. Instead, queries are broadcast in batches of
bounded size, and only each task's top k per query are shuffled and merged. Each batch's result is
materialized before the next batch starts, so losing an executor recomputes only part of one batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from halfstar.functions.arrays import to_list_array, to_matrix
from halfstar.llm import vantage_tree
from halfstar.llm.columns import is_valid_vector
from halfstar.operators.ranking import add_row_index
from halfstar.sources.scratch import WORD_BYTES, compute_table_stats, staged

DEFAULT_NEIGHBOURS = 20
RELAXATION = 1.5
LEAF_SIZE = 128
SHARD_BYTES = 32 << 20
MIN_SHARDS = 8
QUERY_BATCH_BYTES = 32 << 20

_RESULT_COLUMNS = ("query_id", "vec_id", "score")
# Query ids and vectors, keyed by vector dimension.
_QueryBatch = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vantage-point tree index.

    ``trees`` has one row per tree, with ``ids``, ``components``, ``radii`` and ``vantages``. It is
    a regular DataFrame, so it can be saved and reused for later searches.
    """

    trees: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NEIGHBOURS,
        relaxation: float = RELAXATION,
        wave_bytes: int = QUERY_BATCH_BYTES,
    ) -> DataFrame:
        """Return each query's top k: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

        A subtree is pruned if its distance lower bound, multiplied by ``relaxation``, exceeds the
        current k-th best distance. A value of 1 gives exact results; larger values trade recall for
        speed. Each batch holds as many queries as fit in ``wave_bytes`` along with their k results,
        and always at least one.

        Queries have the same schema as the indexed table and are filtered and deduplicated the same
        way. A query never matches its own id and is compared only with vectors of the same
        dimension, all of which are returned if there are fewer than k. Ties go to the smaller id.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and the relaxation must be at least 1.")
        indexed_df = add_row_index(
            _deduplicate_vectors(_filter_valid_embeddings(queries)), ["vec_id"], "place"
        ).frame
        query_table = staged(
            indexed_df, width=coalesce(F.max(size("embedding")), lit(0))
        )
        query_bytes = (
            1 + query_table.stats["width"] + len(_RESULT_COLUMNS) * k
        ) * WORD_BYTES
        batch_size = max(wave_bytes // query_bytes, 1)
        results = []
        for start in range(0, max(query_table.rows, 1), batch_size):
            batch = query_table.frame.where(
                col("place").between(start, start + batch_size - 1)
            ).toArrow()
            broadcast_batch = queries.sparkSession.sparkContext.broadcast(
                _group_by_dimension(batch)
            )
            results.append(
                staged(self._search_wave(broadcast_batch, k, relaxation)).frame
            )
            broadcast_batch.destroy()
        return reduce(DataFrame.union, results)

    def _search_wave(
        self, query_batch: Broadcast[_QueryBatch], k: int, relaxation: float
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k: dict[tuple[int, int], list[np.ndarray]] = {}
            for tree in (
                _load_tree(batch, row) for batch in batches for row in range(len(batch))
            ):
                if (dim := len(tree.components)) in query_batch.value:
                    for chunk_idx, chunk in enumerate(
                        tree.search(*query_batch.value[dim], k, relaxation)
                    ):
                        top_k[dim, chunk_idx] = _merge_top_k(
                            top_k.get((dim, chunk_idx)), chunk, k
                        )
            return (
                pa.record_batch(chunk, names=_RESULT_COLUMNS)
                for chunk in top_k.values()
            )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            self.trees.mapInArrow(
                search_partition, "query_id long, vec_id long, score double"
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )

    def recall(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NEIGHBOURS,
        relaxation: float = RELAXATION,
    ) -> float:
        """Return the fraction of true neighbours that a search finds, or 1 if there are none.

        Ground truth comes from brute force: setting the radii to NaN makes each tree a single leaf.
        """
        flat_trees_df = self.trees.withColumn(
            "radii", array_repeat(lit(math.nan), size("radii"))
        )
        approx_df = self.search(queries, k, relaxation).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        joined_df = (
            VectorIndex(flat_trees_df)
            .search(queries, k)
            .join(approx_df, ["query_id", "vec_id"], "left")
        )
        return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def build_index(
    embeddings: DataFrame, leaf_size: int = LEAF_SIZE, shard_bytes: int = SHARD_BYTES
) -> VectorIndex:
    """Index each row's ``embedding`` by its ``vec_id``, using a single shuffle.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros, or contain a
    null or non-finite component. Rows with the same id are deduplicated by keeping the
    lexicographically smallest vector. Extra columns are ignored, and an index built from empty
    input returns no results.
    """
    total_bytes = compute_table_stats(embeddings.select("embedding")).size
    num_shards = max(math.ceil(total_bytes / shard_bytes), MIN_SHARDS)
    shard = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    sharded_df = (
        _filter_valid_embeddings(embeddings)
        .withColumn("shard", shard)
        .repartitionById(num_shards, "shard")
    )
    deduplicated_df = _deduplicate_vectors(sharded_df, "shard").withColumn(
        "width", size("embedding")
    )

    def build_tree(rows: pa.Table) -> pa.Table:
        ((ids, vectors),) = _group_by_dimension(rows.sort_by("vec_id")).values()
        order, radii, vantages = vantage_tree.compute_tree_layout(vectors, leaf_size)
        components = vectors[order].astype(
            rows["embedding"].type.value_type.to_pandas_dtype()
        )
        tree = {
            "ids": ids[order],
            "components": components,
            "radii": radii,
            "vantages": vantages,
        }
        return pa.table(
            {
                name: to_list_array(values.reshape(1, -1))
                for name, values in tree.items()
            }
        )

    embedding_type = embeddings.schema["embedding"].dataType.simpleString()
    schema = f"ids array<long>, components {embedding_type}, radii array<double>, vantages array<long>"
    return VectorIndex(
        staged(
            deduplicated_df.groupBy("shard", "width").applyInArrow(build_tree, schema)
        ).frame
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    typed_df = embeddings.selectExpr("cast(vec_id AS long)", "embedding")
    return typed_df.where(col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _deduplicate_vectors(vectors: DataFrame, *group_cols: str) -> DataFrame:
    return vectors.groupBy(*group_cols, "vec_id").agg(
        F.min("embedding").alias("embedding")
    )


def _group_by_dimension(vectors: pa.Table) -> _QueryBatch:
    dims = pc.list_value_length(vectors["embedding"])
    groups = {}
    for dim in dims.unique().to_pylist():
        rows = vectors.filter(pc.equal(dims, dim))
        groups[dim] = rows["vec_id"].to_numpy(), to_matrix(
            rows["embedding"], dim
        ).astype(float)
    return groups


def _load_tree(trees: pa.RecordBatch, row: int) -> vantage_tree.VantagePointTree:
    names = "ids", "components", "radii", "vantages"
    ids, components, *splits = (trees[name][row].values.to_numpy() for name in names)
    return vantage_tree.VantagePointTree(
        ids, components.reshape(len(ids), -1).astype(float), *splits
    )


def _merge_top_k(
    previous: list[np.ndarray] | None, new: tuple[np.ndarray, ...], k: int
) -> list[np.ndarray]:
    """Merge the previous and new results, keeping the top k for each query."""
    candidates = (
        [np.concatenate(pair) for pair in zip(previous, new)] if previous else new
    )
    top_indices = vantage_tree.top_k_indices(*candidates, k)
    return [column[top_indices] for column in candidates]
