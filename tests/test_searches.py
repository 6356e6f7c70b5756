"""Tests for top-k dot product and nearest-neighbour search against brute-force scoring."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from halfstar.models.recommending import compute_hit_rates
from halfstar.operators import co_rating
from halfstar.operators import top_products as searching
from halfstar.operators.co_rating import find_nearest_movies
from halfstar.operators.top_products import top_k_dot_products
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import checkpointed
from tests.helpers import to_pandas


def create_vector_table(spark, id_col, vectors):
    rows = list(enumerate(vectors.tolist()))
    return checkpointed(
        create_literal_df(spark, rows, f"{id_col} bigint, factors array<double>")
    )


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("items_per_shard", [10_000, 1_500])
def test_top_k_dot_products_are_exact_with_ties_zeros_and_exclusions(
    request, spark, items_per_shard, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(1_200, 3))
    items = rng.normal(size=(4_000, 3))
    # Items vary little along the last axis, so queries along it cannot prune low-norm items.
    items[:, 2] *= 0.01
    queries[10:60, :2] = 0
    queries[0], items[5] = 0, 0
    items[300:400] = items[:100]
    # Add near-duplicates that differ by less than float32 precision.
    items[400:450] = items[100:150] * (1 + 1e-11)
    exclusion_mask = rng.random((1_200, 4_000)) < 0.01
    exclusion_mask[1], exclusion_mask[2, 4:] = True, True
    excluded_pairs = [*np.argwhere(exclusion_mask).tolist(), (3, -1), (-1, 3)]

    actual_df = top_k_dot_products(
        create_vector_table(spark, "query", queries),
        create_vector_table(spark, "item", items),
        create_literal_df(spark, excluded_pairs, "query long, item long"),
        length=10,
        items_per_shard=items_per_shard,
    )
    scores = np.where(exclusion_mask, -np.inf, (queries[:, None] * items).sum(axis=2))
    expected = [
        (query, rank, item, scores[query, item])
        for query, ranked_items in enumerate(np.argsort(-scores, kind="stable"))
        for rank, item in enumerate(ranked_items[:10], 1)
        if not exclusion_mask[query, item]
    ]
    np.testing.assert_allclose(sorted(actual_df.collect()), expected, atol=1e-13)


def test_tie_breaking_of_rounded_scores_is_independent_of_shard_size(spark):
    queries = create_vector_table(spark, "query", np.ones((3, 1)))
    items = create_vector_table(spark, "item", 1 + np.arange(400)[:, None] * 1e-12)
    excluded_df = create_literal_df(spark, [], "query long, item long")
    for items_per_shard in (1_000, 20):
        actual_df = top_k_dot_products(
            queries, items, excluded_df, 5, items_per_shard, decimals=9
        )
        assert {(row.place, row.item) for row in actual_df.collect()} == set(
            enumerate(range(5), 1)
        )


def test_catalogue_within_size_limit_is_not_replicated_per_block(spark, capsys):
    queries, items = (
        create_vector_table(spark, id_col, np.ones((5_000, 2)))
        for id_col in ("query", "item")
    )
    excluded_df = create_literal_df(spark, [(1, 1)], "query long, item long")
    top_k_dot_products(queries, items, excluded_df, length=3).explain()
    plan = capsys.readouterr().out
    assert "CoGroups" not in plan and plan.count("Scan ExistingRDD") == 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_search_batches_queries_and_preserves_exclusions(
    request, spark, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    original_search = searching._search_batch

    def search_with_batch_limit(batch, *args):
        if len(batch) > 8:
            raise MemoryError(f"{len(batch)} rows at once")
        return original_search(batch, *args)

    monkeypatch.setattr(searching, "_search_batch", search_with_batch_limit)
    queries = create_vector_table(spark, "query", np.ones((60, 1)))
    items = create_vector_table(spark, "item", 20.0 - np.arange(20)[:, None])
    excluded_df = spark.range(60).selectExpr("id AS query", "id % 2 AS item")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = top_k_dot_products(queries, items, excluded_df, length=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((row.query, row.item) for row in actual) == [
        (q, 1 - q % 2) for q in range(60)
    ]


def test_hit_rates_preserve_rank_order_and_users_without_recommendations(spark):
    recommendations = [(1, 2, 10), (1, 1, 30), (1, 3, 20), (3, 1, 10)]
    relevant_pairs = [(1, 10), (1, 20), (1, 40), (1, 50), (2, 10)]
    hit_rates_df = compute_hit_rates(
        create_literal_df(
            spark, recommendations, "user_id long, place int, movie_id long"
        ),
        create_literal_df(spark, relevant_pairs, "user_id long, movie_id long"),
    )
    assert sorted(hit_rates_df.collect()) == [
        (1, 4, [30, 10, 20], 2, 0.2, 0.5),
        (2, 1, [], 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("tasks", "entries_at_once"), [(None, 10**7), (1, 30_000), (64, 30_000)]
)
def test_neighbours_are_exact_for_any_user_partitioning(spark, tasks, entries_at_once):
    # Every user rates movie 0, user 0 rates every movie, and high movie IDs have few ratings.
    pairs_df = spark.range(3_000 * 400).selectExpr(
        "id div 400 AS user_id", "id % 400 AS movie_id"
    )
    uniform_hash = pmod(xxhash64("user_id", "movie_id"), lit(10_000)) / 10_000
    value = F.hash("user_id", "movie_id") / 2**31 * (col("movie_id") != 7).cast("int")
    is_rated = (col("user_id") == 0) | (uniform_hash < exp(-col("movie_id") / 40))
    entries = checkpointed(pairs_df.where(is_rated).withColumn("value", value))

    matrix = to_pandas(entries.frame).pivot(
        index="user_id", columns="movie_id", values="value"
    )
    rated_mask = matrix.notna().to_numpy(float)
    values = matrix.fillna(0).to_numpy()
    unit_vectors = values / np.maximum(np.linalg.norm(values, axis=0), 1e-300)
    cosines = unit_vectors.T @ unit_vectors
    co_counts = rated_mask.T @ rated_mask
    expected = []
    for movie, ranked_movies in enumerate(np.argsort(-cosines.round(9), kind="stable")):
        neighbours = [
            m
            for m in ranked_movies
            if m != movie and co_counts[movie, m] >= 2 and cosines[movie, m] > 0
        ]
        expected += [
            (movie, rank, m, cosines[movie, m], co_counts[movie, m])
            for rank, m in enumerate(neighbours[:20], 1)
        ]
    actual_df = find_nearest_movies(
        entries, 20, min_common=2, tasks=tasks, entries_at_once=entries_at_once
    )
    np.testing.assert_allclose(sorted(actual_df.collect()), expected, atol=1e-12)


def test_matrix_strips_scan_stored_blocks_without_shuffle(spark, capsys):
    pairs_df = spark.range(100_000).selectExpr(
        "id DIV 4 AS user_id", "id % 50 AS movie_id"
    )
    entries = checkpointed(pairs_df.withColumn("value", lit(1.0)))
    for num_tasks, num_strips in ((4, 4), (64, 32)):
        find_nearest_movies(entries, 5, min_common=1, tasks=num_tasks).explain(
            "formatted"
        )
        plan = capsys.readouterr().out
        assert (
            len(re.findall(r"Scan ExistingRDD.*\nOutput .*block#", plan)) == num_strips
        )
        assert not re.search(r"Exchange\nInput .*block#", plan)
        assert num_tasks > 32 or not re.search(r"Exchange\nInput .*products#", plan)


@pytest.mark.parametrize("cores", [4, 64, 4_000])
def test_partitioning_depends_on_data_size_not_core_count(cores):
    num_groups, num_strips = co_rating._plan_partitioning(
        10**13, 2_500_000, width=8_000, tasks=cores
    )
    assert (num_groups, num_strips) == (39_063, 4)


def test_task_output_size_is_independent_of_block_count():
    entries = {
        "user_id": np.repeat(np.arange(20), 50),
        "movie": np.tile(np.arange(50), 20),
    }
    block = cloudpickle.dumps(
        co_rating._build_block(entries | {"value": np.ones(1_000)})
    )

    def measure_output_bytes(num_blocks):
        batches = [pa.record_batch({"strip": [1], "block": [block]})] * num_blocks
        totals = co_rating._compute_task_products(
            batches, width=50, strips=2, entries_at_once=2_000
        )
        assert all((row.common == 20 * num_blocks).all() for row in totals)
        return sum(batch.nbytes for batch in co_rating._encode_products(totals))

    assert measure_output_bytes(1) == measure_output_bytes(101) > 0


def test_task_keeps_one_copy_of_product_strip_in_memory():
    entries = {"user_id": np.zeros(600), "movie": np.arange(600), "value": np.ones(600)}
    block = cloudpickle.dumps(co_rating._build_block(entries))
    batch = pa.record_batch({"strip": [0], "block": [block]})
    tracemalloc.start()
    try:
        co_rating._compute_task_products(
            [batch] * 3, width=600, strips=1, entries_at_once=1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * 600 * 600
