"""Tests for vantage-point tree nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from halfstar.llm import neighbours, vantage_tree
from tests.llm.helpers import documents, count_shuffles_with_column

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(nearest, 1))


def test_unrelaxed_search_is_exact_with_varying_norms_duplicates_and_invalid_rows(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 4)) * rng.lognormal(size=(3_000, 1))
    vectors[::3] = vectors[0] * 4
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0] * 4,
        [9.0, None, 9.0, 9.0],
        [nan] * 4,
        [inf] * 4,
        [-inf] * 4,
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *((-20 * n, v) for n, v in enumerate(invalid, 1)),
    ]
    rows += [(None, [99.0] * 4), *rows[:50], (5_000, [1.0, 2.0]), (5_001, [-3.0, 1.0])]
    df = documents(spark, rows, SCHEMA)
    index = neighbours.build_index(df, leaf_size=8)
    result_df = index.search(
        df.where("vec_id % 20 = 0"), relaxation=1, wave_bytes=40_000
    )
    expected = [
        *brute_force_neighbours(vectors, range(0, 3_000, 20), 20),
        (5_000, 1, 5_001, -1.0),
    ]
    assert sorted(result_df.collect()) == expected


def test_batched_search_processes_each_query_once_without_shuffling_trees(
    spark, monkeypatch
):
    search_wave = neighbours.VectorIndex._search_wave
    wave_stats = []

    def search_wave_spy(index, wave, *options):
        result_df = search_wave(index, wave, *options)
        query_ids, _ = wave.value[3]
        wave_stats.append(
            (
                len(query_ids),
                count_shuffles_with_column("ids", result_df),
                count_shuffles_with_column("score", result_df),
            )
        )
        return result_df

    monkeypatch.setattr(neighbours.VectorIndex, "_search_wave", search_wave_spy)
    vectors = np.random.default_rng(5).normal(size=(400, 3))
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df, shard_bytes=800)
    result_df = index.search(df, k=3, relaxation=1, wave_bytes=150 * (4 + 9) * 8)
    assert (
        wave_stats == [(150, 0, 1), (150, 0, 1), (100, 0, 1)]
        and index.trees.count() > 20
    )
    assert sorted(result_df.collect()) == list(
        brute_force_neighbours(vectors, range(400), 3)
    )


def test_index_is_searchable_after_parquet_round_trip(spark, tmp_path):
    vectors = np.random.default_rng(6).normal(size=(100, 3)).astype(np.float32)
    df = documents(
        spark, enumerate(vectors.tolist()), "vec_id int, embedding array<float>"
    )
    neighbours.build_index(df).trees.write.parquet(f"{tmp_path}/trees")
    loaded_index = neighbours.VectorIndex(
        spark.read.parquet(f"{tmp_path}/trees").coalesce(1)
    )
    result_df = loaded_index.search(df.where("vec_id < 9"), k=4, relaxation=1)
    assert sorted(result_df.collect()) == list(
        brute_force_neighbours(vectors.astype(float), range(9), 4)
    )


def test_recall_is_measured_against_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(4_000, 6))
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df, leaf_size=4)
    queries_df = df.where("vec_id % 20 = 0")
    retrieved = {
        row[::2] for row in index.search(queries_df, k=2, relaxation=50).collect()
    }
    expected_recall = np.mean(
        [
            row[::2] in retrieved
            for row in brute_force_neighbours(vectors, range(0, 4_000, 20), 2)
        ]
    )
    assert index.recall(queries_df, k=2, relaxation=50) == pytest.approx(
        expected_recall
    )
    assert expected_recall < 0.95 < index.recall(queries_df)


@pytest.mark.parametrize("width", [2, 5])
def test_exact_search_prunes_and_higher_relaxation_scans_less(monkeypatch, width):
    vectors = np.random.default_rng(3).normal(size=(20_000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, *splits = vantage_tree.compute_tree_layout(vectors, leaf_size=32)
    tree = vantage_tree.VantagePointTree(order, vectors[order], *splits)
    scan = vantage_tree._KnnSearch._scan
    exact_pairs = {row[::2] for row in brute_force_neighbours(vectors, range(200), 10)}
    scan_fractions, recalls = [], []

    def counting_scan(search, start, end, rows):
        scan_fractions[-1] += (end - start) * len(rows) / (200 * 20_000)
        scan(search, start, end, rows)

    monkeypatch.setattr(vantage_tree._KnnSearch, "_scan", counting_scan)
    for relaxation in (1, neighbours.RELAXATION, 4):
        scan_fractions.append(0)
        ((query_ids, result_ids, _),) = tree.search(
            np.arange(200), vectors[:200], 10, relaxation
        )
        recalls.append(
            len(exact_pairs.intersection(zip(query_ids, result_ids))) / len(exact_pairs)
        )
    assert 0.1 > scan_fractions[0] > scan_fractions[1] > scan_fractions[2]
    assert recalls[0] == 1 and recalls[1] > 0.95


@pytest.mark.parametrize("width", [3, 8, 64])
def test_recall_stays_high_with_large_norm_outlier(width):
    vectors = np.random.default_rng(4).normal(size=(5_000, width))
    vectors[777] *= 30
    order, *splits = vantage_tree.compute_tree_layout(vectors, neighbours.LEAF_SIZE)
    tree = vantage_tree.VantagePointTree(order, vectors[order], *splits)
    ((query_ids, result_ids, _),) = tree.search(
        np.arange(100), vectors[:100], 20, neighbours.RELAXATION
    )
    exact_pairs = {row[::2] for row in brute_force_neighbours(vectors, range(100), 20)}
    assert len(exact_pairs.intersection(zip(query_ids, result_ids))) > 0.9 * len(
        exact_pairs
    )
