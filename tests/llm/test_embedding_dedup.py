"""Test embedding near-duplicate detection against a brute-force cosine similarity matrix."""

import math
from itertools import pairwise

import numpy as np
import pytest

from halfstar.llm import cover_tree, embedding_dedup
from halfstar.llm.embedding_dedup import EmbeddingDedupConfig, near_duplicate_groups
from halfstar.session import map_concurrently
from tests.llm.helpers import documents, sort_rows

SCHEMA = "vec_id long, embedding array<double>, topic int"


def make_clustered_vectors(seed, size, width, spread):
    """Generate vectors of varying norms in clusters with heavily skewed (Zipf) sizes."""
    rng = np.random.default_rng(seed)
    centres = cover_tree.normalize_vectors(rng.normal(size=(size, width)))[
        rng.zipf(1.4, size) % size
    ]
    noise = (
        rng.normal(size=(size, width))
        * rng.uniform(0, spread, (size, 1))
        / math.sqrt(width)
    )
    return (centres + noise) * rng.uniform(0.1, 9, (size, 1))


def compute_adjacency_matrix(left, right, threshold):
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms >= threshold


def brute_force_groups(vectors, topics, threshold):
    adjacency = compute_adjacency_matrix(vectors, vectors, threshold) & np.equal.outer(
        topics, topics
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = next_roots
    return [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]


def run_dedup(spark, rows, config=EmbeddingDedupConfig(), within="topic"):
    return near_duplicate_groups(
        documents(spark, rows, SCHEMA), config, within
    ).collect()


def build_cover_tree(vectors):
    order, insertion_levels = cover_tree.compute_tree_layout(
        cover_tree.normalize_vectors(vectors)
    )
    return cover_tree.CoverTree(vectors[order], insertion_levels)


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.9999), (3, 0.93), (8, 0.5), (64, 0.93)]
)
def test_traversal_yields_each_linked_pair_exactly_once(width, threshold):
    vectors = make_clustered_vectors(width, 1_500, width, 0.6)
    left = build_cover_tree(vectors[:900])
    right = build_cover_tree(vectors[900:])
    actual = np.zeros((900, 600), int)
    for left_ranges, right_ranges, linked in cover_tree.iter_linked_blocks(
        left, right, threshold
    ):
        for row, column in np.argwhere(linked):
            actual[slice(*left_ranges[:, row]), slice(*right_ranges[:, column])] += 1
    assert actual.any() and np.array_equal(
        actual, compute_adjacency_matrix(left.vectors, right.vectors, threshold)
    )


@pytest.mark.parametrize("seed", range(12))
def test_self_join_counts_and_components_match_brute_force(seed):
    threshold = [-0.5, 0.5, 0.93, 0.999][seed % 4]
    tree = build_cover_tree(
        make_clustered_vectors(seed, 1 + 60 * seed, 2 + seed**2, 0.7)
    )
    counts, roots = cover_tree.summarize_links(tree, tree, threshold)
    actual = [
        (n, counts[n] - 1, roots[n], n == roots[n]) for n in range(len(tree.points))
    ]
    assert actual == brute_force_groups(tree.vectors, np.zeros(len(actual)), threshold)


def test_levels_satisfy_nesting_separation_and_radius_invariants():
    tree = build_cover_tree(np.random.default_rng(0).normal(size=(2_000, 3)))
    assert len(tree.bounds) > 4 and len(tree.bounds[-1]) == 2_001
    for level, (parent_bounds, child_bounds) in enumerate(pairwise(tree.bounds)):
        assert set(parent_bounds) <= set(child_bounds)
        children, parents = tree.children(level, np.arange(len(parent_bounds) - 1))
        assert (
            tree.radii[level + 1][children] <= tree.radii[level][parents] / 2 + 1e-9
        ).all()
        for parent in np.flatnonzero(np.diff(parent_bounds) > cover_tree.LEAF_SIZE):
            centres = tree.points[child_bounds[children[parents == parent]]]
            distances = cover_tree.distance(
                (centres @ centres.T)[np.triu_indices(len(centres), 1)]
            )
            assert distances.min() > tree.radii[level][parent] / 2 - 1e-9


@pytest.mark.parametrize(
    ("width", "spread", "share"), [(3, 100, 0.15), (64, 0.05, 0.01)]
)
def test_bounds_prune_most_comparisons_for_low_dimensions_or_dense_cluster(
    monkeypatch, width, spread, share
):
    vectors = np.random.default_rng(0).normal(size=(8_000, width))
    comparison_counts = []
    left = build_cover_tree(vectors)
    right = build_cover_tree(vectors[0] + spread * vectors)
    original_distance = cover_tree.distance
    monkeypatch.setattr(
        cover_tree,
        "distance",
        lambda c: comparison_counts.append(np.size(c)) or original_distance(c),
    )
    cover_tree.summarize_links(left, right, 0.9995)
    assert sum(comparison_counts) < share * 8_000**2


@pytest.mark.parametrize("spread", [0, 0.01, 0.2])
def test_link_counts_are_symmetric_for_trees_with_very_different_radii(spread):
    vectors = np.random.default_rng(1).normal(size=(900, 4))
    wide_tree = build_cover_tree(vectors)
    tight_tree = build_cover_tree(vectors[0] + spread * vectors[:300])
    for left, right in ((wide_tree, tight_tree), (tight_tree, wide_tree)):
        adjacency = compute_adjacency_matrix(left.vectors, right.vectors, 0.93)
        counts, _ = cover_tree.summarize_links(left, right, 0.93)
        assert np.array_equal(
            counts, np.r_[adjacency.sum(axis=1), adjacency.sum(axis=0)]
        )


def test_counts_and_components_match_brute_force_for_any_cell_size(spark):
    def check_case(case):
        width, config = case
        vectors = make_clustered_vectors(1, 1_200, width, 0.5)
        topics = np.arange(1_200) % 7 // 3
        actual = run_dedup(
            spark, zip(range(1_200), vectors.tolist(), topics.tolist()), config
        )
        assert sorted(map(tuple, actual)) == brute_force_groups(
            vectors, topics, config.threshold
        ), case

    cases = [
        (64, EmbeddingDedupConfig()),
        (64, EmbeddingDedupConfig(cell_size=60)),
        (3, EmbeddingDedupConfig(0.995, cell_size=100)),
    ]
    map_concurrently(spark, check_case, cases)


@pytest.fixture
def visited(monkeypatch):
    """Record, per run, how many vectors and cell pairs the upper tree levels leave unresolved."""
    original_traversed = embedding_dedup._traversed
    counts = []

    def traversal_spy(members_df, unresolved_df, threshold):
        cells_df = unresolved_df.selectExpr("explode(array(a, b)) AS node")
        counts.append(
            (
                members_df.join(cells_df, "node", "left_semi").count(),
                unresolved_df.count(),
            )
        )
        return original_traversed(members_df, unresolved_df, threshold)

    monkeypatch.setattr(embedding_dedup, "_traversed", traversal_spy)
    return counts


def test_separates_groups_when_group_count_exceeds_fanout(spark, visited):
    rng = np.random.default_rng(3)
    group_ids = np.arange(15_000) % 150
    vectors = rng.normal(size=(150, 48))[group_ids] + 0.02 * rng.normal(
        size=(15_000, 48)
    )
    actual = run_dedup(
        spark,
        ((n, v, 0) for n, v in enumerate(vectors.tolist())),
        EmbeddingDedupConfig(0.93, 64),
    )
    assert sorted(map(tuple, actual)) == [
        (n, 99, n % 150, n < 150) for n in range(15_000)
    ]
    assert visited[0][1] < 0.2 * math.comb(15_000 // 64, 2)


@pytest.mark.usefixtures("no_broadcasts")
def test_links_dense_duplicate_cluster_without_cell_traversal(spark, visited):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 64))
    vectors[:2_000] = (
        vectors[0] + np.repeat([0, 0.02], 1_000)[:, None] * vectors[:2_000]
    )
    topics = (np.arange(3_000) >= 2_000).astype(int)
    actual = run_dedup(
        spark,
        zip(range(3_000), vectors.tolist(), topics.tolist()),
        EmbeddingDedupConfig(0.93, 200),
    )
    assert sorted(map(tuple, actual)) == brute_force_groups(vectors, topics, 0.93)
    assert visited[0][0] == 1_000


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1e300, 0.0], 0),
        (2, [5e-324, 0.0], 0),
        (2, [5e-324, 0.0], 0),
        (3, [1.0], 0),
    ]
    rows += [
        (n, [1.0, 0.0], topic) for n, topic in [(4, None), (5, None), (6, 1), (None, 0)]
    ]
    singletons = [(n, 0, n, True) for n in (3, 4, 5, 6, None, *range(10, 22))]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *singletons]
    assert sort_rows(run_dedup(spark, rows)) == sort_rows(expected)
    assert run_dedup(spark, []) == []


@pytest.mark.parametrize(
    ("threshold", "n_links"), [(0.6, [3, 3, 3, 3, 0]), (1, [0, 2, 2, 2, 0])]
)
def test_similarity_threshold_is_inclusive(spark, threshold, n_links):
    vectors = [[1.0, 0.0], *[[3.0, 4.0]] * 3, [3.0, -4.000000000001]]
    rows = [(n, vector, n) for n, vector in enumerate(vectors)]
    actual = run_dedup(
        spark, rows, EmbeddingDedupConfig(threshold, cell_size=2), within=None
    )
    assert [row.n_links for row in sorted(actual)] == n_links


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (1, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
        (4, None, 0),
        (None, [1.0, 0.0], 0),
    ]
    duplicate_rows = [(2, [2.0, 0.1], 0), (2, [2.0, 0.1], 0), (5, [0.1, 3.0], 0)]
    input_df = documents(spark, expected_rows + duplicate_rows, SCHEMA)
    deduped_df = embedding_dedup.drop_near_duplicates(input_df, within="topic")
    assert deduped_df.columns == input_df.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(
        documents(spark, expected_rows, SCHEMA).collect()
    )
