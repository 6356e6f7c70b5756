"""Tests for batched ridge regression: correctness and the serialized size read on each pass."""

import pickle

import numpy as np
import pytest

from halfstar.models.least_squares import (
    LeastSquaresProblems,
    compute_normal_sums,
    solve_problems,
    solve_normal_equations,
)


@pytest.mark.parametrize("levels", [10, 300, 10**9])
def test_solutions_are_exact_across_group_sizes_and_rating_cardinalities(levels):
    rng = np.random.default_rng(1)
    sizes = np.r_[np.tile(np.arange(1, 16), 5), 255, 256, 70_000]
    vector_idx = rng.integers(256, size=sizes.sum())
    count = rng.choice([1, 1, 3], sizes.sum())
    total = count * rng.integers(levels, size=len(count)) / levels
    vectors = rng.random((256, 10))
    expected = []
    for row_idx in np.split(np.arange(len(count)), sizes.cumsum()[:-1]):
        design = vectors[vector_idx[row_idx]]
        gram = design.T * count[row_idx] @ design + 2 * count[row_idx].sum() * np.eye(
            10
        )
        expected.append(np.linalg.solve(gram, design.T @ total[row_idx]))
    problems = LeastSquaresProblems(sizes, vector_idx, count, total)
    expected = np.array(expected)
    assert solve_problems(problems, vectors, 2) == pytest.approx(expected, abs=1e-12)
    from_sums = solve_normal_equations(compute_normal_sums(problems, vectors), 10, 2)[
        :, :10
    ]
    assert from_sums == pytest.approx(expected, abs=1e-12)


def bytes_per_rating(ratings):
    vector_idx = np.random.default_rng(2).integers(8_000, size=len(ratings))
    problems = LeastSquaresProblems(
        np.full(len(ratings) // 10, 10), vector_idx, np.ones_like(vector_idx), ratings
    )
    return len(pickle.dumps(problems)) / len(ratings)


def test_star_rating_serializes_to_under_four_bytes():
    assert bytes_per_rating(np.arange(100_000) % 10 / 2) < 4


def test_float64_residual_serializes_to_under_eleven_bytes():
    assert bytes_per_rating(np.random.default_rng(3).normal(size=100_000)) < 11


def test_many_keys_use_vectorized_solver_and_match_per_key_solutions(monkeypatch):
    rng = np.random.default_rng(4)
    sizes = np.tile(np.arange(1, 41), 150)
    vectors = rng.normal(size=(300, 10))
    vector_idx = rng.integers(300, size=sizes.sum())
    total = rng.normal(size=sizes.sum())
    expected = []
    for row_idx in np.split(np.arange(len(total)), sizes.cumsum()[:-1]):
        design = vectors[vector_idx[row_idx]]
        gram = design.T @ design + 0.1 * len(row_idx) * np.eye(10)
        expected.append(np.linalg.solve(gram, design.T @ total[row_idx]))

    fallback_sizes, solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda a, b: fallback_sizes.append(len(a)) or solve(a, b)
    )
    actual = solve_problems(
        LeastSquaresProblems(sizes, vector_idx, np.ones_like(vector_idx), total),
        vectors,
        0.1,
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert sum(fallback_sizes) < len(sizes) / 20
