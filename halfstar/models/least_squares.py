"""Batched solvers for many small ridge regressions within a single task.

Each regression belongs to a key, such as a user, and has one entry per movie that the user rated.
An entry has a fixed factor vector x, a rating count and a rating total. The solution v minimises
the sum over the ratings of (rating - v^T x)^2 + penalty * |v|^2.

A key's *normal sums* are the sufficient statistics for its normal equations, stored as one row: the
rating count, the sum of rating times x, and the upper triangle of the sum of x x^T. They are
additive across tasks, so the ratings of a hot key never have to be gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.functions.arrays import compact

# Approximate number of entries per batch, chosen so that a batch fits in the CPU cache.
_BATCH_ENTRIES = 8_192
# Up to this many unknowns, the overhead of one LAPACK call per system outweighs the arithmetic.
_SMALL_SYSTEM_MAX_UNKNOWNS = 20
# Vectorised Gaussian elimination pays off from about this many systems per unknown.
_MIN_SYSTEMS_PER_UNKNOWN = 12
_SYSTEMS_PER_CHUNK = 512
# Up to this many entries, the overhead of one matrix product per key outweighs the arithmetic.
_SMALL_PROBLEM_MAX_ENTRIES = 8
_MAX_LEVELS = 1 << 16


class _PaddedBatch(NamedTuple):
    """Keys with similar entry counts, one row each. ``partner`` is 1-based, with 0 as padding."""

    keys: np.ndarray
    n: np.ndarray
    partner: np.ndarray
    target: np.ndarray
    repeated: np.ndarray
    repeat_weight: np.ndarray


class LeastSquaresProblems:
    """The entries of many keys, batched once so that each iteration uses stacked matrix operations.

    Entries must be sorted by key, and key k has ``sizes[k]`` of them. Every iteration rereads them,
    so they are stored compactly: low-cardinality targets are losslessly dictionary-encoded.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        factor_idx: np.ndarray,
        count: np.ndarray,
        total: np.ndarray,
    ) -> None:
        self.n_keys = len(sizes)
        self._batches = []
        starts = sizes.cumsum() - sizes
        # An entry with several ratings is represented by their mean, weighted by sqrt(count).
        target = np.r_[total / np.sqrt(count), 0.0]
        encoded = pa.array(target).dictionary_encode()
        self._levels = None
        if len(encoded.dictionary) <= _MAX_LEVELS:
            target = compact(encoded.indices.to_numpy())
            self._levels = encoded.dictionary.to_numpy()
        factor_idx = compact(np.r_[factor_idx + 1, 0])
        count = np.r_[count, 0]
        size_buckets = np.ceil(3 * np.log2(sizes + 1))
        keys_by_size = np.argsort(sizes, kind="stable")
        for bucket in np.unique(size_buckets[sizes > 0]):
            bucket_keys = keys_by_size[size_buckets[keys_by_size] == bucket]
            batch_size = max(_BATCH_ENTRIES // max(sizes[bucket_keys[-1]], 2), 1)
            for keys in np.split(
                bucket_keys, range(batch_size, len(bucket_keys), batch_size)
            ):
                offsets = np.arange(sizes[keys[-1]])
                entry_idx = np.where(
                    offsets < sizes[keys, None], starts[keys, None] + offsets, -1
                )
                n = count[entry_idx].sum(axis=1)
                repeated = np.flatnonzero(count[entry_idx] > 1)
                weight = np.sqrt(count[entry_idx.flat[repeated]])
                keys, n, repeated = map(compact, (keys, n, repeated))
                self._batches.append(
                    _PaddedBatch(
                        keys,
                        n,
                        factor_idx[entry_idx],
                        target[entry_idx],
                        repeated,
                        weight,
                    )
                )

    def regressions(self, factors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch's keys, rating counts, design matrices and targets."""
        rank = factors.shape[1]
        padded = np.vstack([np.zeros(rank), factors])
        for batch in self._batches:
            design = padded.take(batch.partner, axis=0, mode="clip")
            rows = design.reshape(-1, rank)
            rows[batch.repeated] = (
                rows.take(batch.repeated, axis=0) * batch.repeat_weight[:, None]
            )
            target = (
                batch.target
                if self._levels is None
                else self._levels.take(batch.target)
            )
            yield batch.keys, batch.n.astype(float), design, target[..., None]


def _solve_ridge(
    gram: np.ndarray, rhs: np.ndarray, regularization: np.ndarray
) -> np.ndarray:
    """Solve stacked symmetric systems after adding ``regularization`` to their diagonals."""
    n_systems, n_unknowns, _ = gram.shape
    if (
        n_unknowns > _SMALL_SYSTEM_MAX_UNKNOWNS
        or n_systems < _MIN_SYSTEMS_PER_UNKNOWN * n_unknowns
    ):
        np.einsum("kii->ki", gram)[...] += regularization[:, None]
        return np.linalg.solve(gram, rhs)
    # The systems are positive definite, so Gaussian elimination can be vectorised across them,
    # without pivoting and using only their upper triangles.
    augmented, scaled = np.empty((2, n_unknowns, n_unknowns + 1, n_systems))
    augmented[:, -1] = rhs[..., 0].T
    for i, row in enumerate(augmented):
        row[i:-1] = gram[:, i, i:].T
        row[i] += regularization
        row[i:] -= np.einsum("pk,pjk->jk", augmented[:i, i], scaled[:i, i:])
        np.multiply(row[i + 1 :], 1 / row[i], out=scaled[i, i + 1 :])
    solution = scaled[:, -1]
    for i in range(n_unknowns - 1, 0, -1):
        solution[:i] -= scaled[:i, i] * solution[i]
    return solution.T.copy()[..., None]


def _row_gram_matrices(design: np.ndarray) -> np.ndarray:
    if design.shape[1] > _SMALL_PROBLEM_MAX_ENTRIES:
        return design @ design.mT
    keys_last = design.transpose(1, 2, 0).copy()
    return np.einsum("irk,jrk->ijk", keys_last, keys_last).transpose(2, 0, 1)


def solve_problems(
    problems: LeastSquaresProblems, factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve each key's ridge regression. ``problems`` must hold all of that key's entries."""
    rank = factors.shape[1]
    solutions = np.zeros((problems.n_keys, rank))
    pending = []

    def solve_pending() -> None:
        keys, *systems = map(np.concatenate, zip(*pending))
        solutions[keys] = _solve_ridge(*systems)[..., 0]
        pending.clear()

    for keys, n, design, target in problems.regressions(factors):
        if design.shape[1] < rank:
            # Most users have fewer ratings than factors, in which case the dual system is smaller.
            solutions[keys] = (
                design.mT
                @ _solve_ridge(_row_gram_matrices(design), target, penalty * n)
            )[..., 0]
            continue
        # A batch holds only a few large keys, but their systems are all the same size, so buffer
        # them and solve several batches together.
        pending.append((keys, design.mT @ design, design.mT @ target, penalty * n))
        if sum(len(batch[0]) for batch in pending) >= _SYSTEMS_PER_CHUNK:
            solve_pending()
    if pending:
        solve_pending()
    return solutions


def normal_sums_width(rank: int) -> int:
    """Return the number of values in one key's normal sums."""
    return 1 + rank + rank * (rank + 1) // 2


def compute_normal_sums(
    problems: LeastSquaresProblems, factors: np.ndarray
) -> np.ndarray:
    """Compute each key's partial normal sums over the entries in ``problems``."""
    rank = factors.shape[1]
    rows, columns = np.triu_indices(rank)
    sums = np.zeros((problems.n_keys, normal_sums_width(rank)))
    for keys, n, design, target in problems.regressions(factors):
        upper_triangle = (
            (design.mT @ design)
            .reshape(len(keys), -1)
            .take(rows * rank + columns, axis=1)
        )
        sums[keys] = np.column_stack([n, (design.mT @ target)[..., 0], upper_triangle])
    return sums


def normal_sums_sql(vector_col: str, rank: int) -> list[str]:
    """Return the normal sums as SQL aggregates over ``n``, ``total`` and ``vector_col``."""
    rhs = [f"sum(total * {vector_col}[{i}])" for i in range(rank)]
    gram = [
        f"sum(n * {vector_col}[{i}] * {vector_col}[{j}])"
        for i, j in zip(*np.triu_indices(rank))
    ]
    return ["double(sum(n))", *rhs, *gram]


def solve_normal_equations(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    """Return each key's solution, gain and squared norms from its fully aggregated normal sums.

    The gain is the reduction in squared error relative to predicting zero. The squared norms are
    those of the solution and the fixed vector, summed over the key's ratings.
    """
    n, rhs = sums[:, 0], sums[:, 1 : rank + 1]
    rows, columns = np.triu_indices(rank)
    gram_idx = np.empty((rank, rank), int)
    gram_idx[rows, columns] = gram_idx[columns, rows] = np.arange(
        rank + 1, sums.shape[1]
    )
    gram = sums.take(gram_idx, axis=1)
    fixed_sq_norms = np.trace(gram, axis1=1, axis2=2)
    solutions = _solve_ridge(gram, rhs[..., None], penalty * n)[..., 0]
    solution_sq_norms = n * (solutions * solutions).sum(axis=1)
    gain = (solutions * rhs).sum(axis=1) + penalty * solution_sq_norms
    return np.column_stack([solutions, gain, solution_sq_norms + fixed_sq_norms])
