"""The lower levels of a cover tree (Beygelzimer et al., ICML 2006), with dual-tree traversal.

A node's points lie within a radius of its centre. Its children cover those points at half that
radius, their centres are more than half that radius apart, and the first child shares the parent's
centre. Vectors are ordered so that every node is a contiguous range starting with its centre.

Distances are Euclidean distances between unit vectors, which satisfy the triangle inequality and
decrease as cosine similarity increases. Two vectors are linked if their similarity meets the
threshold. A pair of nodes is expanded only if the distance bounds from their radii cannot determine
whether their points are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from halfstar.llm.components import union_components

# Floating-point tolerance. Pairs this close to the threshold are never decided by a bound alone.
SLACK = 1e-6
# A node with at most this many points has the individual points as its children.
LEAF_SIZE = 8
NODES_AT_ONCE = 128

_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius`` and return the centre index for each point.

    Centres are chosen greedily: each point in turn becomes a centre unless an earlier centre covers
    it, so centres are more than ``radius`` apart.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.empty(len(points), np.int64)
    unassigned = np.arange(len(points))
    while len(unassigned):
        block = points[unassigned[:NODES_AT_ONCE]]
        is_near = np.triu(block @ block.T >= min_cosine, 1)
        is_centre = np.ones(len(block), bool)
        for i in np.flatnonzero(is_near.any(axis=1)):
            if is_centre[i]:
                is_centre &= ~is_near[i]
        cosines = points[unassigned] @ block[is_centre].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[covered]] = unassigned[np.flatnonzero(is_centre)][
            cosines[covered].argmax(1)
        ]
        unassigned = unassigned[~covered]
    return assignments


def compute_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the cover tree layout for a set of unit vectors.

    Returns the permutation that puts the vectors in tree order, and ``births``: for each position
    in that order, the first level at which the vector is a centre.
    """
    order = np.arange(len(points))
    births = np.zeros(len(points), np.int32)
    stack = [(0, len(points), 1)]
    while stack:
        start, end, level = stack.pop()
        node_points = points[order[start:end]]
        radius = distance((node_points @ node_points[0]).min())
        if end - start <= LEAF_SIZE or radius < SLACK:
            births[start + 1 : end] = level
            continue
        assignments = cover(node_points, radius / 2)
        by_centre = np.lexsort((assignments != np.arange(end - start), assignments))
        order[start:end] = order[start:end][by_centre]
        child_starts = start + np.flatnonzero(assignments[by_centre] == by_centre)
        births[child_starts[1:]] = level
        stack += [
            (a, b, level + 1)
            for a, b in pairwise([*child_starts.tolist(), end])
            if b - a > 1
        ]
    return order, births


class CoverTree:
    """A cover tree over vectors in tree order, with node ``bounds`` and exact ``radii`` per level."""

    def __init__(self, vectors: np.ndarray, births: np.ndarray) -> None:
        self.vectors = vectors
        self.points = normalize_vectors(vectors)
        levels = range(births.max() + 1)
        self.bounds = [np.flatnonzero(np.r_[births, 0] <= level) for level in levels]
        self.radii = [self._radii(bounds) for bounds in self.bounds]

    def nodes(self, level: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' (start, end) ranges and radii, clamping ``level`` to valid levels."""
        level = np.clip(level, 0, len(self.bounds) - 1)
        return (
            self.bounds[level][np.stack([numbers, numbers + 1])],
            self.radii[level][numbers],
        )

    def children(
        self, level: int, numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' children and the index of each child's parent within ``numbers``."""
        child_bounds = self.bounds[np.clip(level + 1, 0, len(self.bounds) - 1)]
        starts, ends = np.searchsorted(child_bounds, self.nodes(level, numbers)[0])
        parents = np.repeat(np.arange(len(numbers)), ends - starts)
        return (
            np.arange(len(parents)) + (ends - np.cumsum(ends - starts))[parents],
            parents,
        )

    def lag(self, other: CoverTree) -> int:
        """Count the levels to delay expanding the root until ``other``'s nodes are about as small."""
        return sum(radii.max() > 2 * self.radii[0][0] for radii in other.radii)

    def _radii(self, bounds: np.ndarray) -> np.ndarray:
        centres = self.points[np.repeat(bounds[:-1], np.diff(bounds))]
        return np.maximum.reduceat(
            np.linalg.norm(self.points - centres, axis=1), bounds[:-1]
        )


def summarize_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize the graph of left-right pairs with cosine similarity of at least ``threshold``.

    Vectors are indexed across the left tree and then the right. Returns each vector's degree and
    the smallest index in its connected component.
    """
    n_vectors = len(left.points) + len(right.points)
    degree_deltas, chain_deltas = np.zeros((2, n_vectors + 1), np.int64)
    roots = np.arange(n_vectors)
    for left_ranges, right_ranges, linked in iter_linked_blocks(left, right, threshold):
        right_ranges = right_ranges + len(left.points)
        for (start, end), other_ranges, adjacency in (
            (left_ranges, right_ranges, linked),
            (right_ranges, left_ranges, linked.T),
        ):
            degrees = adjacency @ (other_ranges[1] - other_ranges[0])
            degree_deltas[start] += degrees
            degree_deltas[end] -= degrees
            chain_deltas[start] += degrees > 0
            chain_deltas[end - 1] -= degrees > 0
        # Union one edge per node per iteration; this converges quickly and skips redundant edges.
        while (
            unmerged := linked & (roots[left_ranges[0], None] != roots[right_ranges[0]])
        ).any():
            rows = np.flatnonzero(unmerged.any(axis=1))
            columns = np.flatnonzero(unmerged.any(axis=0))
            a = np.r_[rows, unmerged.argmax(0)[columns]]
            b = np.r_[unmerged.argmax(1)[rows], columns]
            roots = union_components(roots, left_ranges[0, a], right_ranges[0, b])
    # Points in a linked range share a neighbour, so union each one with the next in the range.
    chain_indices = np.flatnonzero(np.cumsum(chain_deltas))
    return np.cumsum(degree_deltas)[:-1], union_components(
        roots, chain_indices, chain_indices + 1
    )


def iter_linked_blocks(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[_Block]:
    """Yield blocks that together contain every linked pair of vectors exactly once.

    Each block holds the (start, end) ranges of its left and right nodes, and a boolean matrix
    marking the node pairs for which every left-right pair of vectors is linked.
    """
    max_distance = distance(threshold)
    left_lag = left.lag(right)
    right_lag = right.lag(left)

    def traverse(
        level: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[_Block]:
        left_ranges, left_radii = left.nodes(level - left_lag, left_nodes)
        right_ranges, right_radii = right.nodes(level - right_lag, right_nodes)
        centre_distances = distance(
            left.points[left_ranges[0]] @ right.points[right_ranges[0]].T
        )
        in_range = candidates & (
            centre_distances - right_radii
            <= (max_distance + SLACK + left_radii)[:, None]
        )
        unpruned = np.flatnonzero(in_range.any(axis=0))
        right_nodes = right_nodes[unpruned]
        right_ranges = right_ranges[:, unpruned]
        in_range = in_range.take(unpruned, axis=1)

        upper_bounds = centre_distances.take(unpruned, axis=1) + right_radii[unpruned]
        linked = in_range & (
            upper_bounds < (max_distance - SLACK - left_radii)[:, None]
        )
        is_leaf_pair = np.outer(
            left_ranges[1] - left_ranges[0] == 1, right_ranges[1] - right_ranges[0] == 1
        )
        rows, columns = np.nonzero(in_range & is_leaf_pair & ~linked)
        similarities = cosine_similarities(
            left.vectors[left_ranges[0, rows]], right.vectors[right_ranges[0, columns]]
        )
        linked[rows, columns] = similarities >= threshold
        yield left_ranges, right_ranges, linked

        unresolved = in_range & ~linked & ~is_leaf_pair
        left_to_expand = np.flatnonzero(unresolved.any(axis=1))
        left_children, left_parents = left.children(
            level - left_lag, left_nodes[left_to_expand]
        )
        for offset in range(0, len(left_children), NODES_AT_ONCE):
            tile = slice(offset, offset + NODES_AT_ONCE)
            child_candidates = unresolved[left_to_expand[left_parents[tile]]]
            right_to_expand = np.flatnonzero(child_candidates.any(axis=0))
            right_children, right_parents = right.children(
                level - right_lag, right_nodes[right_to_expand]
            )
            child_candidates = child_candidates.take(
                right_to_expand[right_parents], axis=1
            )
            yield from traverse(
                level + 1, left_children[tile], right_children, child_candidates
            )

    root = np.zeros(1, np.int64)
    return traverse(0, root, root, np.ones((1, 1), bool))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. The result is symmetric, and 1 for identical rows."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )
