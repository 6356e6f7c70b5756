"""Per-shard vantage-point tree (Yianilos, SODA 1993) with batched k-nearest-neighbour search.

The tree is stored implicitly as an ordering of the vectors. In each range, the first half lies
within a radius of one of its vectors, the vantage point, and the second half lies outside it. The
radius and the vantage point's index are stored at the first position of the second half. Short
ranges are leaves and have neither.

Inner products do not satisfy the triangle inequality, so each vector is augmented with one extra
component that places it on a common sphere (Bachrach et al., RecSys 2014). There, the largest inner
product corresponds to the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

QUERY_BATCH_SIZE = 4096
# Floating-point tolerances, relative to the unit sphere, so that ties are never pruned.
_PRODUCT_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5
_INITIAL_SCORE = -1e300


def compute_tree_layout(
    vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree order, and each position's radius (NaN if none) and vantage point index."""
    points = _embed_on_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    vantages = np.zeros(len(points), np.int64)
    ranges = [(0, len(points))]
    while ranges:
        start, end = ranges.pop()
        if end - start <= leaf_size:
            continue
        members = points[order[start:end]]
        middle = (start + end) // 2
        # Pick a peripheral vantage point, which gives the widest spread of distances.
        vantage = np.argmin(members @ members.mean(axis=0))
        distances = _products_to_distances(members @ members[vantage])
        vantages[middle] = order[start + vantage]
        distance_order = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][distance_order]
        radii[middle] = distances[distance_order[middle - start]]
        ranges += [(start, middle), (middle, end)]
    return order, radii, np.argsort(order)[vantages]


class VantagePointTree:
    """Search index over vectors and ids in tree order, as given by :func:`compute_tree_layout`."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        vantages: np.ndarray,
    ) -> None:
        self.ids = ids
        self.radii = radii
        self.vantages = vantages
        self.components = np.ascontiguousarray(vectors.T)
        self.points = _embed_on_unit_sphere(vectors)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query ids, top-k neighbour ids (excluding self) and inner products."""
        for start in range(0, len(ids), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            yield _KnnSearch(self, ids[batch], queries[batch], k, relaxation).run()


class _KnnSearch:
    """Batched k-NN search. Each query visits its own subtree, then the sibling unless pruned."""

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self.tree = tree
        self.ids = ids
        self.k = k
        self.relaxation = relaxation
        self.components = np.ascontiguousarray(queries.T)
        directions = queries / np.abs(queries).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        self.points = np.pad(directions, [(0, 0), (0, 1)])
        # Running top-k inner products on the sphere for each query, with the smallest in column 0.
        self.products = np.full((len(ids), k), _INITIAL_SCORE)
        self.pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self._from_within(0, len(self.tree.ids), np.arange(len(self.ids)))
        scores = self._settle()
        query_rows, positions, _ = self.pending[0]
        return self.ids[query_rows], self.tree.ids[positions], scores

    def _from_within(self, start: int, end: int, query_rows: np.ndarray) -> None:
        middle = (start + end) // 2
        margins = self._beyond_radius(start, end, query_rows)
        if margins is not None:
            inside = margins < 0
            self._from_within(start, middle, query_rows[inside])
            self._from_within(middle, end, query_rows[~inside])
            self._from_without(middle, end, query_rows[inside], -margins[inside])
            self._from_without(start, middle, query_rows[~inside], margins[~inside])

    def _from_without(
        self, start: int, end: int, query_rows: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a range, pruning queries by triangle-inequality ``lower_bounds`` on distance."""
        in_range = lower_bounds - _DISTANCE_TOLERANCE <= _products_to_distances(
            self.products[query_rows, 0]
        )
        query_rows = query_rows[in_range]
        lower_bounds = lower_bounds[in_range]
        middle = (start + end) // 2
        margins = self._beyond_radius(start, end, query_rows)
        if margins is not None:
            self._from_without(
                start, middle, query_rows, np.maximum(lower_bounds, margins)
            )
            self._from_without(
                middle, end, query_rows, np.maximum(lower_bounds, -margins)
            )

    def _beyond_radius(
        self, start: int, end: int, query_rows: np.ndarray
    ) -> np.ndarray | None:
        """Return each query's signed distance past the radius, or scan a leaf and return None.

        The relaxation factor scales this distance, but only up to one radius of it. Low-norm
        vectors cluster at the sphere's pole, far from every query, and scaling the full distance
        would prune them all.
        """
        middle = (start + end) // 2
        if not len(query_rows):
            return None
        if middle == start or np.isnan(self.tree.radii[middle]):
            return self._scan(start, end, query_rows)
        vantage = self.tree.points[self.tree.vantages[middle]]
        radius = self.tree.radii[middle]
        margins = _products_to_distances(self.points[query_rows] @ vantage) - radius
        return margins + (self.relaxation - 1) * np.minimum(margins, radius)

    def _scan(self, start: int, end: int, query_rows: np.ndarray) -> None:
        products = self.points[query_rows] @ self.tree.points[start:end].T
        products[self.ids[query_rows, None] == self.tree.ids[start:end]] = -np.inf
        merged = np.partition(
            np.hstack([self.products[query_rows], products]), -self.k, axis=1
        )
        self.products[query_rows] = merged[:, -self.k :]
        hit_rows, hit_cols = np.nonzero(
            products >= self.products[query_rows, :1] - _PRODUCT_TOLERANCE
        )
        self.pending.append(
            (query_rows[hit_rows], start + hit_cols, products[hit_rows, hit_cols])
        )
        if sum(len(part[0]) for part in self.pending) > 8 * self.products.size:
            self._settle()

    def _settle(self) -> np.ndarray:
        """Reduce the pending candidates to the top k per query and return their exact scores."""
        query_rows, positions, products = map(np.concatenate, zip(*self.pending))
        meets_threshold = products >= self.products[query_rows, 0] - _PRODUCT_TOLERANCE
        query_rows = query_rows[meets_threshold]
        positions = positions[meets_threshold]
        products = products[meets_threshold]
        # Sum in a fixed order so that identical vectors tie exactly, regardless of their shard.
        scores = np.zeros(len(query_rows))
        for query_component, tree_component in zip(
            self.components, self.tree.components
        ):
            scores += query_component[query_rows] * tree_component[positions]
        top_k = top_k_indices(query_rows, self.tree.ids[positions], scores, self.k)
        self.pending = [(query_rows[top_k], positions[top_k], products[top_k])]
        return scores[top_k]


def top_k_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k highest-scoring candidates; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def _embed_on_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors uniformly into the unit ball and append a component to reach unit norm."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * products, 0))
