"""Histogram-based gradient-boosted regression trees.

Each example is binned once, to one byte per feature, and stored in a block. Each tree level takes
one pass over all blocks, which returns residual sums and counts per node, feature and bin.
Nothing is cached or shuffled per example, so the per-row cost of a pass is constant at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, expr, lit, posexplode

from halfstar.operators.blocks import Columns, pack_without_shuffle, sum_over_blocks
from halfstar.sources.scratch import staged

MAX_BINS = 32
# Features are quantized to steps of 1 / QUANTIZATION_SCALE to bound the distinct values to count.
QUANTIZATION_SCALE = 1_000

_MIN_GAIN = 1e-9


class _Tree(NamedTuple):
    """Node splits per level, as (feature index, last bin of the left child), and leaf values."""

    levels: list[list[tuple[int, int]]]
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble, with each feature's upper bin ``edges`` (the last bin is unbounded)."""

    features: Sequence[str]
    edges: Sequence[np.ndarray]
    trees: Sequence[_Tree]

    def predict(self, rows: DataFrame, output_col: str = "pred") -> DataFrame:
        """Add the sum of all tree predictions as ``output_col``. Features must be non-null."""
        quantized = {f"_{feature}": _quantize(feature) for feature in self.features}
        prediction = sum((expr(self._sql(tree)) for tree in self.trees), lit(0.0))
        return rows.withColumns(quantized).select(
            *rows.columns, prediction.alias(output_col)
        )

    def _sql(self, tree: _Tree, level: int = 0, node: int = 0) -> str:
        if level == len(tree.levels):
            return f"{float(tree.leaves[node])!r}D"
        feature, split_bin = tree.levels[level][node]
        left = self._sql(tree, level + 1, 2 * node)
        if split_bin >= len(self.edges[feature]):
            return left
        right = self._sql(tree, level + 1, 2 * node + 1)
        return f"if(_{self.features[feature]} <= {self.edges[feature][split_bin]}L, {left}, {right})"


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    count: int,
    depth: int,
    step: float,
) -> BoostedTrees:
    """Fit ``count`` trees on ``examples``, which must be non-empty and contain no nulls.

    The first tree fits the label. Each later tree fits the negative gradient of the squared error
    (twice the residual), scaled by the learning rate ``step``.
    """
    quantized = (_quantize(feature).alias(feature) for feature in features)
    staged_df = staged(examples.select(*quantized, label)).frame
    edges = _compute_bin_edges(staged_df, features)
    blocks = pack_without_shuffle(
        staged_df, partial(_bin_features, edges=dict(zip(features, edges)), label=label)
    )
    trees: list[_Tree] = []
    for _ in range(count):
        levels = []
        for level in range(depth):
            histograms = sum_over_blocks(
                blocks, (trees, levels), _compute_histograms, 2**level
            )
            node_histograms = histograms.reshape(2**level, 2, len(features), MAX_BINS)
            splits, means = zip(
                *(_find_best_split(*histogram) for histogram in node_histograms)
            )
            levels.append(list(splits))
        trees.append(_Tree(levels, np.ravel(means) * (2 * step if trees else 1)))
    return BoostedTrees(features, edges, trees)


def _quantize(feature: str) -> Column:
    return ceil(col(feature).cast("double") * QUANTIZATION_SCALE)


def _compute_bin_edges(
    examples: DataFrame, features: Sequence[str]
) -> list[np.ndarray]:
    """Return bin edges per feature: one bin per value at low cardinality, else quantile bins."""
    value_counts = (
        examples.select(posexplode(array(*features))).groupBy("pos", "col").count()
    )
    feature_idx, values, counts = (
        c.to_numpy() for c in value_counts.toArrow().sort_by("col").columns
    )
    edges = []
    for i in range(len(features)):
        distinct_values = values[feature_idx == i]
        cum_counts = counts[feature_idx == i].cumsum()
        quantiles = distinct_values[
            np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, MAX_BINS) / MAX_BINS
            )
        ]
        edges.append(
            distinct_values[:-1]
            if len(distinct_values) <= MAX_BINS
            else np.unique(quantiles)
        )
    return edges


def _bin_features(
    rows: Columns, edges: Columns, label: str
) -> tuple[np.ndarray, np.ndarray]:
    bins = [
        np.searchsorted(bin_edges, rows[feature]).astype(np.uint8)
        for feature, bin_edges in edges.items()
    ]
    return np.array(bins), rows[label].astype(np.float64)


def _assign_nodes(bins: np.ndarray, levels: list[list[tuple[int, int]]]) -> np.ndarray:
    """Return the node index each example reaches after applying the splits in ``levels``."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels)))
    for splits in levels:
        goes_right = np.zeros(len(nodes), bool)
        for node, (feature, split_bin) in enumerate(splits):
            goes_right |= (nodes == node) & (bins[feature] > split_bin)
        nodes = 2 * nodes + goes_right
    return nodes.astype(np.intp)


def _compute_histograms(
    block: tuple[np.ndarray, np.ndarray], grown: tuple[list, list]
) -> np.ndarray:
    """Return one row per node to split: counts, then residual sums, each by feature and bin."""
    (bins, labels), (trees, levels) = block, grown
    residuals = labels - sum(
        tree.leaves[_assign_nodes(bins, tree.levels)] for tree in trees
    )
    node_offsets = _assign_nodes(bins, levels) * MAX_BINS
    n_nodes = 2 ** len(levels)
    histograms = np.empty((n_nodes, 2, len(bins), MAX_BINS))
    for feature, feature_bins in enumerate(bins):
        flat_idx = node_offsets + feature_bins
        for stat, weights in enumerate((None, residuals)):
            histograms[:, stat, feature] = np.bincount(
                flat_idx, weights, n_nodes * MAX_BINS
            ).reshape(-1, MAX_BINS)
    return histograms.reshape(n_nodes, -1)


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray
) -> tuple[tuple[int, int], tuple]:
    """Return the split with the lowest squared error, and the means of both children.

    If no split reaches the minimum gain, all examples go to the left child.
    """
    n, total = counts[0].sum(), sums[0].sum()
    n_left = counts.cumsum(axis=1)
    sum_left = sums.cumsum(axis=1)
    mean_left = sum_left / np.maximum(n_left, 1)
    mean_right = (total - sum_left) / np.maximum(n - n_left, 1)
    gains = n_left * (n - n_left) / max(n, 1) * (mean_left - mean_right) ** 2
    best_split = divmod(int(gains.argmax()), MAX_BINS)
    if gains[best_split] < _MIN_GAIN:
        return (0, MAX_BINS), (total / max(n, 1), 0.0)
    return best_split, (mean_left[best_split], mean_right[best_split])
