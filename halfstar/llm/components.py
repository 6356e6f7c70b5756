"""Join-based connected components, based on the star operations of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, least

from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import MaterializedTable, staged


def connected_components(input_edges: DataFrame) -> MaterializedTable:
    """Label each node of an undirected edge list (``a``, ``b``) with its component's ``root``.

    The root is the smallest node in the component. Each iteration redirects edges towards smaller
    nodes while preserving connectivity, until every component is a star. The number of iterations
    is logarithmic in the longest path, the edge count never increases, and no node's adjacency
    list is collected in a single task.
    """
    oriented = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = staged(oriented.where("high > low").distinct()).frame
    while (parents := _find_parents(edges)).stats["unsettled"]:
        # Small-star step: reattach each node's other smaller neighbours to its smallest neighbour.
        rewired = _join_parent(edges, parents, "high").selectExpr(
            "if(low = parent, high, low) AS high", "parent AS low"
        )
        # Pointer jumping: replace each edge's lower endpoint with that endpoint's parent.
        compressed = _join_parent(rewired, parents, "low").selectExpr(
            "high", "parent AS low"
        )
        edges = staged(compressed.distinct()).frame
    return parents.select("node", col("parent").alias("root"))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``a[i]`` and ``b[i]``; return each element's smallest set member."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_parents(edges: DataFrame) -> MaterializedTable:
    """Find each node's parent: the minimum of the node and its neighbours.

    Also counts non-root nodes with multiple edges. There are none once every component is a star.
    """
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    parents = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    return staged(parents, unsettled=expr("count_if(parent < node AND degree > 1)"))


def _join_parent(
    edges: DataFrame, parents: MaterializedTable, join_key: str
) -> DataFrame:
    parent_lookup = parents.select(col("node").alias(join_key), "parent", "degree")
    return lookup(edges, parent_lookup, join_key, counts="degree")
