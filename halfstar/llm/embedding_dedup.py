"""Group near-duplicate embeddings by cosine similarity, using dual-tree traversal of a cover tree.

Each label has its own tree, whose upper levels are DataFrames. A node too large for one task is
split into children of half its radius, and the candidate node pairs are refined along with it. The
two radii and the distance between centers resolve most pairs: either none of their member pairs are
linked, or all are. A dense cluster of near duplicates is thus linked without enumerating its pairs.

Nodes that fit in one task are called cells. :mod:`halfstar.llm.cover_tree` builds the lower levels
within each cell and traverses the cell pairs that are still undecided. Tasks output only counts and
a spanning forest. The result is exact. For vectors spread uniformly over many dimensions the bounds
prune nothing, so runtime and shuffle size are quadratic in the number of cells per label.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    reverse,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.arrays import to_list_array, to_matrix
from halfstar.llm import cover_tree, selection
from halfstar.llm.columns import is_valid_vector
from halfstar.llm.components import connected_components, union_components
from halfstar.operators.lookup import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import MaterializedTable, staged

# Approximate number of members sampled to choose a node's children. Affects performance only.
SAMPLE_SIZE = 512
# Per-node limit on half-radius children, and separately on bundles of the remaining members.
MAX_CHILDREN = 64
# Target bundle size as a fraction of a cell, which leaves headroom because bundle sizes are skewed.
BUNDLE_FILL = 0.7
CELLS_PER_BAND = 4
COPIES_PER_WAVE = 4

_MEMBERS = ("row", "vec_id", "embedding", "node")
_CHILDREN = (
    "node string, child int, seed array<double>, centre array<double>, cover double"
)
_FINDINGS = "row long, vec_id long, n long, reaches long"


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Minimum cosine similarity for a link (``threshold``) and vectors per cell (``cell_size``)."""

    threshold: float = 0.93
    cell_size: int = 4096

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or self.cell_size < 1:
            raise ValueError(f"Out of range: {self}")


def near_duplicate_groups(
    embeddings: DataFrame,
    settings: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Link rows that have a similar ``embedding`` and the same value in the ``within`` column.

    Returns one row per input row with ``vec_id``, ``n_links`` (links to other rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). The similarity threshold is inclusive.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different lengths are never compared. Repeated rows are
    linked like any other duplicates, and linked rows that share an id share a component. A row with
    a null id has no links and no component, and is kept. Empty input gives empty output, and other
    columns are ignored regardless of their names.
    """
    label = col(within).cast("string") if within else lit("")
    is_valid = col("vec_id").isNotNull() & is_valid_vector("embedding")
    rows = staged(
        embeddings.select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            "embedding",
            when(is_valid, concat(F.size("embedding"), lit(":"), label)).alias("node"),
        )
    ).frame
    upper_tree = _UpperTree(rows.where("node IS NOT NULL"), settings)
    cell_links = _traversed(
        upper_tree.members, upper_tree.undecided, settings.threshold
    )

    cells = upper_tree.nodes.select("node", "size", "hub", "n")
    cell_members = lookup(
        upper_tree.members.drop("embedding"), cells, "node", counts="size"
    )
    all_links = cell_links.unionByName(
        cell_members.selectExpr("row", "vec_id", "n", "hub AS reaches")
    )
    roots = connected_components(
        all_links.selectExpr("vec_id AS a", "reaches AS b").union(upper_tree.links)
    )
    # Subtract each vector's link to itself.
    link_counts = (
        all_links.groupBy("row", "vec_id")
        .agg((F.sum("n") - 1).alias("n_links"))
        .drop("row")
    )
    all_rows = link_counts.union(rows.where("node IS NULL").selectExpr("vec_id", "0L"))
    roots_by_id = roots.select(col("node").alias("vec_id"), "root")
    return lookup(all_rows, roots_by_id, "vec_id").selectExpr(
        "vec_id",
        "n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def drop_near_duplicates(
    embeddings: DataFrame,
    settings: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all columns regardless of name.

    Rows that share an id are all retained if any of them is kept, so every group retains a row.
    """
    groups = near_duplicate_groups(embeddings, settings, within)
    kept_by_id = groups.groupBy("vec_id").agg(bool_or("kept").alias("kept"))
    return selection.exclude_ids(
        embeddings, kept_by_id.where("NOT kept").select("vec_id")
    )


class _UpperTree:
    """Upper tree levels, built and traversed until only pairs of cells remain undecided.

    ``members`` maps each vector to its ``node``. ``nodes`` holds each node's ``size``, ``centre``,
    ``radius`` and smallest id (``anchor``). It also holds ``n``, the number of vectors linked to
    all of the node's members, and, if there are any, a ``hub`` id in the members' component.
    ``links`` holds the edges between hubs.
    """

    def __init__(self, members: DataFrame, settings: EmbeddingDedupConfig) -> None:
        self._settings = settings
        roots = members.groupBy("node").agg(
            count("*").alias("size"),
            F.min("vec_id").alias("anchor"),
            expr("cast(NULL AS array<double>) AS centre"),
            *map(expr, ("2D AS radius", "0L AS n", "cast(NULL AS long) AS hub")),
        )
        self.nodes = self._stored(roots.withColumn("undecided", lit(True)))
        self.undecided = self.nodes.frame.selectExpr("node AS a", "node AS b")
        self.links = self.nodes.frame.select("hub", "anchor").limit(0)

        leaf_members = []
        for level in itertools.count():
            if not self.nodes.stats["crowded"]:
                break
            node_stats = self.nodes.select("node", "size", "radius", "crowded")
            with_stats = lookup(members, node_stats, "node", counts="size")
            leaf_members.append(
                with_stats.where("NOT crowded").select(*members.columns)
            )
            members, nodes = self._split(with_stats.where("crowded"), level)
            self._refine(nodes)
        self.members = reduce(DataFrame.unionByName, leaf_members, members)

    def _stored(self, nodes: DataFrame) -> MaterializedTable:
        needs_split = col("undecided") & (col("size") > self._settings.cell_size)
        flagged = nodes.withColumn("crowded", needs_split).drop("undecided")
        return staged(flagged, crowded=count_if("crowded"))

    def _split(self, members: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
        """Assign members of oversized nodes to children. Any other node is its own only child."""
        cell_size = self._settings.cell_size
        hashed = members.withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(level), "row"), 1)
        )
        sample = hashed.where(f"draw % size < {SAMPLE_SIZE}").groupBy("node")
        children = staged(
            sample.applyInArrow(
                lambda s: _select_child_centers(s, cell_size), _CHILDREN
            )
        ).frame

        num_salts = f"ceil(size / {cell_size})"
        parents = self.nodes.frame.select("node", "size", "n", "hub")
        replicated_children = children.join(parents, "node").selectExpr(
            *children.columns, f"explode(sequence(0, {num_salts} - 1)) AS part"
        )
        salted_members = hashed.withColumn(
            "part", expr(f"pmod(xxhash64(draw), {num_salts})")
        )
        cogrouped = salted_members.groupBy("node", "part").cogroup(
            replicated_children.groupBy("node", "part")
        )
        output_template = members.selectExpr(*_MEMBERS, "0 AS child", "0D AS away")
        assigned = staged(
            cogrouped.applyInArrow(_assign_to_children, output_template.schema)
        ).frame

        child_path = concat_ws(".", "child", "node").alias("node")
        child_stats = assigned.groupBy("node", "child").agg(
            count("*").alias("size"),
            F.min("vec_id").alias("anchor"),
            F.max("away").alias("radius"),
        )
        child_nodes = child_stats.join(children, ["node", "child"]).join(
            parents.drop("size"), "node"
        )
        node_columns = (
            col("node").alias("parent"),
            "size",
            "anchor",
            "centre",
            "radius",
            "n",
            "hub",
        )
        unchanged = self.nodes.frame.where("NOT crowded").select("node", *node_columns)
        nodes = staged(
            child_nodes.select(child_path, *node_columns).union(unchanged)
        ).frame
        return assigned.select("row", "vec_id", "embedding", child_path), nodes

    def _refine(self, nodes: DataFrame) -> None:
        """Expand undecided pairs into child pairs and resolve those the distance bounds decide."""
        node = struct("node", "size", "anchor", "centre", "radius")
        left = nodes.select(col("parent").alias("a"), node.alias("x"))
        right = nodes.select(col("parent").alias("b"), node.alias("y"))
        squared_diffs = "zip_with(x.centre, y.centre, (p, q) -> (p - q) * (p - q))"
        center_distance = sqrt(
            expr(f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)")
        )
        margin = col("x.radius") + col("y.radius") + cover_tree.SLACK
        max_distance = float(cover_tree.distance(self._settings.threshold))
        pairs = staged(
            self.undecided.join(left, "a")
            .join(right, "b")
            .where("a != b OR x.node <= y.node")
            .where(center_distance - margin <= max_distance)
            .select(
                col("x").dropFields("centre").alias("x"),
                col("y").dropFields("centre").alias("y"),
                (center_distance + margin < max_distance).alias("linked"),
            )
        ).frame

        self.undecided = pairs.where("NOT linked").selectExpr(
            "x.node AS a", "y.node AS b"
        )
        self.links = self.links.union(
            pairs.where("linked").select("x.anchor", "y.anchor")
        )
        symmetric_pairs = pairs.union(
            pairs.where("x.node != y.node").select("y", "x", "linked")
        )
        node_updates = symmetric_pairs.groupBy("x.node").agg(
            expr("sum(y.size) FILTER (WHERE linked) AS gained"),
            expr("bool_or(NOT linked) AS undecided"),
        )
        self.nodes = self._stored(
            nodes.join(node_updates, "node", "left").selectExpr(
                *("node", "size", "anchor", "centre", "radius"),
                "n + coalesce(gained, 0) AS n",
                "coalesce(hub, if(gained > 0, anchor, NULL)) AS hub",
                "coalesce(undecided, false) AS undecided",
            )
        )


def _select_child_centers(sample: pa.Table, cell_size: int) -> pa.Table:
    """Select centers that ``cover`` many members at half the node's radius, and bundle the rest.

    A child with only a few members would cost more as a row than it saves. Such members are bundled
    by nearest ``seed`` and get their own children at a deeper level.
    """
    points = _normalize_embeddings(sample.sort_by("draw"))
    size = sample["size"][0].as_py()
    radius = sample["radius"][0].as_py()
    centers, uncovered = points[:0], points
    if radius > cover_tree.SLACK:
        center_indices = cover_tree.cover(points, radius / 2)
        is_large = np.bincount(center_indices) / len(points) >= max(
            1 / MAX_CHILDREN, cell_size / size / 8
        )
        centers = points[np.flatnonzero(is_large)]
        uncovered = points[~is_large[center_indices]]
    estimated_cells = len(uncovered) / len(points) * size / cell_size
    num_bundles = min(int(estimated_cells / BUNDLE_FILL) + 1, MAX_CHILDREN)
    seeds = np.resize(np.vstack([uncovered, centers]), (num_bundles, points.shape[1]))
    assignments = np.eye(num_bundles)[(uncovered @ seeds.T).argmax(axis=1)]
    centroids = (assignments.T @ uncovered + seeds) / (assignments.sum(axis=0) + 1)[
        :, None
    ]
    return pa.table(
        {
            "node": pa.repeat(sample["node"][0], len(centers) + num_bundles),
            "child": np.arange(len(centers) + num_bundles, dtype=np.int32),
            "seed": to_list_array(np.vstack([centers, seeds])),
            "centre": to_list_array(np.vstack([centers, centroids])),
            "cover": pa.array(
                [radius / 2] * len(centers) + [None] * num_bundles, pa.float64()
            ),
        }
    )


def _assign_to_children(members: pa.Table, children: pa.Table) -> pa.Table:
    """Add each member's nearest covering ``child`` (or bundle) and its distance to that center."""
    child_ids = np.zeros(len(members), np.int32)
    distances = np.zeros(len(members))
    if len(members):
        children, points = children.sort_by("child"), _normalize_embeddings(members)
        seeds, centers = (
            to_matrix(children[name], points.shape[1]) for name in ("seed", "centre")
        )
        cover_radii = children["cover"].drop_null().to_numpy()
        cover_dists, bundle_dists = np.hsplit(
            cover_tree.distance(points @ seeds.T), [len(cover_radii)]
        )
        # Break ties between bundles randomly so that even exact duplicates can be split.
        random_bundles = members["draw"].to_numpy() % bundle_dists.shape[1]
        bundle_dists[np.arange(len(points)), random_bundles] -= 4 * cover_tree.SLACK
        child_ids[:] = len(cover_radii) + bundle_dists.argmin(axis=1)
        if (is_covered := (cover_dists <= cover_radii).any(axis=1)).any():
            child_ids[is_covered] = cover_dists[is_covered].argmin(axis=1)
        distances = np.linalg.norm(points - centers[child_ids], axis=1)
    return (
        members.select(_MEMBERS)
        .append_column("child", [child_ids])
        .append_column("away", [distances])
    )


def _traversed(members: DataFrame, undecided: DataFrame, threshold: float) -> DataFrame:
    """Return the link count ``n`` and a reachable id for each vector and task that links it.

    Each cell's tree is built once. Cells are grouped into bands, and one task handles all undecided
    pairs between two bands, so each shuffled tree is reused for several pairs. Tasks run in
    materialized waves, each of which shuffles at most a few copies of the trees.
    """
    root = regexp_replace("node", r"^(\d+\.)*", "")
    cell_index = (
        row_number().over(Window.partitionBy(root).orderBy(reverse("node"))) - 1
    )
    band = concat_ws(".", floor(cell_index / CELLS_PER_BAND), root).alias("band")
    undecided_nodes = undecided.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    cells = staged(undecided_nodes.select("node", band))
    banded_pairs = undecided.join(cells.frame.toDF("a", "ours"), "a")
    pair_sides = banded_pairs.join(cells.frame.toDF("b", "theirs"), "b").selectExpr(
        "sort_array(array(ours, theirs)) AS task",
        "inline(array(struct(a AS node, b AS partner), struct(b AS node, NULL AS partner)))",
    )
    task_cells = staged(
        pair_sides.groupBy("task", "node").agg(
            collect_list("partner").alias("partners")
        )
    )

    embedding_type = members.schema["embedding"].dataType.simpleString()
    schema = f"node string, rows array<long>, ids array<long>, births array<int>, flat {embedding_type}"
    cell_members = members.join(cells.frame, "node", "left_semi")
    trees = staged(
        cell_members.groupBy("node").applyInArrow(_build_tree_row, schema)
    ).frame

    num_waves = max(
        math.ceil(task_cells.rows / max(COPIES_PER_WAVE * cells.rows, 1)), 1
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    results = []
    for wave in range(num_waves):
        wave_cells = task_cells.frame.where(
            pmod(xxhash64("task"), lit(num_waves)) == wave
        )
        by_task = (
            trees.join(wave_cells, "node")
            .repartition(num_partitions, "task")
            .groupBy("task")
        )
        results.append(
            staged(
                by_task.applyInArrow(
                    lambda rows: _find_cell_links(rows, threshold), _FINDINGS
                )
            )
        )
    return reduce(MaterializedTable.union, results).frame


def _build_tree_row(members: pa.Table) -> pa.Table:
    members = members.sort_by("row")
    order, births = cover_tree.compute_tree_layout(_normalize_embeddings(members))
    members = members.take(order)
    arrays = {
        "rows": members["row"].to_numpy(),
        "ids": members["vec_id"].to_numpy(),
        "births": births,
        "flat": to_matrix(members["embedding"], 1).ravel(),
    }
    list_columns = {
        name: to_list_array(values[None]) for name, values in arrays.items()
    }
    return pa.table({"node": members["node"][:1], **list_columns})


def _find_cell_links(cells: pa.Table, threshold: float) -> pa.Table:
    """Find the links between each of a task's cells and its ``partners`` by dual-tree traversal."""
    rows, ids = (pc.list_flatten(cells[name]).to_numpy() for name in ("rows", "ids"))
    end_offsets = np.cumsum(pc.list_value_length(cells["ids"]))
    nodes = cells["node"].to_pylist()
    indices_by_node = dict(zip(nodes, np.split(np.arange(len(ids)), end_offsets)))
    trees = {}
    for node, flat_vectors, births in zip(nodes, cells["flat"], cells["births"]):
        vectors = flat_vectors.values.to_numpy().reshape(len(births), -1)
        trees[node] = cover_tree.CoverTree(vectors, births.values.to_numpy())

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for node, partners in zip(nodes, cells["partners"].to_pylist()):
        for partner in partners:
            pair_indices = np.r_[indices_by_node[node], indices_by_node[partner]]
            counts, pair_roots = cover_tree.summarize_links(
                trees[node], trees[partner], threshold
            )
            # A cell paired with itself repeats its counts; fancy indexing adds them only once.
            link_counts[pair_indices] += counts
            roots = union_components(roots, pair_indices, pair_indices[pair_roots])
    result = pa.table(
        {"row": rows, "vec_id": ids, "n": link_counts, "reaches": ids[roots]}
    )
    return result.filter(link_counts > 0)


def _normalize_embeddings(members: pa.Table) -> np.ndarray:
    dim = len(members["embedding"][0])
    return cover_tree.normalize_vectors(to_matrix(members["embedding"], dim))
