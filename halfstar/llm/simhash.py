"""Near-duplicate detection by SimHash with pigeonhole blocks (Manku et al., WWW 2007).

Split the 64 bits into b blocks. Two fingerprints within Hamming distance d match on at least b - d
whole blocks, so joining on every combination of that many blocks finds every near-duplicate pair.
Identical fingerprints are deduplicated first, and each task emits only a spanning forest of the
pairs it finds. An oversized bucket is divided into a few tiles. If it would need too many, it is
split recursively by the same principle, using blocks of the bits on which its members still differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from halfstar.llm import batches
from halfstar.llm.columns import texts
from halfstar.llm.components import connected_components, union_components
from halfstar.operators.lookup import lookup, salted_join
from halfstar.sources.scratch import MaterializedTable, staged

BITS = 64
CHANCE_BUCKET_SIZE = 64
MAX_AGREEING_BLOCKS = 4
MAX_TILES = 32
# With narrower blocks, replicating a bucket's members costs more than it saves in candidate pairs.
MIN_BLOCK_BITS = 3
VOTES_AT_ONCE = 65_535
MEMBERS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. ``tile_size`` limits task size, not the results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size) < 1
            or not 0 <= self.max_distance < BITS // 2
        ):
            raise ValueError(f"Out of range: {self}")


def compute_fingerprints(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, after
    ASCII lowercasing. A text shorter than one shingle is treated as a single shingle, and a text
    with no words has fingerprint 0.
    """

    def fingerprint_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_by_bytes(rows):
            encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = pa.array(
                [_compute_simhash(text, settings) for text in encoded_texts], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates.

    Texts are not truncated. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows get the same result, and an id that is the minimum for two fingerprints connects
    them. A row with a null id matches nothing and has a null component. Empty input returns no
    rows, and extra columns are ignored regardless of their names.
    """
    return link_fingerprints(compute_fingerprints(documents, settings), settings)


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Run :func:`near_duplicate_groups` on precomputed fingerprints."""
    staged_df = staged(fingerprints.select("doc_id", "fingerprint")).frame
    by_fingerprint = staged_df.where("doc_id IS NOT NULL").groupBy("fingerprint")
    distinct = staged(
        by_fingerprint.agg(F.min("doc_id").alias("node"), count("*").alias("n"))
    )
    find_edges = partial(_iter_spanning_edges, max_distance=settings.max_distance)
    roots = connected_components(
        _cells(distinct, settings).mapInArrow(find_edges, "a long, b long")
    )

    component = coalesce("root", "node").alias("component")
    labelled_df = distinct.frame.join(roots.frame, "node", "left")
    labels = staged(labelled_df.select("fingerprint", "n", component))
    return salted_join(staged_df, labels, "fingerprint", counts="n").selectExpr(
        "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, component) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row with the smallest id per component, plus all rows with a null id, unchanged."""
    groups_df = near_duplicate_groups(documents, settings).where("doc_id IS NOT NULL")
    keep_flags_df = groups_df.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n")
    )
    affected = staged(
        keep_flags_df.where("NOT stays OR n > 1"), repeated=count_if("stays")
    )
    join_condition = documents["doc_id"] == affected.frame["doc_id"]
    unaffected_df = documents.join(affected.frame, join_condition, "left_anti")
    if not affected.stats["repeated"]:
        return unaffected_df
    duplicate_ids_df = documents.join(
        affected.frame.where("stays"), join_condition, "left_semi"
    )
    return unaffected_df.union(duplicate_ids_df.dropDuplicates(["doc_id"]))


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that every near-duplicate pair matches under at least one.

    Larger inputs get more and wider masks, which keeps buckets of chance collisions small.
    """
    for n_matching in range(1, MAX_AGREEING_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= CHANCE_BUCKET_SIZE * 2 ** (BITS * n_matching / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, settings: SimHashConfig) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None)
        for offset in range(min(settings.shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_buckets(
    distinct: MaterializedTable, settings: SimHashConfig
) -> Iterator[DataFrame]:
    """Assign fingerprints to buckets so that every near-duplicate pair shares a ``bucket``.

    Yields one DataFrame per round of splitting. Rows in an oversized bucket also carry its ``size``.
    """
    masks = array(*map(lit, build_block_masks(distinct.rows, settings.max_distance)))
    members_df = distinct.frame.withColumns({"bucket": lit(0), "masks": masks})
    while True:
        bucketed_df = members_df.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
            "fingerprint",
            "node",
        )
        oversized = _find_oversized_buckets(bucketed_df, settings)
        with_sizes_df = lookup(bucketed_df, oversized, "bucket", counts="size")
        yield with_sizes_df.where("masks IS NULL").drop("masks")
        if not oversized.stats["to_split"]:
            return
        members_df = staged(with_sizes_df.where("masks IS NOT NULL")).frame


def _find_oversized_buckets(
    bucketed_df: DataFrame, settings: SimHashConfig
) -> MaterializedTable:
    """Return the ``size`` of each oversized bucket, with ``masks`` for those to be split again."""
    n_blocks = settings.max_distance + 1
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        count("*").alias("size"),
        expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    needs_split = col("size") > MAX_TILES * settings.tile_size
    can_split = bit_count("varying") >= MIN_BLOCK_BITS * n_blocks
    masks = when(
        needs_split & can_split, _split_bits_round_robin(col("varying"), n_blocks)
    ).alias("masks")
    oversized_df = bucket_stats_df.where(col("size") > 2 * settings.tile_size)
    return staged(oversized_df.select("bucket", "size", masks), to_split=count("masks"))


def _split_bits_round_robin(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` disjoint masks."""
    single_bit_masks = expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _cells(distinct: MaterializedTable, settings: SimHashConfig) -> DataFrame:
    """Group fingerprints into small candidate lists (cells) that cover every near-duplicate pair.

    A regular bucket is one cell. An oversized bucket is split into tiles, with a cell per tile pair.
    """
    tiled_df = (
        reduce(DataFrame.union, _assign_buckets(distinct, settings))
        .withColumn("tiles", expr(f"coalesce(ceil(size / {settings.tile_size}), 1)"))
        .withColumn("tile", expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("partner", expr("explode(sequence(0, tiles - 1))"))
        .where("partner != tile OR tiles = 1")
    )
    by_cell = tiled_df.groupBy(
        "bucket", least("tile", "partner"), greatest("tile", "partner")
    )
    members = collect_list(struct("fingerprint", "node")).alias("members")
    return by_cell.agg(members).where(size("members") > 1).select("members")


def _iter_spanning_edges(
    rows: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        cells = batch["members"]
        bounds = batches.find_run_boundaries(
            cells.offsets.to_numpy()[:-1] // MEMBERS_AT_ONCE
        )
        for start, end in pairwise(bounds):
            yield _build_spanning_forest(cells[start:end], max_distance)


def _build_spanning_forest(cells: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Check Hamming distances within cells and link each node to its component's smallest node."""
    members = cells.flatten()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    cell_sizes = cells.value_lengths().to_numpy()
    cell_ends = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    for offset in range(1, cell_sizes.max()):
        left = left[left + offset < cell_ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        roots = union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
