"""Pack tokenised documents into training sequences with little padding.

Spark computes a histogram of piece lengths and :mod:`halfstar.llm.pack_plan` turns it into slots.
Each piece is assigned a slot by its rank among pieces of the same length. The assignment runs on
a narrow projection, so the token ids stay in storage and are not shuffled.

Ranks and sequence ids both go through a seeded permutation. This randomises the sequence order,
so copies of a document end up no closer together than any other two pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.llm import pack_plan
from halfstar.llm.columns import prevent_inlining
from halfstar.llm.hypergeometric import permuted
from halfstar.llm.offsets import with_offsets
from halfstar.llm.resting import RowStore
from halfstar.session import broadcast_if_small
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import WORD_BYTES

WINDOW = 2048


def pack(pieces_df: DataFrame, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The input needs ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; any other length
    raises an error. A split piece yields one row per part, with that part's ``start``, ``length``
    and binary ``ids``, if present. Padding stays below 1% plus one sequence.

    Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Pieces of equal length are assigned in a seeded order. Every row gets its own slot,
    including duplicates and rows with a null id. Empty input produces no sequences.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    store = RowStore.of(pieces_df)
    placed_df = store.joined(
        _compute_placements(store.select("doc_id", "start", "length"), window, seed)
    )
    payload = col("payload")
    skip = col("skip")
    take = col("take")
    part = payload.withField("start", payload["start"] + skip).withField("length", take)
    if ("ids", "binary") in pieces_df.dtypes:
        id_bytes = (F.length(payload["ids"]) / payload["length"]).cast("int")
        skip_bytes, take_bytes = (
            (n_tokens * id_bytes).cast("int") for n_tokens in (skip, take)
        )
        part = part.withField(
            "ids", substring(payload["ids"], skip_bytes + 1, take_bytes)
        )
    return placed_df.withColumn("payload", part).select(
        "payload.*", "sequence_id", "offset"
    )


def sequences(
    packed_df: DataFrame,
    window: int = WINDOW,
    pad_id: int = 0,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per training sequence.

    Returns ``sequence_id``, the ordered ``doc_ids``, ``starts`` and ``lengths`` of the pieces,
    ``n_tokens`` and ``ids``. The ids are padded to ``window`` unless the token count is a power of
    two. Columns named in ``listed`` are appended under the same names, as arrays in piece order.
    """
    piece = struct(
        *dict.fromkeys(["offset", "doc_id", "start", "length", "ids", *listed])
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    id_bytes = expr("int(length(pieces[0].ids) DIV pieces[0].length)")
    pad_token = substring(lit(pad_id.to_bytes(8, "little")), 1, id_bytes)
    padded_ids = rpad(ids, window * id_bytes, pad_token)
    return grouped_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        *(col("pieces")[name].alias(name) for name in listed),
    )


def _compute_placements(pieces_df: DataFrame, window: int, seed: int) -> DataFrame:
    """Return ``skip``, ``take``, ``sequence_id`` and ``offset`` for each part of each ``row``."""
    pieces_df = pieces_df.withColumn("length", col("length").cast("long"))
    histogram = _compute_length_histogram(pieces_df, window)
    plan = pack_plan.plan_packing(histogram)
    fields = pack_plan.SlotAllocation._fields
    slots_df = create_literal_df(
        pieces_df.sparkSession, plan, ", ".join(f"{name} long" for name in fields)
    )
    n_sequences = lit(max((allocation.end for allocation in plan), default=1)).cast(
        "long"
    )

    group_size = array_from_exprs(f"{count}L" for count in histogram)[
        col("length").cast("int")
    ]
    sort_key = xxhash64(lit(seed), coalesce(col("doc_id").cast("long"), "row"), "start")
    bucket = pmod(sort_key, ceil(sqrt(group_size)))
    order = [sort_key, "row"]
    indexed_df = with_offsets(
        pieces_df, "turn", group="length", bucket=bucket, order=order, amount=lit(1)
    )
    rank = permuted(col("turn"), group_size, xxhash64(lit(seed), "length"))
    sequence_index = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    return (
        indexed_df.withColumn("rank", prevent_inlining(rank))
        .join(
            broadcast_if_small(slots_df, len(plan) * len(fields) * WORD_BYTES), "length"
        )
        .where("rank >= first_rank AND rank < first_rank + count")
        .withColumn("sequence_id", permuted(sequence_index, n_sequences, lit(seed)))
        .withColumn(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * take")
        )
        .select("row", "skip", "take", "sequence_id", "offset")
    )


def _compute_length_histogram(pieces_df: DataFrame, window: int) -> np.ndarray:
    """Count the pieces of each length from 0 to ``window``, raising on invalid lengths."""
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for value, count in pieces_df.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}.")
    return histogram
