"""Detect which window hashes in each text chunk also occur elsewhere in the corpus.

Hashes are partitioned into buckets. A chunk sends each bucket one query row with an array of hashes
and receives one response row with a bit per hash, which avoids the overhead of a row per hash.

A large corpus has more buckets than a chunk has hashes, which would degrade to one hash per row. In
that case chunks address groups of about sqrt(buckets) buckets instead. Relays batch the queries
from many chunks to a group, forward them to the individual buckets, and route the responses back.
Relaying never changes the bucket that a hash is assigned to.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from halfstar.llm import batches
from halfstar.sources.scratch import staged

TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_DIRECT_BUCKETS = 1 << 15

QUESTIONS = "chunk long, bucket int, hashes binary, owners binary, routes binary"
_ANSWERS = "chunk long, bucket int, length int, n long, bits binary"


@dataclass(frozen=True)
class WindowLevel:
    """One window length. A decisive level checks for earlier occurrences, the others for any.

    A level is decisive if it has a ``salt`` for its digests. The other levels only prefilter
    candidates, so a short hash is sufficient for them.
    """

    length: int
    salt: bytes | None = None

    @property
    def decisive(self) -> bool:
        return self.salt is not None

    @property
    def hash_bytes(self) -> int:
        return 12 if self.decisive else 4


@dataclass(frozen=True)
class BucketLayout:
    """Layout of ``count`` buckets over ``tasks`` partitions, addressed ``per_group`` at a time."""

    count: int
    per_group: int
    tasks: int

    @classmethod
    def for_corpus(cls, text_bytes: int, tasks: int) -> BucketLayout:
        """Create a layout with equally many buckets per task, each small enough for memory."""
        count = tasks * (text_bytes // TEXT_BYTES_PER_BUCKET // tasks + 1)
        return cls(
            count, 1 if count <= MAX_DIRECT_BUCKETS else math.isqrt(count), tasks
        )

    def ask(
        self, chunk: int, hashes: Sequence[np.ndarray], owners: np.ndarray | None
    ) -> pa.Table:
        """Build a chunk's query rows, with the ``QUESTIONS`` schema.

        Windows must be sorted by the leading bits of their first hash. A decisive level has two
        ``hashes`` per window, and each window's document id in ``owners``.
        """
        hash_words = np.column_stack(hashes[::-1]).view("<u4")
        # The leading 32 bits select the bucket, so only the remaining bits are shuffled.
        groups, routes = np.divmod(
            hash_words[:, -1].astype(np.int64) * self.count >> 32, self.per_group
        )
        routes = routes.astype(np.uint16) if self.per_group > 1 else None
        return _build_query_table(
            chunk, groups, hashes=hash_words[:, :-1], owners=owners, routes=routes
        )


def resolve_queries(
    queries: DataFrame, buckets: BucketLayout, level: WindowLevel
) -> DataFrame:
    """Return one response per query row. Decode a chunk's with :func:`decode_duplicate_flags`."""

    def resolve_by_bucket(bucket_queries: DataFrame) -> DataFrame:
        by_bucket = (
            bucket_queries.drop("routes")
            .repartitionById(buckets.tasks, "bucket")
            .groupBy("bucket")
        )
        return by_bucket.applyInArrow(
            lambda rows: _resolve_bucket(rows, level), _ANSWERS
        )

    per_group = buckets.per_group
    if per_group == 1:
        return resolve_by_bucket(queries)
    relay = pmod(xxhash64("chunk"), lit(per_group))
    by_relay = staged(queries.withColumn("relay", relay)).frame.groupBy(
        "bucket", "relay"
    )
    forwarded = by_relay.applyInArrow(
        lambda rows: _relay_queries(rows, per_group, level), QUESTIONS
    )
    bucket_responses = resolve_by_bucket(forwarded).withColumn(
        "group", expr(f"int(bucket DIV {per_group})")
    )
    return by_relay.cogroup(bucket_responses.groupBy("group", "chunk")).applyInArrow(
        lambda rows, responses: _relay_responses(rows, responses, level), _ANSWERS
    )


def decode_duplicate_flags(responses: pa.Table) -> np.ndarray:
    """Return whether each hash a chunk sent occurs elsewhere (or earlier, at a decisive level)."""
    responses = responses.sort_by("bucket")
    data, _ = _decode_binary_column(responses["bits"], np.uint8)
    return np.unpackbits(data).view(bool)[_non_padding_mask(responses["n"].to_numpy())]


def _resolve_bucket(queries: pa.Table, level: WindowLevel) -> pa.Table:
    """Flag the duplicate hashes in one bucket and return its response rows."""
    queries = queries.sort_by("chunk")
    data, sizes = _decode_binary_column(queries["hashes"], np.uint8)
    codes = _factorize_hashes(data, level.hash_bytes)
    if level.decisive:
        is_duplicate = ~_is_first_occurrence(
            codes, _decode_binary_column(queries["owners"], np.int64)[0]
        )
    else:
        is_duplicate = np.bincount(codes)[codes] > 1
    return _build_response_table(
        queries, level, is_duplicate, sizes // level.hash_bytes
    )


def _relay_queries(queries: pa.Table, per_group: int, level: WindowLevel) -> pa.Table:
    """Regroup a relay's queries by destination bucket, using the relay id as the chunk id."""
    queries = queries.sort_by("chunk")
    routes, _ = _decode_binary_column(queries["routes"], np.uint16)
    order = np.argsort(routes, kind="stable")
    hashes = _decode_binary_column(queries["hashes"], np.uint32)[0].reshape(
        len(order), -1
    )[order]
    owners = (
        _decode_binary_column(queries["owners"], np.int64)[0][order]
        if level.decisive
        else None
    )
    group = queries["bucket"][0].as_py()
    relay = queries["relay"][0].as_py()
    buckets = group * per_group + routes[order].astype(np.int64)
    return _build_query_table(relay, buckets, hashes=hashes, owners=owners, routes=None)


def _relay_responses(
    queries: pa.Table, responses: pa.Table, level: WindowLevel
) -> pa.Table:
    """Restore a relay's responses to the original query order."""
    queries = queries.sort_by("chunk")
    routes, counts = _decode_binary_column(queries["routes"], np.uint16)
    is_duplicate = np.empty(len(routes), bool)
    is_duplicate[np.argsort(routes, kind="stable")] = decode_duplicate_flags(responses)
    return _build_response_table(queries, level, is_duplicate, counts)


def _factorize_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode hashes of ``width`` bytes, so that equal hashes get equal integer codes."""
    arrow_type = pa.uint32() if width == 4 else pa.binary(width)
    values = pa.Array.from_buffers(
        arrow_type, len(hashes) // width, [None, pa.py_buffer(hashes)]
    )
    return values.dictionary_encode().indices.to_numpy()


def _is_first_occurrence(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Flag one entry per code: the first among those with the smallest owner id."""
    min_owners = np.full(codes.max() + 1, owners.max())
    np.minimum.at(min_owners, codes, owners)
    candidates = np.flatnonzero(owners == min_owners[codes])
    first_indices = np.full(len(min_owners), len(codes))
    np.minimum.at(first_indices, codes[candidates], candidates)
    return first_indices[codes] == np.arange(len(codes))


def _build_query_table(
    chunk: int, buckets: np.ndarray, **arrays: np.ndarray | None
) -> pa.Table:
    """Build one row per run of equal ``buckets``, holding the matching slice of each array."""
    offsets = batches.find_run_boundaries(buckets)
    nulls = pa.nulls(len(offsets) - 1, pa.binary())
    columns = {
        "chunk": np.full(len(nulls), chunk),
        "bucket": buckets[offsets[:-1]].astype(np.int32),
    }
    for name, values in arrays.items():
        columns[name] = (
            nulls if values is None else batches.build_binary_array(values, offsets)
        )
    return pa.table(columns)


def _build_response_table(
    queries: pa.Table, level: WindowLevel, flags: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one response row per query row, with one bit-packed flag per hash."""
    bits = _non_padding_mask(counts)
    bits[bits.copy()] = flags
    return pa.table(
        {
            "chunk": queries["chunk"],
            "bucket": queries["bucket"],
            "length": np.full(len(queries), level.length, np.int32),
            "n": counts,
            "bits": batches.build_binary_array(
                np.packbits(bits), np.r_[0, np.cumsum((counts + 7) // 8)]
            ),
        }
    )


def _decode_binary_column(
    column: pa.ChunkedArray, kind: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of dtype ``kind`` and per-row value counts."""
    data, offsets = batches.flatten_bytes(column.combine_chunks())
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the data bits when each run of ``counts`` bits is padded to whole bytes."""
    lengths = np.column_stack([counts, -counts % 8]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), lengths)
