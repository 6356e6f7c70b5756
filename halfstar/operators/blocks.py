"""Blocks partitioned by user, for computations that need each user's ratings co-located.

Ratings are shuffled into blocks once, converted to the layout the computation needs, and
checkpointed. An iterative fit then makes repeated passes over the blocks, shuffling only one array
of partial sums per task in each pass.

Each block is serialized as a sequence of small rows. Spark sends rows to Python in batches, so a
task holds about one block in memory, however many it processes.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import contextmanager
from itertools import starmap
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.functions.arrays import compact
from halfstar.sources.scratch import MaterializedTable, checkpointed

Columns = dict[str, np.ndarray]

ROWS_PER_TASK = range(25_000, 4_000_000)
ROWS_PER_BLOCK = 500_000
ROWS_PER_BLOCK_IN_PLACE = 50_000
ROWS_PER_DISPATCH = 200_000

# Every task emits a full array of partial sums, so it should aggregate many blocks first.
BLOCKS_PER_SUM = range(1, 128)

_PIECE_BYTES = 1_024
_PIECES_SCHEMA = "opens boolean, block binary"
_MIN_ROWS_PER_SLAB = 32
_PARCEL_BYTES = 4_096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def task_count(
    spark: SparkSession, rows: int, rows_per_task: range = ROWS_PER_TASK
) -> int:
    """Return a task count that caps task size, in full waves unless tasks would be too small."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / rows_per_task.stop / cores)
    return max(min(waves * cores, rows // rows_per_task.start), 1)


def assign_block(key: str, count: int) -> Column:
    """Hash the ``key`` column to one of ``count`` block ids."""
    return pmod(xxhash64(key), lit(count)).cast("int")


def pack_by_user(
    rows: DataFrame, row_bound: int, build_block: Callable[[Columns], Any]
) -> MaterializedTable:
    """Partition at most ``row_bound`` rows by user, and store each block built by ``build_block``.

    ``build_block`` receives a block's columns, sorted by user. The rows must be numeric, non-null
    and pre-aggregated to bound the rows per user, for example to one per user and movie. The
    table's ``blocks`` stat holds the block count. Its partitions may be coalesced, but not shuffled.
    """
    column_names = rows.columns

    def pack(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("user_id")
        return pa.table(
            _serialize_block(
                build_block(
                    {name: sorted_group[name].to_numpy() for name in column_names}
                )
            )
        )

    n_tasks, n_blocks = _get_task_and_block_counts(rows.sparkSession, row_bound)
    partitioned = rows.withColumn(
        "number", assign_block("user_id", n_blocks)
    ).repartitionById(n_tasks, "number")
    return _stored(partitioned.groupBy("number").applyInArrow(pack, _PIECES_SCHEMA))


def pack_sums_by_user(
    rows: DataFrame,
    keys: Sequence[str],
    row_bound: int,
    build_block: Callable[[Columns], Any],
) -> MaterializedTable:
    """Like :func:`pack_by_user`, but also aggregate the rows, still in a single shuffle.

    Rows are grouped by ``keys``, the first of which is ``user_id``, into entries with a count ``n``
    and the sums of the other columns, which must be 64-bit. Aggregation runs map-side and again
    incrementally after the shuffle, so no task holds all duplicates of a key. Entries for the same
    block are batched into small binary payloads, so Spark has far fewer rows to shuffle and sort,
    and no numeric values to convert.
    """
    fields = (
        (field.name, field.type.to_pandas_dtype())
        for field in to_arrow_schema(rows.schema)
    )
    entry_dtype = np.dtype([*fields, ("n", np.int64)], align=True)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in _runs(batches, ROWS_PER_DISPATCH):
            yield _serialize_for_shuffle(
                _sum_by_keys(_to_structured_array(batch_group, entry_dtype), keys),
                n_blocks,
            )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Columns:
        partial_sums = (
            np.frombuffer(_concat_binary_column(batch["parcel"]), entry_dtype)
            for batch in batches
        )
        entries = np.zeros(0, entry_dtype)
        for batch_group in _runs(partial_sums, 2 * ROWS_PER_BLOCK):
            entries = _sum_by_keys(np.concatenate([entries, *batch_group]), keys)
        return {name: entries[name].copy() for name in entry_dtype.names}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(build_block(merge_partial_sums(batches)))

    n_tasks, n_blocks = _get_task_and_block_counts(rows.sparkSession, row_bound)
    partitioned = rows.mapInArrow(
        pre_aggregate, "number int, parcel binary"
    ).repartitionById(n_tasks, "number")
    with _disable_batch_byte_limit(rows.sparkSession):
        return _stored(partitioned.groupBy("number").applyInArrow(pack, _PIECES_SCHEMA))


def pack_without_shuffle(
    rows: DataFrame, build_block: Callable[[Columns], Any]
) -> MaterializedTable:
    """Like :func:`pack_by_user`, but without a shuffle, for when any rows may share a block."""
    column_names = rows.columns

    def pack_batch_group(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return _serialize_block(
            build_block({name: table[name].to_numpy() for name in column_names})
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pack_batch_group, _runs(batches, ROWS_PER_BLOCK_IN_PLACE))

    return _stored(rows.mapInArrow(pack, _PIECES_SCHEMA))


def _get_task_and_block_counts(spark: SparkSession, row_bound: int) -> tuple[int, int]:
    n_tasks = task_count(spark, row_bound)
    return n_tasks, n_tasks * (row_bound // n_tasks // ROWS_PER_BLOCK + 1)


@contextmanager
def _disable_batch_byte_limit(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches that this thread's jobs send to Python by row count only.

    Otherwise Spark checks the batch size after every row, which costs more than writing a small
    row. A limit set explicitly on the session still applies.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


def build_sort_key(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Combine ``keys`` into one order-preserving integer per row, which is much faster to sort."""
    sort_key = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        codes, span = _encode_key(np.ascontiguousarray(key))
        if (int(sort_key.max()) + 1) * span > np.iinfo(np.int64).max:
            sort_key, _ = pd.factorize(sort_key, sort=True)
        sort_key *= span
        sort_key += codes
    return sort_key


def _encode_key(key: np.ndarray) -> tuple[np.ndarray, int]:
    """Return zero-based, order-preserving codes and their exclusive bound, at most ``len(key)``."""
    if key.dtype.kind == "i" and (span := int(key.max()) - int(key.min()) + 1) <= len(
        key
    ):
        return np.subtract(key, key.min(), dtype=np.int64), span
    codes, uniques = pd.factorize(key, sort=True, use_na_sentinel=False)
    return codes, len(uniques)


def _to_structured_array(
    batches: list[pa.RecordBatch], entry_dtype: np.dtype
) -> np.ndarray:
    table = pa.Table.from_batches(batches)
    entries = np.zeros(len(table), entry_dtype)
    for name in table.column_names:
        np.copyto(entries[name], table[name].to_numpy())
    entries["n"] = 1
    return entries


def _sum_by_keys(entries: np.ndarray, keys: Sequence[str]) -> np.ndarray:
    """Group entries by ``keys`` and sum the other fields. The result is sorted by ``keys``."""
    sort_key = build_sort_key([entries[key] for key in keys])
    order = np.argsort(sort_key, kind="stable")
    is_first = np.diff(sort_key[order], prepend=-1) != 0
    sums = entries.take(order[is_first])
    duplicates = entries.take(order[~is_first])
    group_idx = is_first.cumsum()[~is_first] - 1
    for name in set(entries.dtype.names) - set(keys):
        np.add.at(sums[name], group_idx, duplicates[name])
    return sums


def _serialize_for_shuffle(entries: np.ndarray, count: int) -> pa.RecordBatch:
    """Serialize entries into small payloads, each with the ``number`` of one of ``count`` blocks."""
    block_ids = compact(pd.util.hash_array(entries["user_id"]) % count)
    order = np.argsort(block_ids, kind="stable")
    block_ids = block_ids[order].astype(np.int32)
    is_start = np.diff(block_ids, prepend=-1) != 0
    is_start[:: max(_PARCEL_BYTES // entries.itemsize, 1)] = True
    payloads = _split_buffer(
        entries.take(order).view(np.uint8), np.flatnonzero(is_start) * entries.itemsize
    )
    return pa.record_batch({"number": block_ids[is_start], "parcel": payloads})


def _runs(batches: Iterable[Sized], rows: int) -> Iterator[list]:
    """Yield groups of consecutive batches with at least ``rows`` rows; the last may have fewer."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield pending
            pending = []
    if pending:
        yield pending


def _split_buffer(data: bytes | np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(data)]
    )


def _concat_binary_column(column: pa.Array) -> memoryview:
    _, offsets, data = (large_column := column.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[large_column.offset :][
        [0, len(large_column)]
    ]
    return memoryview(data).cast("B")[start:end]


def _serialize_block(block: Any) -> pa.RecordBatch:
    data = cloudpickle.dumps(block)
    starts = np.arange(0, len(data), _PIECE_BYTES)
    return pa.record_batch({"opens": starts == 0, "block": _split_buffer(data, starts)})


def _stored(serialized_df: DataFrame) -> MaterializedTable:
    return checkpointed(serialized_df, blocks=F.count(when(col("opens"), 1))).select(
        "block"
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Deserialize a task's blocks one at a time, yielding what ``build_block`` returned for each."""
    stream = io.BufferedReader(_BlockReader(batches))
    while stream.peek(1):
        yield cloudpickle.load(stream)


class _BlockReader(io.RawIOBase):
    """A byte stream over the concatenated values of the ``block`` column."""

    def __init__(self, batches: Iterable[pa.RecordBatch]) -> None:
        self._columns = (batch["block"] for batch in batches if len(batch))
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        if not self._unread and (column := next(self._columns, None)) is not None:
            self._unread = _concat_binary_column(column)
        size = min(len(target), len(self._unread))
        target[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _broadcast_shared(blocks: MaterializedTable, shared: Any) -> Broadcast:
    # Unlike the default broadcast pickler, cloudpickle also serializes the value's class.
    return blocks.frame.sparkSession.sparkContext.broadcast(cloudpickle.dumps(shared))


def _unpack_with_shared(
    batches: Iterable[pa.RecordBatch], broadcast: Broadcast
) -> Iterator[tuple]:
    shared = cloudpickle.loads(broadcast.value)
    return ((block, shared) for block in unpack_blocks(batches))


def map_blocks(
    blocks: MaterializedTable,
    shared: Any,
    transform: Callable[[Any, Any], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Map each block to the columns of ``schema``. Callers must check ``shared`` fits a broadcast."""
    broadcast = _broadcast_shared(blocks, shared)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.record_batch, starmap(transform, _unpack_with_shared(batches, broadcast))
        )

    return blocks.frame.mapInArrow(transform_partition, schema)


def repack_blocks(
    blocks: MaterializedTable, shared: Any, build_block: Callable[[Any, Any], Any]
) -> MaterializedTable:
    """Store ``build_block(block, shared)`` for each block as a new block, without a shuffle."""
    serialized_df = map_blocks(
        blocks,
        shared,
        lambda *args: _serialize_block(build_block(*args)),
        _PIECES_SCHEMA,
    )
    return _stored(serialized_df)


def sum_over_blocks(
    blocks: MaterializedTable,
    shared: Any,
    contribute: Callable[[Any, Any], np.ndarray],
    height: int,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum the ``height``-row matrix that ``contribute`` returns per block, then apply ``finish``.

    Each task sums its own blocks. The partial sums are split into row chunks, which reduce tasks
    merge and pass to ``finish``, so ``finish`` must treat rows independently. Callers must check
    the size of ``shared`` and of the matrix beforehand.
    """
    broadcast = _broadcast_shared(blocks, shared)
    n_tasks = task_count(
        blocks.frame.sparkSession, blocks.stats["blocks"], BLOCKS_PER_SUM
    )
    n_chunks = min(n_tasks, math.ceil(height / _MIN_ROWS_PER_SLAB))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(starmap(contribute, _unpack_with_shared(batches, broadcast)))
        if isinstance(total, np.ndarray):
            yield _encode_chunks(dict(enumerate(np.array_split(total, n_chunks))))

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for chunk_id, chunk in _decode_chunks(batches):
            totals[chunk_id] = totals.get(chunk_id, 0.0) + chunk
        if totals:
            yield _encode_chunks(
                {chunk_id: finish(total) for chunk_id, total in totals.items()}
            )

    schema = "slab int, width int, numbers binary"
    task_sums = blocks.frame.coalesce(n_tasks).mapInArrow(sum_partition, schema)
    partial_sums = task_sums.repartitionById(n_chunks, "slab")
    try:
        merged = partial_sums.mapInArrow(merge_chunks, schema).toArrow()
    finally:
        broadcast.destroy()
    chunks_by_id = dict(_decode_chunks(merged.to_batches()))
    return np.concatenate([chunks_by_id[chunk_id] for chunk_id in range(n_chunks)])


def _encode_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    # Encode as bytes so a chunk moves between Python and the JVM in one copy, not per element.
    return pa.record_batch(
        {
            "slab": pa.array(chunks, pa.int32()),
            "width": pa.array(
                [chunk.shape[1] for chunk in chunks.values()], pa.int32()
            ),
            "numbers": [chunk.tobytes() for chunk in chunks.values()],
        }
    )


def _decode_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk_id, width, payload in zip(*batch.columns):
            yield chunk_id.as_py(), np.frombuffer(payload.as_buffer()).reshape(
                -1, width.as_py()
            )
