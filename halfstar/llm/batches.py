"""Array helpers for operators that process Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 1 << 20
ROW_BYTES = 32

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def split_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` plus one full text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_bytes
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def build_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group values into one list per row, given each value's row index in ascending order."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose i-th value is ``data[offsets[i]:offsets[i + 1]]``."""
    data = np.ascontiguousarray(data)
    byte_offsets = np.asarray(offsets, np.int64) * (data.nbytes // max(len(data), 1))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits. Words of up to 16 bytes are vectorized as two uint64 values."""
    data, offsets = flatten_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    head = uint64_windows[starts] & masks.take(sizes, mode="clip")
    tail = uint64_windows[starts + 8] & masks.take(sizes - 8, mode="clip")
    hashes = hash_pairs(hash_pairs(head, sizes.view(np.uint64)), tail)
    long_indices = np.flatnonzero(sizes > 16)
    long_words = (
        words.take(long_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    )
    return hashes


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLE
    mixed ^= mixed >> np.uint64(29)
    return mixed


def argsort_by_hash_prefix(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort hashes by their high bits, breaking ties by index.

    Packing the index into the low bits allows a direct sort, which is several times faster than
    an argsort. For a million hashes, the prefix is 44 bits long.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (np.sort(sort_keys) & index_mask).view(np.int64)
