"""Vectorized fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, and the middle is moved to the end. All bytes
in a segment shift by the same amount, so a batch only needs the positions where the shift changes.
A cumulative sum of those changes gives every byte's shift, and one scatter writes all outputs.
Restoring locates the sentinels, derives the same shifts from them, and gathers the original bytes.

Rows are independent, so no shuffle is needed. Each task holds about one megabyte plus one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    conv,
    lit,
    sha2,
    substring,
)

from halfstar.llm import batches
from halfstar.llm.columns import texts, whole_text

FIM_FORMATS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
_RANDOM_COLUMNS = ("first_cut", "second_cut", "rate_draw", "form_draw")
_TRANSFORMED_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


@dataclass(frozen=True)
class InfillingConfig:
    """Fill-in-the-middle options.

    ``rate`` percent of texts are transformed, and ``spm_rate`` percent of those use the
    suffix-prefix-middle (SPM) format. Texts are split at ``unit`` boundaries, either 'line' or
    'character'. The ``sentinels`` mark the start of the prefix, middle and suffix, respectively.
    """

    rate: int = 100
    spm_rate: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 7

    def __post_init__(self) -> None:
        if self.unit not in ("line", "character"):
            raise ValueError(f"Unknown unit: {self.unit}")
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                f"Sentinels that can overlap cannot be found again: {self.sentinels}"
            )


def transform(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each full text, using two split points from the SHA-256 of the seed and its id.

    Returns ``doc_id``, the unit count ``n``, the format ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), and the new ``text``. Equal split points give an empty middle.

    Null and empty texts are returned as empty plain texts, and texts containing a sentinel are left
    unchanged. Duplicate rows are split identically, and a null id is hashed as an empty string. An
    empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    hash_key = concat(lit(f"{config.seed}:"), whole_text("doc_id"))
    random_columns = {
        name: conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("long")
        for index, name in enumerate(_RANDOM_COLUMNS)
    }

    def transform_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _transform_batch(batch, config)
            for batch in batches.split_by_bytes(record_batches)
        )

    seeded = (
        texts(documents)
        .withColumn("digest", sha2(hash_key, 256))
        .withColumns(random_columns)
    )
    return seeded.drop("digest").mapInArrow(transform_partition, _TRANSFORMED_SCHEMA)


def restore(
    transformed: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add an ``original`` column, reconstructed from ``text`` and ``form`` alone.

    A null ``form`` is treated as plain. Non-plain texts must contain each sentinel exactly once, in
    the order their format requires.
    """

    def restore_partition(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, form in columns:
            record_batches = batches.split_by_bytes(
                [pa.record_batch({"text": text, "form": form})]
            )
            yield from (_restore_batch(batch, config) for batch in record_batches)

    original = arrow_udf(restore_partition, "string")(
        whole_text(), coalesce("form", lit("plain"))
    )
    return transformed.withColumn("original", original)


def _transform_batch(batch: pa.RecordBatch, config: InfillingConfig) -> pa.RecordBatch:
    data, row_offsets = batches.flatten_bytes(batch["text"])
    first_cut, second_cut, rate_draw, form_draw = (
        batch[name].to_numpy() for name in _RANDOM_COLUMNS
    )
    boundaries = _find_unit_boundaries(data, row_offsets, config.unit)
    first_boundary = np.searchsorted(boundaries, row_offsets)
    unit_counts = np.diff(first_boundary)
    split_points = boundaries[
        first_boundary[:-1]
        + np.sort([first_cut, second_cut] % (unit_counts + 1), axis=0)
    ]
    segment_bounds = np.column_stack([row_offsets[:-1], *split_points, row_offsets[1:]])

    formats = np.where(form_draw % 100 < config.spm_rate, _SPM, _PSM)
    formats[(unit_counts == 0) | (rate_draw % 100 >= config.rate)] = _PLAIN
    for sentinel in config.sentinels:
        formats[_find_sentinel(sentinel, data, row_offsets)[0]] = _PLAIN

    sizes = np.diff(segment_bounds)
    segment_offsets, output_offsets = _compute_segment_offsets(sizes, formats, config)
    output = np.empty(output_offsets[-1], np.uint8)
    output[_compute_output_positions(sizes, segment_offsets)] = data
    for segment, sentinel in enumerate(config.sentinels):
        sentinel_bytes = np.frombuffer(sentinel.encode(), np.uint8)
        output[
            segment_offsets[formats != _PLAIN, segment, None]
            + np.arange(-len(sentinel_bytes), 0)
        ] = sentinel_bytes

    char_counts = np.diff(
        segment_bounds
        - np.searchsorted(np.flatnonzero(_is_continuation_byte(data)), segment_bounds)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": unit_counts,
            "form": pa.array(FIM_FORMATS).take(formats),
            "prefix_chars": pa.array(char_counts[:, _PREFIX], mask=formats == _PLAIN),
            "middle_chars": pa.array(char_counts[:, _MIDDLE], mask=formats == _PLAIN),
            "text": batches.build_binary_array(output, output_offsets).view(
                pa.string()
            ),
        }
    )


def _restore_batch(batch: pa.RecordBatch, config: InfillingConfig) -> pa.Array:
    data, row_offsets = batches.flatten_bytes(batch["text"])
    format_indices = pc.index_in(batch["form"], pa.array(FIM_FORMATS))
    if format_indices.null_count:
        raise ValueError(f"A form must be one of {FIM_FORMATS}.")
    formats = format_indices.to_numpy()
    fim_rows = np.flatnonzero(formats != _PLAIN)
    matches = [
        _find_sentinel(sentinel, data, row_offsets) for sentinel in config.sentinels
    ]
    if not all(
        np.array_equal(rows[formats[rows] != _PLAIN], fim_rows) for rows, _ in matches
    ):
        raise ValueError("A rearranged text must hold each sentinel exactly once.")

    prefix, middle, suffix = sentinel_offsets = [
        offsets[formats[rows] != _PLAIN] for rows, offsets in matches
    ]
    is_psm = formats[fim_rows] == _PSM
    ends = (
        np.where(is_psm, suffix, middle),
        row_offsets[fim_rows + 1],
        np.where(is_psm, middle, prefix),
    )
    sizes = np.zeros((len(formats), 3), np.int64)
    sizes[:, _PREFIX] = np.diff(row_offsets)
    sizes[fim_rows] = (
        np.column_stack(ends)
        - np.column_stack(sentinel_offsets)
        - _sentinel_byte_lengths(config)
    )
    segment_offsets, expected_offsets = _compute_segment_offsets(sizes, formats, config)
    if sizes.min() < 0 or not np.array_equal(expected_offsets, row_offsets):
        raise ValueError("The sentinels of a text are not in the order of its form.")
    originals = data[_compute_output_positions(sizes, segment_offsets)]
    return batches.build_binary_array(
        originals, np.r_[0, np.cumsum(sizes.sum(axis=1))]
    ).view(pa.string())


def _compute_segment_offsets(
    sizes: np.ndarray, formats: np.ndarray, config: InfillingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output offsets of each prefix, middle and suffix, and the output row offsets."""
    sizes_with_sentinels = sizes + np.outer(
        formats != _PLAIN, _sentinel_byte_lengths(config)
    )
    prefix, middle, suffix = sizes_with_sentinels.T
    total = sizes_with_sentinels.sum(axis=1)
    ends = np.empty_like(sizes)
    ends[:, _PREFIX] = np.choose(formats, [prefix, prefix, suffix + prefix])
    ends[:, _MIDDLE] = np.choose(formats, [prefix + middle, total, total])
    ends[:, _SUFFIX] = np.choose(formats, [total, prefix + suffix, suffix])
    row_offsets = np.r_[0, np.cumsum(total)]
    return row_offsets[:-1, None] + ends - sizes, row_offsets


def _compute_output_positions(
    sizes: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return the output position of every byte in the original texts."""
    starts = np.cumsum(sizes) - sizes.ravel()
    # Positions advance by one per byte, plus the change in shift at the start of each segment.
    deltas = np.ones(sizes.sum() + 1, np.int64)
    deltas[0] = 0
    np.add.at(deltas, starts, np.diff(segment_offsets.ravel() - starts, prepend=0))
    return np.cumsum(deltas, out=deltas)[:-1]


def _find_unit_boundaries(
    data: np.ndarray, row_offsets: np.ndarray, unit: str
) -> np.ndarray:
    """Return the byte offsets where a line or character starts or ends."""
    is_boundary = (
        np.r_[False, data == ord("\n")]
        if unit == "line"
        else np.r_[~_is_continuation_byte(data), False]
    )
    is_boundary[row_offsets] = True
    return np.flatnonzero(is_boundary)


def _find_sentinel(
    sentinel: str, data: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and byte offset of each match that does not cross a row boundary."""
    sentinel_bytes = sentinel.encode()
    candidates = np.flatnonzero(data == sentinel_bytes[0])
    rows = np.searchsorted(row_offsets, candidates, side="right") - 1
    is_match = candidates + len(sentinel_bytes) <= row_offsets[rows + 1]
    for offset, byte in enumerate(sentinel_bytes):
        is_match &= data.take(candidates + offset, mode="clip") == byte
    return rows[is_match], candidates[is_match]


def _sentinel_byte_lengths(config: InfillingConfig) -> list[int]:
    return [len(sentinel.encode()) for sentinel in config.sentinels]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
