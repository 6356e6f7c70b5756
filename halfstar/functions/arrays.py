"""Helpers for Spark array columns and for Arrow and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def array_from_exprs(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions. One parse is much faster than composing many columns."""
    return expr(f"array({', '.join(expressions)})")


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of lists of length ``width`` to a NumPy matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def run_lengths(ids: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values in a non-empty array."""
    return np.diff(np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]))


def compact(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
