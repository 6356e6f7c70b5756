"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.sources.scratch import MaterializedTable, checkpointed

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_BITS = 33

# Errors that agree to this many decimals differ only by floating-point summation order.
_ERROR_DECIMALS = 13


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> MaterializedTable:
    """Add a consecutive, zero-based row index. ``order_by`` must uniquely identify each row.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(partitioned.frame.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    row_index = array_from_exprs(f"{offset}L" for offset in offsets)[
        partition_id
    ] + col("_id") % (1 << _ROW_BITS)
    return partitioned.select(*df.columns, row_index.alias(index_col))


def first_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, ranked from 1 in ``place``."""
    sort_keys = [key.alias(f"key_{i}") for i, key in enumerate(order_by)]
    entries = sort_array(
        collect_list(struct(*sort_keys, struct(*df.columns).alias("row")))
    )
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(entries.alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .select((col("position") + 1).alias("place"), "entry.row.*")
    )


def mark_best(
    candidates: DataFrame, n_candidates: int, error_col: str, *param_cols: str
) -> DataFrame:
    """Flag the candidate with the lowest error, out of ``n_candidates``, as ``best``.

    Null errors sort last, and ties are broken by ascending ``param_cols``.
    """
    order_by = [
        col(error_col).isNull(),
        F.round(error_col, _ERROR_DECIMALS),
        *map(col, param_cols),
    ]
    ranked = first_rows(candidates, order_by, n_candidates)
    return ranked.select(*candidates.columns, (col("place") == 1).alias("best")).sort(
        *param_cols
    )
