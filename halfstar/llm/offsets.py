"""Cumulative sums within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_offsets(
    df: DataFrame,
    output_col: str,
    *,
    group: str,
    bucket: Column,
    order: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per group, ordered by ``bucket`` and ``order``.

    Sums are computed within each bucket and then across buckets. If a group of n rows has about
    sqrt(n) evenly sized buckets, no window partition holds more than about sqrt(n) rows.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    totals_df = bucketed_df.groupBy(group, "_bucket").agg(F.sum(amount).alias("_total"))
    group_window = Window.partitionBy(group).orderBy("_bucket")
    starts_df = totals_df.withColumn(
        "_start", F.sum("_total").over(group_window) - col("_total")
    )
    bucket_window = (
        Window.partitionBy(group, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("_start") + F.sum(amount).over(bucket_window) - amount
    return bucketed_df.join(starts_df, [group, "_bucket"]).select(
        *df.columns, offset.alias(output_col)
    )
