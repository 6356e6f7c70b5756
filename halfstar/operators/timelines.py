"""Per-key running totals and forward as-of joins that tolerate skewed keys and timestamps.

For running totals, rows are range-partitioned into time buckets (the ``slab`` column). Each bucket
receives its keys' totals from earlier buckets and accumulates its own rows on top. Any number of
running totals, over any keys, therefore shuffle only their aggregates per bucket and key.

For as-of joins, rows are first aggregated to one per key and second. One window then runs within
fixed time spans, and another across each key's spans. A window partition is therefore bounded by
the number of seconds in a span or the number of spans for a key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    when,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.operators.blocks import task_count
from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import checkpointed

ROWS_PER_TIME_BUCKET = range(25_000, 400_000)
# Timestamps sampled per bucket to estimate the boundaries. All rows are then assigned a bucket.
SAMPLES_PER_TIME_BUCKET = 1_000
# A span covers 2**SPAN_BITS seconds, about 18 hours. A century has about 48,000 spans.
SPAN_BITS = 16

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class TimeBuckets:
    """Time ranges with roughly equal row counts. Bucket k ends at second ``cuts[k]``, inclusive.

    A skewed timestamp appears as a repeated boundary, and its rows are salted across the buckets
    between the repeats. The boundaries affect only partitioning, not results.
    """

    cuts: Sequence[int]

    @classmethod
    def of(
        cls, rows: DataFrame, rows_per_bucket: range = ROWS_PER_TIME_BUCKET
    ) -> TimeBuckets:
        """Estimate bucket boundaries from the ``ts`` column, which must not contain nulls."""
        n_rows = rows.count()
        n_buckets = task_count(rows.sparkSession, n_rows, rows_per_bucket)
        if n_buckets == 1:
            return cls([])
        probabilities = array_from_exprs(
            f"{k / n_buckets!r}D" for k in range(1, n_buckets)
        )
        sample = rows.sample(
            min(SAMPLES_PER_TIME_BUCKET * n_buckets / n_rows, 1.0), seed=0
        )
        return cls(
            sample.agg(percentile_approx("ts", probabilities, 20 * n_buckets)).first()[
                0
            ]
        )

    def assign(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Add the bucket id as ``slab``, using ``salt`` to spread the rows of skewed timestamps."""
        boundaries = array_from_exprs(f"{boundary}L" for boundary in self.cuts).cast(
            "array<long>"
        )
        bucket = col("slab")
        rows = rows.withColumn("slab", lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            is_past_boundary = get(boundaries, bucket + (2**bit - 1)) < col("ts")
            rows = rows.withColumn(
                "slab", bucket + when(is_past_boundary, 2**bit).otherwise(0)
            )
        salt_counts = array_from_exprs(
            str(self.cuts.count(boundary) - 1) for boundary in self.cuts
        ).cast("array<int>")
        is_skewed = (get(boundaries, bucket) == col("ts")) & (
            get(salt_counts, bucket) > 0
        )
        salt_offset = when(
            is_skewed, 1 + pmod(salt, get(salt_counts, bucket))
        ).otherwise(0)
        return rows.withColumn("slab", (bucket + salt_offset).cast("int"))

    def grouped(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``slab``, with one partition per bucket."""
        return rows.repartitionById(len(self.cuts) + 1, "slab").groupBy("slab")

    def before(self, bucket_totals: DataFrame, *keys: str) -> DataFrame:
        """Sum ``n`` and ``total`` over all earlier timestamps for each ``slab`` and key."""
        # Salted buckets of the same timestamp share a rank, so none counts as preceding another.
        ranks = [
            min(bucket, bisect_left(self.cuts, boundary) + 1)
            for bucket, boundary in enumerate(self.cuts)
        ] + [len(self.cuts)]
        rank = array_from_exprs(map(str, ranks))[col("slab")]
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy(rank)
            .rangeBetween(_UNBOUNDED_PRECEDING, -1)
        )
        prior_totals = (
            coalesce(F.sum(c).over(prior_window), lit(0)).alias(c)
            for c in ("n", "total")
        )
        return bucket_totals.select("slab", *keys, *prior_totals).where("n > 0")


def with_prior_totals(
    rows: pd.DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    total_col: str,
    prior_totals: pd.DataFrame,
) -> pd.DataFrame:
    """Add the count and sum of rows with the same key and a smaller ``ts`` to one bucket's rows.

    ``prior_totals`` holds the ``n`` and ``total`` of the earlier buckets, by ``key``.
    """
    order = np.lexsort((rows["ts"], rows[key_col]))
    keys, timestamps, values = (
        rows[name].to_numpy()[order] for name in (key_col, "ts", value_col)
    )
    is_new_key = np.r_[True, keys[1:] != keys[:-1]]
    is_new_ts = is_new_key | np.r_[True, timestamps[1:] != timestamps[:-1]]
    indices = np.arange(len(rows))
    key_start, ts_start = (
        np.maximum.accumulate(indices * mask) for mask in (is_new_key, is_new_ts)
    )
    running_sum = pd.Series(values).groupby(key_start, sort=False).cumsum().to_numpy()
    offsets = prior_totals.set_index("key")[["n", "total"]].reindex(keys, fill_value=0)
    counts = np.empty(len(rows), np.int64)
    totals = np.empty(len(rows))
    counts[order] = offsets["n"].to_numpy() + ts_start - key_start
    sum_in_bucket = np.where(ts_start > key_start, running_sum[ts_start - 1], 0.0)
    totals[order] = offsets["total"].to_numpy() + sum_in_bucket
    return rows.assign(**{count_col: counts, total_col: totals})


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tie_break: Column,
    output_col: str,
) -> DataFrame:
    """Add the first event with matching keys at or after each row's ``ts``, as a struct.

    Timestamp ties are broken by ascending ``tie_break``. Null keys never match.
    """
    sortable_event = struct(
        "ts", tie_break.alias("tie_break"), struct("*").alias("event")
    )
    timeline = rows.select(*keys, "ts", lit(1).alias("_rows")).unionByName(
        events.select(*keys, "ts", sortable_event.alias("first")),
        allowMissingColumns=True,
    )
    grouped = timeline.dropna(subset=[*keys, "ts"]).groupBy(*keys, "ts")
    per_second = grouped.agg(
        F.min("first").alias("first"), F.sum("_rows").alias("_rows")
    )
    with_spans = _with_preceding_span_aggregates(
        per_second, keys, ["first"], F.min, desc("_span")
    )
    forward_window = (
        Window.partitionBy(*keys, "_span")
        .orderBy(desc("ts"))
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    next_event = least(F.min("first").over(forward_window), "_first")["event"].alias(
        output_col
    )
    next_events = checkpointed(
        with_spans.select(*keys, "ts", "_rows", next_event).where("_rows > 0")
    )
    return lookup(rows, next_events, *keys, "ts", counts="_rows").select(
        *rows.columns, output_col
    )


def _with_preceding_span_aggregates(
    per_second: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    order_by: Column,
) -> DataFrame:
    """Add ``_span`` and, as ``_<name>``, each value column's aggregate over the preceding spans."""
    with_spans = per_second.withColumn("_span", shiftright("ts", SPAN_BITS))
    per_span = with_spans.groupBy(*keys, "_span").agg(
        *(agg_fn(name).alias(name) for name in value_cols)
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    prior_aggs = (
        agg_fn(name).over(prior_window).alias(f"_{name}") for name in value_cols
    )
    return with_spans.join(
        per_span.select(*keys, "_span", *prior_aggs), [*keys, "_span"]
    )
