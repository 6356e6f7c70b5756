"""A table with one row per key that supports upserts without a full scan or rewrite.

Rows are hash-partitioned and stored with :mod:`halfstar.sources.parts`. A version stores only the
changed rows, and a lookup reads only the relevant partitions. The table is repartitioned whenever
it may have doubled in size, so partitions stay small as it grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from halfstar.operators.lookup import split_by_bloom_filter
from halfstar.session import broadcast_if_small, fits_broadcast
from halfstar.sources import versions
from halfstar.sources.parts import MAX_LAYERS, LayeredTable
from halfstar.sources.scratch import checkpointed, compute_table_stats
from halfstar.sources.versions import Version

ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table in a versioned directory. Each row records the ``revision`` that last wrote it.

    Rows are hash-partitioned on ``ranged_by``, which defaults to the first key column. A row's
    value in that column must never change.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    name: str = "rows"
    ranged_by: str | None = None
    change_sets_per_snapshot: int = MAX_LAYERS
    rows_per_range: int = ROWS_PER_RANGE

    def revision(self) -> int | None:
        """Return the zero-based revision of the latest write, or None before the first write."""
        version = versions.latest(self.spark, self.folder)
        return version.notes[self.name]["revision"] if version else None

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows are shuffled only if they may have changed."""
        version = versions.get_current_version(self.spark, self.folder)
        snapshot_df = self._parts.read(version, layers=slice(1))
        changes_df = self._parts.read(version, layers=slice(1, None))
        changed_keys = compute_table_stats(changes_df.select(*self.keys))
        if fits_broadcast(self.spark, changed_keys.size):
            unchanged_df = snapshot_df.join(
                broadcast(changed_keys.frame), list(self.keys), "left_anti"
            )
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                snapshot_df, changed_keys
            )
            false_positives_df = candidates_df.join(
                changed_keys.frame, list(self.keys), "left_anti"
            )
            unchanged_df = false_positives_df.unionByName(unmatched_df)
        return self._newest(changes_df).unionByName(unchanged_df).drop("part")

    def rows_of(self, lookup_df: DataFrame, version: Version) -> DataFrame:
        """Return the rows matching ``lookup_df`` on all its columns, as of a published version.

        The lookup columns must be immutable and include the partition key.
        """
        partition_expr = self._part(version.notes[self.name]["ranges"])
        lookup_keys = checkpointed(
            lookup_df.distinct(), parts=collect_set(partition_expr)
        )
        stored_df = self._parts.read(version, lookup_keys.stats["parts"])
        keys_df = broadcast_if_small(lookup_keys.frame, lookup_keys.size)
        matched_df = stored_df.join(keys_df, lookup_df.columns, "left_semi")
        return self._newest(matched_df).drop("revision", "part")

    def write(
        self, changes_df: DataFrame, version: Version, previous: Version | None = None
    ) -> None:
        """Upsert rows with distinct keys, as part of a version that is about to be published.

        Pass the ``previous`` version, if known, to avoid reading its manifest.
        """
        previous = previous or next(version.earlier(), None)
        metadata = (
            previous.notes[self.name]
            if previous
            else {"revision": -1, "ranges": 1, "rows": 0}
        )
        revision = metadata["revision"] + 1
        num_partitions = metadata["ranges"]
        batch = checkpointed(
            changes_df.withColumn("revision", lit(revision).cast("long"))
        )
        max_rows = metadata["rows"] + batch.rows
        if max_rows > 2 * num_partitions * self.rows_per_range:
            if previous:
                stored_df = self._parts.read(previous).drop("part")
                batch = checkpointed(self._newest(batch.frame.unionByName(stored_df)))
            max_rows = batch.rows
            num_partitions = math.ceil(batch.rows / self.rows_per_range)
            previous = None
        partitioned_df = batch.frame.withColumn("part", self._part(num_partitions))
        self._parts.add(partitioned_df, version, previous, merge=self._newest)
        version.notes[self.name] = {
            "revision": revision,
            "ranges": num_partitions,
            "rows": max_rows,
        }

    @property
    def _parts(self) -> LayeredTable:
        return LayeredTable(self.name, self.keys, self.change_sets_per_snapshot)

    def _part(self, num_partitions: int) -> Column:
        return pmod(xxhash64(self.ranged_by or self.keys[0]), lit(num_partitions))

    def _newest(self, df: DataFrame) -> DataFrame:
        revision_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("revision"))
        )
        return df.withColumn("age", revision_rank).where(col("age") == 1).drop("age")
