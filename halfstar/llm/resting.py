"""Late materialisation: store wide rows once and shuffle only narrow projections of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    shiftright,
    struct,
)

from halfstar.session import fits_broadcast, get_shuffle_partitions
from halfstar.sources.scratch import write_bucketed, staged

# A chunk is a range of at most 2**CHUNK_BITS consecutive rows written by a single task.
CHUNK_BITS = 11


@dataclass(frozen=True)
class RowStore:
    """Holds input rows in ``stored`` as ``payload``, with a unique ``row`` id and a ``chunk``."""

    stored: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> RowStore:
        """Write the rows to scratch storage once, without a shuffle."""
        indexed_df = df.selectExpr(
            "monotonically_increasing_id() AS row", "struct(*) AS payload"
        )
        return cls(write_bucketed(_with_chunk(indexed_df), "chunk").frame)

    def select(self, *columns: str) -> DataFrame:
        """Select the ``row`` id and the given input columns. Other columns are not read."""
        return self.stored.select(
            "row", *(col("payload")[name].alias(name) for name in columns)
        )

    def joined(self, metadata_df: DataFrame) -> DataFrame:
        """Join the stored ``payload`` to ``metadata_df`` on ``row``, shuffling only the metadata.

        Each stored row may match zero or a small number of metadata rows.
        """
        spark = metadata_df.sparkSession
        staged_metadata = staged(metadata_df)
        n_partitions = get_shuffle_partitions(spark)
        grouped = (
            _with_chunk(staged_metadata.frame)
            .repartition(n_partitions, "chunk")
            .groupBy("chunk", "row")
        )
        by_row_df = grouped.agg(
            collect_list(struct(*metadata_df.columns)).alias("notes")
        )
        entries = collect_list(struct("row", "notes"))
        by_chunk_df = by_row_df.groupBy("chunk").agg(
            map_from_entries(entries).alias("notes")
        )
        # If a partition of the metadata fits in memory, a hash join also avoids sorting payloads.
        join_hint = (
            "shuffle_hash"
            if fits_broadcast(spark, staged_metadata.size // n_partitions)
            else "merge"
        )
        joined_df = self.stored.join(by_chunk_df.hint(join_hint), "chunk")
        return joined_df.selectExpr("inline(notes[row])", "payload")


def _with_chunk(df: DataFrame) -> DataFrame:
    return df.withColumn("chunk", shiftright("row", CHUNK_BITS))
