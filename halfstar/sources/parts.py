"""Incrementally written tables with partition pruning and size-tiered compaction.

Every row has an integer partition ID, ``part``, and a version writes one Parquet directory (a
layer) per partition it appends to. Its manifest lists the versions that hold each partition's rows.
When a partition has too many layers, the newer ones are compacted into one. Reads therefore open
few files regardless of history length, and a large old layer is not rewritten for a few new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources.versions import Version

MAX_LAYERS = 8
# Compaction skips a layer whose row count exceeds this multiple of all newer layers combined.
COMPACTION_SIZE_RATIO = 4

# Maps each partition to its layers as (version number, row count), oldest first.
_Layers = dict[int, list[tuple[int, int]]]


@dataclass(frozen=True)
class LayeredTable:
    """The table ``name`` in a versioned directory, sorted by ``order`` within each partition."""

    name: str
    order: Sequence[str]
    max_layers: int = MAX_LAYERS

    def read(
        self,
        version: Version,
        partitions: Iterable[int] | None = None,
        layers: slice = slice(None),
    ) -> DataFrame:
        """Read the selected ``partitions`` and ``layers`` (all by default) as of a version."""
        layers_by_part = self._layers(version)
        selected_parts = (
            layers_by_part if partitions is None else layers_by_part.keys() & partitions
        )
        return self._scan(
            version, {part: layers_by_part[part][layers] for part in selected_parts}
        )

    def add(
        self,
        df: DataFrame,
        version: Version,
        previous: Version | None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``, which must be cheap to re-read, to the rows of the ``previous`` version.

        Layers being compacted are unioned with ``df`` and passed through ``merge``.
        """
        layers_by_part = self._layers(previous) if previous else {}
        layers_to_compact = {}
        for part, layers in layers_by_part.items():
            if len(layers) > self.max_layers:
                num_retained = _count_retained_layers(
                    [row_count for _, row_count in layers]
                )
                layers_by_part[part], layers_to_compact[part] = (
                    layers[:num_retained],
                    layers[num_retained:],
                )
        if layers_to_compact:
            df = merge(df.unionByName(self._scan(previous, layers_to_compact)))
        # Range partitioning on the sort keys spreads even one skewed partition across all tasks.
        partitioned_df = df.withColumn("folder", col("part")).repartitionByRange(
            "folder", *self.order
        )
        sorted_df = partitioned_df.sortWithinPartitions("folder", *self.order)
        counts_df = df.groupBy("part").count()
        _, partition_counts = run_concurrently(
            version.spark,
            lambda: version.write(self.name, sorted_df, ["folder"]),
            counts_df.collect,
        )
        for part, row_count in partition_counts:
            layers_by_part[part] = [
                *layers_by_part.get(part, []),
                (version.number, row_count),
            ]
        version.tables[self.name]["layers"] = layers_by_part

    def _layers(self, version: Version) -> _Layers:
        return {
            int(part): layers
            for part, layers in version.tables[self.name]["layers"].items()
        }

    def _scan(self, version: Version, layers_by_part: _Layers) -> DataFrame:
        paths = [
            f"{version.table_path(self.name, version_number)}/folder={part}"
            for part, layers in layers_by_part.items()
            for version_number, _ in layers
        ]
        schema = StructType.fromJson(version.tables[self.name]["schema"])
        return version.spark.read.schema(schema).parquet(*paths).drop("folder")


def _count_retained_layers(sizes: list[int]) -> int:
    """Count the oldest layers to exclude from compaction. The newest two are always compacted."""
    candidates = range(len(sizes) - 2)
    return next(
        (
            i
            for i in candidates
            if sizes[i] <= COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
        ),
        len(candidates),
    )
