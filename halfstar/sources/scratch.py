"""Materialized intermediate results that survive executor loss and carry size statistics.

Data is stored in the shared directory set by ``spark.checkpoint.dir``. Statistics are collected
during the write, so later joins can decide whether to broadcast without an extra pass.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from halfstar.session import get_shuffle_partitions
from halfstar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORD_BYTES = 8

_scratch_dir_lock = threading.RLock()
_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and size.

    ``size`` is in uncompressed bytes. ``stats`` holds additional aggregates computed in the
    same pass.
    """

    frame: DataFrame
    rows: int
    size: int
    stats: Mapping[str, Any] = field(default_factory=dict)

    def select(
        self, *columns: Column | str, extra_values: int = 0
    ) -> MaterializedTable:
        """Return a projection that adds at most ``extra_values`` numeric values to each row."""
        size = self.size + self.rows * extra_values * WORD_BYTES
        return replace(self, frame=self.frame.select(*columns), size=size)

    def union(self, other: MaterializedTable) -> MaterializedTable:
        """Union both tables by column name."""
        frame = self.frame.unionByName(other.frame)
        return MaterializedTable(frame, self.rows + other.rows, self.size + other.size)

    def where(
        self, condition: Column, row_count: int | None = None
    ) -> MaterializedTable:
        """Filter the table. For fixed-width rows, a known ``row_count`` tightens the bounds."""
        filtered = replace(self, frame=self.frame.where(condition))
        if row_count is None:
            return filtered
        return replace(
            filtered, rows=row_count, size=self.size * row_count // max(self.rows, 1)
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
        return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return files.create_temp_dir(
        spark, Path(tempfile.gettempdir()).as_uri(), "halfstar"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def _new_scratch_path(spark: SparkSession) -> str:
    with _scratch_dir_lock:
        parent = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _scratch_dirs:
            _scratch_dirs[cache_key] = files.create_temp_dir(spark, parent, "scratch")
        return f"{_scoped_scratch_dir.get() or _scratch_dirs[cache_key]}/{uuid.uuid4().hex}"


@contextmanager
def discarded_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this context on exit, rather than at the end of the session.

    Write or collect a job's result inside the context. Jobs on other threads are not affected.
    """
    with files.temporary_folder(
        spark, get_checkpoint_dir(spark), "scratch"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def _build_stats_aggregates(
    schema: StructType, stats: Mapping[str, Column]
) -> list[Column]:
    size_exprs = [f"count(1) * {WORD_BYTES * (len(schema) + 1)}"]
    for column in schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(sum(octet_length(`{column.name}`) + {WORD_BYTES}), 0)"
            )
        elif isinstance(column.dataType, ArrayType):
            size_exprs.append(
                f"coalesce(sum(array_size(`{column.name}`) + 2), 0) * {WORD_BYTES}"
            )
    return [
        expr("count(1) AS _rows"),
        expr(" + ".join(size_exprs) + " AS _size"),
        *(aggregate.alias(name) for name, aggregate in stats.items()),
    ]


def _table_from_stats(
    frame: DataFrame, metrics: Mapping[str, Any]
) -> MaterializedTable:
    stats = dict(metrics)
    return MaterializedTable(frame, stats.pop("_rows"), stats.pop("_size"), stats)


def compute_table_stats(frame: DataFrame, **stats: Column) -> MaterializedTable:
    """Compute statistics for an already materialized DataFrame, such as an input table."""
    return _table_from_stats(
        frame, frame.agg(*_build_stats_aggregates(frame.schema, stats)).first().asDict()
    )


def checkpointed(frame: DataFrame, **stats: Column) -> MaterializedTable:
    """Materialize a DataFrame as a reliable checkpoint. Best for aggregates read in full."""
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    checkpointed_df = frame.observe(
        observation, *_build_stats_aggregates(frame.schema, stats)
    ).checkpoint()
    return _table_from_stats(checkpointed_df, observation.get)


def staged(frame: DataFrame, **stats: Column) -> MaterializedTable:
    """Materialize a DataFrame as temporary Parquet. Best when later passes each read a subset."""
    return write_table(frame, _new_scratch_path(frame.sparkSession), **stats)


def write_bucketed(
    frame: DataFrame, key: str, buckets: int | None = None
) -> MaterializedTable:
    """Write bucketed Parquet so that later joins and aggregations on ``key`` avoid a shuffle.

    The write does not shuffle either, so it works best when each task holds few keys. ``buckets``
    defaults to the number of shuffle partitions.
    """
    spark = frame.sparkSession
    table_name = f"halfstar_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    observation = Observation()
    writer = frame.observe(
        observation, *_build_stats_aggregates(frame.schema, {})
    ).write
    writer.bucketBy(
        min(buckets or get_shuffle_partitions(spark), max_buckets), key
    ).saveAsTable(
        table_name, format="parquet", path=_new_scratch_path(spark), compression="zstd"
    )
    try:
        return _table_from_stats(spark.table(table_name), observation.get)
    finally:
        # The files and bucket spec are already resolved; dropping an external table keeps its data.
        spark.sql(f"DROP TABLE {table_name}")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **stats: Column
) -> MaterializedTable:
    """Write a DataFrame as Parquet to a path that must not exist, and return the stored table."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *_build_stats_aggregates(frame.schema, stats)
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return _table_from_stats(
        stored_df.select(*frame.columns) if partition_by else stored_df, observation.get
    )
