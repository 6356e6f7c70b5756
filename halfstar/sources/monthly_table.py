"""A table of modelling rows, partitioned by year and month, with exactly-once message appends.

Each row keeps its source ``message_id``, or null if it came from the rating log. An append skips
messages already present in their month's partition. Retrying an append or resuming an interrupted
one therefore creates no duplicates, and existing files are never rewritten.

The table grows in place, so its manifest records the schema but not the size, which would go stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, lit, spark_partition_id
from pyspark.sql.types import StructType

from halfstar.sources import versions
from halfstar.sources.scratch import staged
from halfstar.sources.versions import Version

MONTH_PARTITION_COLUMNS = ("year_rating", "month_rating")

_TABLE_NAME = "ratings"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`create` has completed for this path."""
    return versions.latest(spark, path) is not None


def _append_rows(df: DataFrame, version: Version) -> None:
    """Append rows clustered by month to avoid small files. Range partitioning splits big months."""
    tagged_df = df.withColumn("origin", spark_partition_id())
    repartitioned_df = tagged_df.repartitionByRange(
        *MONTH_PARTITION_COLUMNS, "origin"
    ).drop("origin")
    repartitioned_df.write.parquet(
        version.table_path(_TABLE_NAME),
        mode="append",
        partitionBy=list(MONTH_PARTITION_COLUMNS),
    )


def create(df: DataFrame, path: str) -> None:
    """Create the table with an initial load from the rating log."""
    initial_df = df.withColumn("message_id", lit(None).cast("long"))
    with versions.publish(
        df.sparkSession, path, schema=initial_df.schema.jsonValue()
    ) as version:
        _append_rows(initial_df, version)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of the table."""
    version = versions.get_current_version(spark, path)
    schema = StructType.fromJson(version.notes["schema"])
    return (
        spark.read.schema(schema)
        .parquet(version.table_path(_TABLE_NAME))
        .select(*schema.names)
    )


def append(messages_df: DataFrame, path: str) -> None:
    """Append the new messages from a deduplicated batch, reading only their month partitions."""
    spark = messages_df.sparkSession
    stored_df = read(spark, path)
    month = concat_ws("-", *MONTH_PARTITION_COLUMNS)
    incoming = staged(messages_df.select(*stored_df.columns), months=collect_set(month))
    existing_ids_df = (
        stored_df.where(month.isin(incoming.stats["months"]))
        .select("message_id")
        .dropna()
    )
    new_df = incoming.frame.join(existing_ids_df, "message_id", "left_anti").select(
        *stored_df.columns
    )
    _append_rows(new_df, versions.get_current_version(spark, path))
