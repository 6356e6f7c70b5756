"""Filter rows by a set of ids, with null-safe semi-join and anti-join semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import staged


def only(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column ``ids_df``, unchanged. Null matches null."""
    return _flag_matching_ids(df, ids_df).where("listed").select("payload.*")


def exclude_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``ids_df``; the complement of :func:`only`."""
    return _flag_matching_ids(df, ids_df).where("listed IS NULL").select("payload.*")


def _flag_matching_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Flag the rows whose id is in ``ids_df``.

    The ids are broadcast if small enough. Otherwise the rows are shuffled once, salting hot keys.
    """
    (join_key,) = ids_df.columns
    staged_ids = staged(ids_df.distinct().withColumn("listed", lit(True)))
    keyed_df = df.select(
        col(join_key).cast(ids_df.schema[join_key].dataType),
        struct("*").alias("payload"),
    )
    return lookup(keyed_df, staged_ids, join_key, match_nulls=True)
