"""Many-to-one lookup joins that enrich ratings with movie, user or calendar attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from halfstar.session import fits_broadcast, get_shuffle_partitions
from halfstar.sources.scratch import WORD_BYTES, MaterializedTable, checkpointed

MAX_SALTED_KEYS = 256
SALTS_PER_PARTITION = 4
SKEW_SAMPLE_FRACTION = 0.01
KEYS_PER_WORD = 8


def lookup(
    df: DataFrame,
    table: MaterializedTable,
    *keys: str,
    match_nulls: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has at most one row per join key.

    The table is broadcast if its measured size is within the broadcast threshold. Otherwise this
    falls back to :func:`salted_join`, which documents the options.
    """
    if fits_broadcast(df.sparkSession, table.size):
        return _left_join(df, broadcast(table.frame), keys, match_nulls)
    return salted_join(df, table, *keys, match_nulls=match_nulls, counts=counts)


def salted_join(
    df: DataFrame,
    table: MaterializedTable,
    *keys: str,
    match_nulls: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with a shuffle, salting hot keys across all tasks.

    ``counts`` names a column of ``table`` with each key's frequency. If omitted, frequencies are
    estimated from a sample of ``df``. They only affect partitioning, never the join result. With
    ``match_nulls``, keys are compared using null-safe equality.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    if counts:
        frequencies = table.frame.selectExpr(
            f"{key_hash} AS digest", f"{counts} AS count"
        )
    else:
        sample_df = df.sample(SKEW_SAMPLE_FRACTION, seed=0)
        frequencies = checkpointed(
            sample_df.groupBy(expr(key_hash).alias("digest")).count()
        ).frame
    # Always salt null keys, which can be frequent regardless of the table's counts.
    hot_hashes = [
        "xxhash64(NULL)",
        *(f"{value}L" for value in _find_hot_key_hashes(frequencies, num_partitions)),
    ]
    num_salts = expr(
        f"if({key_hash} IN ({', '.join(hot_hashes)}), {SALTS_PER_PARTITION * num_partitions}, 1)"
    )

    # Use the input partition id as the salt: it separates even duplicate rows and, unlike a
    # random number, is deterministic across task retries.
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    salted_table = table.frame.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if fits_broadcast(df.sparkSession, table.size // num_partitions):
        # Each table partition fits in memory, so a hash join avoids sorting the large side.
        salted_table = salted_table.hint("shuffle_hash")
    return _left_join(salted_df, salted_table, [*keys, "_salt"], match_nulls).drop(
        "_salt"
    )


def prune_lookup_table(
    table: MaterializedTable, df: DataFrame, key: str
) -> MaterializedTable:
    """Filter a large lookup table to the keys in ``df``, if those keys can be broadcast.

    Joining a small batch then costs a table scan instead of a shuffle.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, table.size):
        return table
    distinct_keys = checkpointed(df.select(key).distinct())
    if not fits_broadcast(spark, distinct_keys.size):
        return table
    return checkpointed(
        table.frame.join(broadcast(distinct_keys.frame), key, "left_semi")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: MaterializedTable
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys``.

    When the keys are too large to broadcast, a Bloom filter of them can be broadcast instead. Only
    the possible matches then need to be shuffled for an exact join.
    """
    key_cols = keys.frame.columns
    num_words = keys.rows // KEYS_PER_WORD + 1
    while num_words and not fits_broadcast(df.sparkSession, num_words * 3 * WORD_BYTES):
        num_words = num_words * 9 // 10
    if not num_words:
        return df, df.limit(0)
    key_hash = xxhash64(
        *(col(name).cast(keys.frame.schema[name].dataType) for name in key_cols)
    )
    word_idx = pmod(shiftright(key_hash, 12), lit(num_words))
    first_pos, second_pos = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", expr("1L"), pos) for pos in (first_pos, second_pos)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = keys.frame.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(
        broadcast(checkpointed(bitmap).frame), word_idx == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return tuple(
        joined.where(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def is_skewed(df: DataFrame, key: str, limit: int) -> bool:
    """Estimate from a sample whether any key has more than ``limit`` rows."""
    sample_counts = df.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    return (
        sample_counts.agg(F.max("count")).first()[0] or 0
    ) > limit * SKEW_SAMPLE_FRACTION


def _find_hot_key_hashes(frequencies: DataFrame, num_partitions: int) -> list[int]:
    """Return the hashes of the most frequent keys whose count exceeds the mean partition size."""
    total, max_count = frequencies.agg(F.sum("count"), F.max("count")).first()
    rows_per_partition = max((total or 0) / num_partitions, 1)
    if (max_count or 0) <= rows_per_partition:
        return []
    hot_keys = frequencies.where(col("count") > rows_per_partition).orderBy(
        desc("count")
    )
    return [row.digest for row in hot_keys.take(MAX_SALTED_KEYS)]


def _left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, list(keys), "left")
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
