"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Hashes are counted first, so only texts that share a hash are compared. The comparison is an
aggregation keyed on the content bytes, so map-side partial aggregation reduces any number of
duplicates to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, min_by, struct, unhex

from halfstar.llm.columns import document_id, whole_text
from halfstar.operators.lookup import lookup
from halfstar.sources.scratch import MaterializedTable, staged


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions can be crafted but only affect performance here."""
    return unhex(md5(content))


@dataclass(frozen=True)
class DedupCriteria:
    """Defines which documents are duplicates and which one to keep.

    Documents with equal ``content`` are duplicates. The one with the lowest ``rank`` is kept, with
    ties broken by the smallest id, nulls last.
    """

    content: Column = field(default_factory=whole_text)
    rank: Column = field(default_factory=lambda: lit(0))
    digest: Callable[[Column], Column] = md5_bytes


def duplicate_groups(
    documents: DataFrame,
    criteria: DedupCriteria | None = None,
    **extra_columns: Callable[[Column], Column],
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the kept row's id), ``group_size`` and ``kept``.

    Each entry in ``extra_columns`` adds a column computed from the compared content. Null and empty
    texts are equal, and long texts are compared in full. Repeated rows each count toward
    ``group_size`` and all get the same result. Empty input gives empty output, and other columns
    are ignored regardless of their names.
    """
    keyed = _add_dedup_keys(documents, criteria or DedupCriteria())
    extra_exprs = [
        func(col("content")).alias(name) for name, func in extra_columns.items()
    ]
    output_struct = struct(col("order.doc_id"), *extra_exprs).alias("reported")
    rows = staged(keyed.select("digest", "order", output_struct)).frame

    duplicate_digests = _find_duplicate_digests(rows)
    groups = staged(
        _aggregate_by_content(_filter_to_digests(keyed, duplicate_digests)).drop(
            "content"
        )
    )
    if groups.rows == duplicate_digests.rows:
        return _flag_kept_rows(
            lookup(rows, groups, "digest", counts="group_size"), *extra_columns
        )

    # Some digests collide. Join their rows to groups on the content bytes as well as the digest.
    collisions = _find_duplicate_digests(groups.frame)
    non_colliding_groups = staged(_exclude_digests(groups.frame, collisions))
    non_colliding = lookup(
        _exclude_digests(rows, collisions),
        non_colliding_groups,
        "digest",
        counts="group_size",
    )
    colliding = _filter_to_digests(keyed, collisions).select(
        "digest", "content", "order", output_struct
    )
    resolved = lookup(
        colliding,
        staged(_aggregate_by_content(colliding)),
        "digest",
        "content",
        counts="group_size",
    )
    return _flag_kept_rows(
        non_colliding.unionByName(resolved.drop("content")), *extra_columns
    )


def drop_duplicates(
    documents: DataFrame, criteria: DedupCriteria | None = None
) -> DataFrame:
    """Return one row per duplicate group, with all columns. Repeated rows are also deduplicated."""
    criteria = criteria or DedupCriteria()
    rows = _add_dedup_keys(documents, criteria).select("digest", "row")
    duplicate_digests = _find_duplicate_digests(rows)
    # Recompute the content for the few candidates so that the join never carries a text twice.
    candidates = _add_dedup_keys(
        _filter_to_digests(rows, duplicate_digests).select("row.*"), criteria
    )
    deduplicated = _aggregate_by_content(
        candidates, min_by("row", "order").alias("row")
    )
    return (
        _exclude_digests(rows, duplicate_digests)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _add_dedup_keys(documents: DataFrame, criteria: DedupCriteria) -> DataFrame:
    has_null_id = col("doc_id").isNull().alias("anonymous")
    # A non-nullable join key avoids an inferred not-null filter that would hash every text again.
    digest = coalesce(criteria.digest(col("content")), lit(b""))
    return documents.select(
        struct("*").alias("row"),
        coalesce(criteria.content, lit("")).cast("binary").alias("content"),
        struct(criteria.rank.alias("rank"), has_null_id, document_id()).alias("order"),
    ).withColumn("digest", digest)


def _find_duplicate_digests(rows: DataFrame) -> MaterializedTable:
    return staged(rows.groupBy("digest").agg(count("*").alias("n")).where("n > 1"))


def _filter_to_digests(rows: DataFrame, digests: MaterializedTable) -> DataFrame:
    return lookup(rows, digests, "digest", counts="n").where("n IS NOT NULL").drop("n")


def _exclude_digests(rows: DataFrame, digests: MaterializedTable) -> DataFrame:
    return lookup(rows, digests, "digest", counts="n").where("n IS NULL").drop("n")


def _aggregate_by_content(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per distinct digest and content."""
    return rows.groupBy("digest", "content").agg(
        F.min("order").alias("first"), count("*").alias("group_size"), *aggregates
    )


def _flag_kept_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    kept_order = coalesce("first", "order")
    return rows.select(
        "reported.doc_id",
        kept_order["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        kept_order.eqNullSafe(col("order")).alias("kept"),
        *(col("reported")[name].alias(name) for name in extra_columns),
    )
