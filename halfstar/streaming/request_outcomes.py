"""Join each served prediction to the rating that the user subsequently gave.

Requests and messages are separate streams, and either can lag the other indefinitely, so both are
stored in tables range-partitioned by user. Each batch looks up only the stored requests that its
messages could match, and only the stored messages that could match those or its new requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, struct
from pyspark.sql.streaming import StreamingQuery

from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import with_time_features
from halfstar.operators.timelines import with_next_event
from halfstar.session import run_concurrently
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.scratch import MaterializedTable, checkpointed
from halfstar.sources.tables import USER_MOVIE_KEY
from halfstar.sources.versions import Version
from halfstar.streaming.error_monitor import load_or_pin_model
from halfstar.streaming.inbox import Inbox
from halfstar.streaming.sinks import IdempotentBatchSink

_SCHEMA = (
    "request_id bigint, pred double, message_id bigint, rating double, wait_seconds bigint, "
    "pred_error double"
)


def start(
    spark: SparkSession,
    inbox: Inbox,
    request_inbox: Inbox,
    model: AdditiveModel,
    years: MaterializedTable,
    folder: str,
) -> StreamingQuery:
    """Score each request and join it to the user's first rating of that movie at or after it.

    Timestamp ties go to the highest message ID. A late message replaces a stored outcome if it
    sorts earlier, and redeliveries have no effect. The first run pins the model permanently.
    """
    model, years = load_or_pin_model(model, years, f"{folder}/model")
    requests_table = _served_requests_table(spark, folder)
    messages_table = KeyedTable(
        spark, folder, ["message_id"], "messages", ranged_by="user_id"
    )

    def upsert_outcomes(
        batch: DataFrame, version: Version, previous: Version | None
    ) -> None:
        deduplicated = checkpointed(batch.distinct()).frame
        requests, messages = (
            deduplicated.where(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*")
            for struct_col in deduplicated.columns
        )
        scored = model.for_users_of(requests).score(with_time_features(requests, years))
        # Partition anonymous requests by request ID to avoid skewing a single range.
        partition_key = coalesce("user_id", "request_id").alias("owner")
        requests_to_match = scored.select(*requests.columns, "pred", partition_key)
        candidates = messages
        if previous:
            stored_requests = requests_table.rows_of(
                messages.selectExpr("user_id AS owner", *USER_MOVIE_KEY), previous
            )
            combined_requests = requests_to_match.unionByName(
                stored_requests.drop("outcome")
            ).dropDuplicates(["request_id"])
            requests_to_match = checkpointed(combined_requests).frame
            stored_messages = messages_table.rows_of(
                requests_to_match.select(*USER_MOVIE_KEY).dropna(), previous
            )
            candidates = messages.unionByName(stored_messages)
        matched = with_next_event(
            requests_to_match,
            candidates,
            USER_MOVIE_KEY,
            bitwise_not("message_id"),
            "outcome",
        )
        run_concurrently(
            spark,
            lambda: requests_table.write(matched, version, previous),
            lambda: messages_table.write(messages, version, previous),
        )

    request_stream = request_inbox.requests(spark).select(struct("*").alias("request"))
    message_stream = (
        inbox.deliveries(spark).drop("arrived_at").select(struct("*").alias("message"))
    )
    combined_stream = request_stream.unionByName(
        message_stream, allowMissingColumns=True
    )
    return inbox.start(
        combined_stream, IdempotentBatchSink(spark, folder, upsert_outcomes), folder
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return all requests with their predictions and outcome columns (null if unmatched)."""
    requests_table = _served_requests_table(spark, folder)
    if requests_table.revision() is None:
        return spark.createDataFrame([], _SCHEMA)
    return requests_table.read().selectExpr(
        *("request_id", "pred", "outcome.message_id", "outcome.rating"),
        "outcome.ts - ts AS wait_seconds",
        "pred - outcome.rating AS pred_error",
    )


def _served_requests_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["request_id"], "requests", ranged_by="owner")
