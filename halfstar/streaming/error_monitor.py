"""Score incoming ratings with a pinned additive model to monitor its daily error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.calendar import utc_date
from halfstar.functions.metrics import squared_error
from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import with_time_features
from halfstar.sources import versions
from halfstar.sources.scratch import MaterializedTable
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.versions import Version
from halfstar.streaming import sinks
from halfstar.streaming.inbox import Inbox

_PREDICTIONS_SCHEMA = f"{SCHEMAS['rating_feed']}, pred double, n_unseen int"
_SUMS_SCHEMA = "utc_day date, n bigint, n_unseen bigint, errors double, squares double"


def start(
    spark: SparkSession,
    inbox: Inbox,
    model: AdditiveModel,
    years: MaterializedTable,
    folder: str,
) -> StreamingQuery:
    """Log one prediction per message and aggregate the errors by UTC arrival date.

    The prediction log and daily sums are published atomically, so they are always consistent. The
    first run pins the model and release ``years`` in ``folder``. Later runs use the pinned copies
    regardless of their arguments, so a log never mixes predictions from two models.
    """
    model, years = load_or_pin_model(model, years, f"{folder}/model")

    def write_batch(
        messages: DataFrame, version: Version, previous: Version | None
    ) -> None:
        scored = model.for_users_of(messages).score(with_time_features(messages, years))
        predictions = version.write(
            "predictions", scored.select(*messages.columns, "pred", "n_unseen")
        )
        increments = predictions.frame.select(
            utc_date(unix_seconds("arrived_at")).alias("utc_day"),
            lit(1).alias("n"),
            (col("n_unseen") > 0).cast("int").alias("n_unseen"),
            (col("pred") - col("rating")).alias("errors"),
            squared_error(col("pred")).alias("squares"),
        )
        sinks.update_running_sums(increments, "daily_sums", version, previous)

    sink = sinks.create_deduplicating_sink(spark, folder, write_batch)
    return inbox.start(inbox.deliveries(spark), sink, folder)


def load_or_pin_model(
    model: AdditiveModel, years: MaterializedTable, folder: str
) -> tuple[AdditiveModel, MaterializedTable]:
    """Load the model and release years from ``folder``, saving the given ones first if absent."""
    spark = years.frame.sparkSession
    version = versions.latest(spark, folder)
    if version is None:
        with versions.publish(spark, folder) as version:
            model.save(version)
            version.write("years", years.frame)
    return AdditiveModel.load(version), version.read("years")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily message counts (total and with unseen keys), mean error and RMSE."""
    return sinks.read_latest(spark, folder, "daily_sums", _SUMS_SCHEMA).selectExpr(
        "utc_day",
        "n",
        "n_unseen",
        "errors / n AS mean_error",
        "sqrt(squares / n) AS rmse",
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all processed messages with their predictions."""
    return sinks.read_appended(spark, folder, "predictions", _PREDICTIONS_SCHEMA)
