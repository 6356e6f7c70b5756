"""Retrain the factor model as ratings arrive, so it can score new users and movies.

Each batch is stored and its new users and movies are folded in immediately, without scanning the
rating log. Retraining does scan the full log, and happens after a fixed number of batches and at
the end of each run. It warm-starts from the current movie vectors, so it needs only a few passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from halfstar.models import factors
from halfstar.models.factors import FactorModel
from halfstar.sources import versions
from halfstar.sources.versions import Version
from halfstar.streaming import sinks
from halfstar.streaming.inbox import Inbox

BATCHES_PER_RETRAINING = 60
RETRAINING_PASSES = 4

_COLUMNS = ("user_id", "movie_id", "rating")
_SCHEMA = "user_id bigint, movie_id bigint, rating double, version int"


def start(
    spark: SparkSession,
    inbox: Inbox,
    log: DataFrame,
    folder: str,
    batches_per_retraining: int = BATCHES_PER_RETRAINING,
) -> StreamingQuery:
    """Store incoming messages and update the model. The first run fits a model to ``log``.

    Once the returned query has been stopped or awaited, the model has been retrained on all
    messages. If a run ends any other way, :func:`retrain_on_pending_messages` or the next run
    retrains it.
    """
    updater = _ModelUpdater(log, folder)
    sink = sinks.create_deduplicating_sink(spark, folder, _store_messages)
    updater.retrain(sink.newest)
    is_single_batch_run = not (inbox.interval or inbox.files_per_batch)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        sink(messages, batch_id)
        if (
            is_single_batch_run
            or batch_id - updater.model.notes["batch"] >= batches_per_retraining
        ):
            updater.retrain(sink.newest)
        else:
            updater.fold_in(sink.newest)

    query = inbox.start(inbox.deliveries(spark), process_batch, folder)
    return _QueryWithCompletionHook(query, lambda: updater.retrain(sink.newest))


def retrain_on_pending_messages(log: DataFrame, folder: str) -> None:
    """Retrain on the messages stored by a stopped stream, unless the model is up to date."""
    _ModelUpdater(log, folder).retrain(versions.latest(log.sparkSession, folder))


def _store_messages(
    messages: DataFrame, version: Version, previous: Version | None
) -> None:
    versioned_messages = messages.select(
        *_COLUMNS, lit(version.number).alias("version")
    )
    stored = version.write("messages", versioned_messages)
    version.notes["messages"] = stored.rows + (
        previous.notes["messages"] if previous else 0
    )


class _ModelUpdater:
    """Updates the model through a given stored batch. Updates are idempotent."""

    def __init__(self, log: DataFrame, folder: str) -> None:
        self._spark = log.sparkSession
        self._log = log.select(*_COLUMNS)
        self._folder = folder
        self.newcomers = versions.latest(self._spark, f"{folder}/newcomers")
        self.model = versions.latest(self._spark, f"{folder}/factor_model")
        if self.model is None:
            self._replace(factors.fit(log), batch=-1, messages=0, through=0)

    def retrain(self, batch: Version | None) -> None:
        """Replace the model with one retrained on the rating log and all stored messages."""
        if _has_new_messages(batch, self.model):
            current_model = FactorModel.load(self.model)
            ratings = self._log.union(
                sinks.read_appended_up_to(batch, "messages").select(*_COLUMNS)
            )
            retrained_model = factors.fit(
                ratings,
                replace(current_model.settings, passes=RETRAINING_PASSES),
                start=current_model,
            )
            progress = {key: batch.notes[key] for key in ("batch", "messages")}
            self._replace(retrained_model, through=batch.number, **progress)

    def fold_in(self, batch: Version) -> None:
        """Publish vectors for users and movies first seen since the last retraining."""
        if _has_new_messages(batch, self.model) and _has_new_messages(
            batch, self.newcomers
        ):
            pending_messages = sinks.read_appended_up_to(
                batch, "messages", after=self.model.notes["through"]
            )
            users, movies = FactorModel.load(self.model).newcomers(pending_messages)
            notes = {"model": self.model.number, "messages": batch.notes["messages"]}
            folder = f"{self._folder}/newcomers"
            with versions.publish(
                self._spark, folder, self.newcomers, **notes
            ) as version:
                version.write_all(users=lambda: users, movies=lambda: movies)
            self.newcomers = version

    def _replace(self, model: FactorModel, **notes: int) -> None:
        folder = f"{self._folder}/factor_model"
        with versions.publish(self._spark, folder, self.model, **notes) as version:
            model.save(version)
        self.model = version


def _has_new_messages(batch: Version | None, model_version: Version | None) -> bool:
    received_count, processed_count = (
        version.notes["messages"] if version else 0
        for version in (batch, model_version)
    )
    return received_count > processed_count


class _QueryWithCompletionHook(StreamingQuery):
    """A streaming query that runs a callback after it terminates without an error."""

    def __init__(self, query: StreamingQuery, on_complete: Callable[[], None]) -> None:
        vars(self).update(vars(query))
        self._finish = on_complete

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if timeout is None or terminated:
            self._finish()
        return terminated

    def stop(self) -> None:
        super().stop()
        if self.exception() is None:
            self._finish()


def load_current_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the latest retrained model, including users and movies folded in since."""
    return _add_folded_in_vectors(
        versions.get_current_version(spark, f"{folder}/factor_model"), folder
    )


def _add_folded_in_vectors(model_version: Version, folder: str) -> FactorModel:
    model = FactorModel.load(model_version)
    fold_in_version = versions.latest(model_version.spark, f"{folder}/newcomers")
    if (
        fold_in_version is None
        or fold_in_version.notes["model"] != model_version.number
    ):
        return model
    users = fold_in_version.read("users")
    movies = fold_in_version.read("movies")
    return replace(
        model, users=model.users.union(users), movies=model.movies.union(movies)
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current vectors with their total (``n``) and feed (``n_fresh``) rating counts."""
    model_version = versions.get_current_version(spark, f"{folder}/factor_model")
    messages = sinks.read_appended(spark, folder, "messages", _SCHEMA)
    ids = messages.selectExpr("version", "user_id AS user", "movie_id AS movie")
    counts = (
        ids.unpivot("version", None, "kind", "id")
        .groupBy("kind", "id")
        .agg(
            count("*").alias("n_fresh"),
            count_if(col("version") > model_version.notes["through"]).alias("n_since"),
        )
    )
    vectors = _add_folded_in_vectors(model_version, folder).vectors()
    with_counts = vectors.join(counts, ["kind", "id"], "left").fillna(
        0, ["n_fresh", "n_since"]
    )
    return with_counts.selectExpr(
        "kind", "id", "n + n_since AS n", "n_fresh", "factors"
    )
