"""Ingest incoming rating text files into rows ready for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.features import with_time_features
from halfstar.sources import archive
from halfstar.sources.scratch import MaterializedTable
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.versions import Version
from halfstar.streaming import sinks
from halfstar.streaming.inbox import Inbox

_RATINGS_SCHEMA = f"{SCHEMAS['ratings']}, month_rating int, year_release int, year_rating int, years_lapsed int"
_QUARANTINE_SCHEMA = "source_file string, raw_line string, reason string"


def start(
    spark: SparkSession, inbox: Inbox, years: MaterializedTable, folder: str
) -> StreamingQuery:
    """Append valid lines to the ratings table in ``folder`` and quarantine invalid lines.

    Each batch is published to both tables atomically. ``years`` holds the movie release years.
    """

    def write_batch(
        lines: DataFrame, version: Version, _previous: Version | None
    ) -> None:
        parsed = archive.parse_rating_lines(lines)
        version.write_all(
            ratings=lambda: with_time_features(
                archive.select_valid_ratings(parsed), years
            ),
            quarantine=lambda: archive.select_invalid_rating_lines(parsed),
        )

    return inbox.start(
        inbox.lines(spark),
        sinks.IdempotentBatchSink(spark, folder, write_batch),
        folder,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested ratings with their time features."""
    return sinks.read_appended(spark, folder, "ratings", _RATINGS_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return all quarantined lines with their source file and rejection reason."""
    return sinks.read_appended(spark, folder, "quarantine", _QUARANTINE_SCHEMA)
