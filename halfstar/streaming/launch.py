"""Launch streams by name with the stored tables and models they depend on."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.features import extract_release_years
from halfstar.plans.effects import load_or_fit_model
from halfstar.plans.inputs import load_release_years
from halfstar.sources import archive
from halfstar.sources.tables import read_table, usable_ratings
from halfstar.streaming import (
    daily_ratings,
    error_monitor,
    latest_ratings,
    line_ingest,
    live_effects,
    request_outcomes,
    retraining,
)

# Each module exposes ``start(spark, inbox, ..., folder)`` and ``read(spark, folder)``.
STREAMS = {
    "line_ingest": line_ingest,
    "latest_ratings": latest_ratings,
    "daily_ratings": daily_ratings,
    "live_effects": live_effects,
    "error_monitor": error_monitor,
    "request_outcomes": request_outcomes,
    "retraining": retraining,
}


def prepare_stream(
    spark: SparkSession, stream_name: str, data_dir: str, output_dir: str
) -> Callable[..., StreamingQuery]:
    """Load a stream's dependencies and return a function that starts it on a landing zone.

    ``request_outcomes`` takes a second landing zone for score requests. The stream writes to
    ``<output_dir>/<stream_name>``.
    """
    start_stream = partial(
        STREAMS[stream_name].start, spark, folder=f"{output_dir}/{stream_name}"
    )
    if stream_name == "line_ingest":
        parsed_movies = archive.parse_movie_lines(
            read_table(spark, data_dir, "movie_lines")
        )
        return partial(
            start_stream, years=extract_release_years(archive.catalogue(parsed_movies))
        )
    if stream_name in ("error_monitor", "request_outcomes"):
        model = load_or_fit_model(spark, data_dir, output_dir)
        return partial(
            start_stream, model=model, years=load_release_years(spark, data_dir)
        )
    if stream_name in ("live_effects", "retraining"):
        return partial(start_stream, log=usable_ratings(spark, data_dir))
    return start_stream
