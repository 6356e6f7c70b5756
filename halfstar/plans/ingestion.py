"""Ingest the archive's text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import lookup
from halfstar.session import run_concurrently
from halfstar.sources import archive
from halfstar.sources.archive import MOVIES_FILE, RATINGS_FILE
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.stages import StageRunner
from halfstar.sources.tables import RATING_COLUMNS, read_table, table_path
from halfstar.sources.versions import Version, publish


def write_ingested(input_dir: str, version: Version) -> DataFrame:
    """Write the 'movies', 'ratings' and 'quarantine' tables, and return the ratings with titles.

    Each line of the ratings file goes to 'ratings' if it is valid, and to 'quarantine' otherwise.
    """
    spark = version.spark
    rating_lines = archive.read_rating_file(spark, f"{input_dir}/{RATINGS_FILE}")
    movie_lines = archive.read_movie_file(spark, f"{input_dir}/{MOVIES_FILE}")

    def write_valid() -> DataFrame:
        movies = version.write("movies", archive.catalogue(movie_lines))
        enriched = lookup(
            archive.select_valid_ratings(rating_lines), movies, "movie_id"
        )
        return version.write(
            "ratings", enriched.select(*RATING_COLUMNS, "title", "genres")
        ).frame

    def write_invalid() -> None:
        invalid_ratings = archive.select_invalid_rating_lines(rating_lines)
        version.write(
            "quarantine",
            invalid_ratings.union(archive.select_invalid_movie_lines(movie_lines)),
        )

    return run_concurrently(spark, write_valid, write_invalid)[0]


def ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the archive in ``input_dir`` as ``ingested``, replacing any earlier run's output."""
    with publish(spark, f"{output_dir}/ingested") as version:
        return write_ingested(input_dir, version)


def unpack_archive(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Rebuild the archive's text files from the raw line tables and return their directory."""

    def write_files(version: Version) -> None:
        # Line order only matters for the catalogue, where later lines override earlier ones.
        ratings = read_table(spark, data_dir, "rating_lines")
        movies = read_table(spark, data_dir, "movie_lines").sort("line_no")
        run_concurrently(
            spark,
            lambda: archive.write_lines(ratings, version.table_path(RATINGS_FILE)),
            lambda: archive.write_lines(movies, version.table_path(MOVIES_FILE)),
        )

    input_paths = (
        table_path(data_dir, name) for name in ("rating_lines", "movie_lines")
    )
    return StageRunner(spark, output_dir, *input_paths).run("archive", write_files).path


def ingest_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ``rating_lines`` and ``movie_lines``, and return the ratings with titles."""
    output_dir = resolve_output_dir(spark, output_dir)
    return ingest(spark, unpack_archive(spark, data_dir, output_dir), output_dir)
