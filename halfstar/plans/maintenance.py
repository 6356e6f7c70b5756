"""Jobs that update stored tables and models. Each is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from halfstar.functions.scale import is_valid_rating_row
from halfstar.models import additive
from halfstar.operators import merging
from halfstar.operators.features import with_time_features
from halfstar.operators.quality import find_unusable_rows
from halfstar.plans.effects import MODEL_FOLDER, load_or_fit_model
from halfstar.plans.inputs import load_release_years
from halfstar.session import run_concurrently
from halfstar.sources import archive, monthly_table, versions
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.scratch import resolve_output_dir, staged
from halfstar.sources.stages import StageRunner
from halfstar.sources.tables import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    read_table,
    table_path,
    read_valid_messages,
    usable_ratings,
)
from halfstar.sources.versions import Version


def merge_feed(feed: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert a feed into the current ratings table and return every row with its merge outcome.

    Only user-movie pairs present in the feed are written. Invalid messages go to the new
    version's 'quarantine' table.
    """
    changes = merging.compute_rating_changes(
        table.read(), feed.where(is_valid_rating_row())
    )
    with versions.publish(table.spark, table.folder) as version:
        run_concurrently(
            table.spark,
            lambda: table.write(changes, version),
            lambda: version.write("quarantine", find_unusable_rows(feed).distinct()),
        )
    is_current_revision = col("revision") == table.revision()
    outcome = (
        when(is_current_revision, col("outcome"))
        .otherwise("untouched")
        .alias("outcome")
    )
    return table.read().select(*RATING_COLUMNS, outcome)


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings`` and return each rating with its merge outcome.

    The table holds the latest rating per user and movie. The first run initializes it from the
    ratings log.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/current_ratings",
        USER_MOVIE_KEY,
    )
    if table.revision() is None:
        initial_ratings = merging.current_ratings(usable_ratings(spark, data_dir))
        with versions.publish(spark, table.folder) as version:
            table.write(initial_ratings.withColumn("outcome", lit("inserted")), version)
    return merge_feed(read_table(spark, data_dir, "rating_feed"), table)


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new movie file into ``catalogue`` and return the changes per movie.

    The first file is merged into ``movies``, and each later one into the published catalogue.
    ``n_affected`` counts the ratings whose time features must be recomputed. Each file is merged
    only once, but the counts are recomputed from the current ratings on every run.
    """

    def write_merged_catalogue(version: Version) -> None:
        previous_catalogues = (
            previous.read("catalogue").frame for previous in version.earlier()
        )
        existing = next(previous_catalogues, read_table(spark, data_dir, "movies"))
        lines = archive.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
        version.write(
            "catalogue", merging.merge_catalogue(existing, archive.catalogue(lines))
        )

    runner = StageRunner(
        spark,
        resolve_output_dir(spark, output_dir),
        table_path(data_dir, "movie_lines"),
    )
    merged = runner.run("catalogue", write_merged_catalogue).read("catalogue").frame
    return merging.with_affected_ratings(merged, usable_ratings(spark, data_dir))


def modelling_table_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed to ``modelling_by_month``, and return each month's rows and means.

    The table is built from the log on first use. A late message goes to the month of its rating.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/modelling_by_month"
    release_years = load_release_years(spark, data_dir)
    if not monthly_table.exists(spark, path):
        monthly_table.create(
            with_time_features(usable_ratings(spark, data_dir), release_years), path
        )
    monthly_table.append(
        with_time_features(read_valid_messages(spark, data_dir), release_years), path
    )
    return (
        monthly_table.read(spark, path)
        .groupBy(*monthly_table.MONTH_PARTITION_COLUMNS)
        .agg(
            count_if(col("message_id").isNull()).alias("n_before"),
            count("message_id").alias("n_added"),
            count("*").alias("n_after"),
            avg("rating").alias("mean_rating"),
            avg("years_lapsed").alias("mean_years_lapsed"),
        )
    )


def bias_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the stored additive model on the ratings log and feed; return old and new effects.

    The initial model is fitted on the log alone. New ratings shift the global mean and therefore
    every effect, so only a full refit is exact. If the inputs are unchanged, a rerun skips the
    refit and returns the same comparison.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    load_or_fit_model(spark, data_dir, output_dir)

    def refit(version: Version) -> None:
        new_ratings = staged(
            read_valid_messages(spark, data_dir).select(*RATING_COLUMNS)
        ).frame
        ratings = usable_ratings(spark, data_dir).union(new_ratings)
        additive.fit(
            with_time_features(ratings, load_release_years(spark, data_dir))
        ).save(version)

    input_paths = (
        table_path(data_dir, name) for name in ("ratings", "rating_feed", "movies")
    )
    latest = StageRunner(spark, output_dir, *input_paths).run(MODEL_FOLDER, refit)
    return additive.compare_effects(
        next(latest.earlier()).read("effects").frame, latest.read("effects").frame
    )
