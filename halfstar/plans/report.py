"""Build the data for every table and chart in the analysis report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_divide

from halfstar.models.additive import AdditiveModel
from halfstar.operators import profiling
from halfstar.operators.features import MODELLING_COLUMNS
from halfstar.plans.analysis import AnalysisOutputs, analyse
from halfstar.plans.chart_data import fit_id_trends, fit_time_trends
from halfstar.plans.ingestion import unpack_archive
from halfstar.plans.inputs import read_split
from halfstar.plans.settings import STANDARD, Settings
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.versions import Version

# The report's tables in reading order, as (stage, table name, description).
CONTENTS = (
    ("report", "set_aside_lines", "Invalid lines of the archive, by reason"),
    (
        "report",
        "column_guide",
        "The train table's columns, their types and their meaning",
    ),
    ("report", "first_rows", "The first rows of the train table"),
    ("profile", "figures", "Size, summaries and correlations of the train table"),
    ("profile", "movie_popularity_histogram", "Movies by their number of ratings"),
    ("profile", "user_activity_histogram", "Users by their number of ratings"),
    ("profile", "rating_histogram", "How often each number of stars is given"),
    ("profile", "rating_density_by_month", "Ratings in each calendar month"),
    (
        "profile",
        "rating_year_histogram",
        "Ratings by the year in which they were given",
    ),
    ("profile", "release_year_density_share", "Ratings by the movie's release year"),
    ("profile", "years_lapsed_density_share", "Ratings by the movie's age"),
    ("additive_models", "unshrunk", "The mean and the six effects without shrinkage"),
    (
        "report",
        "id_effect_trends",
        "Trends of the movie and user effects over their ids",
    ),
    ("report", "time_effect_trends", "Trends of the four time effects"),
    ("tuning", "penalty_curve", "The tuning error of each penalty"),
    ("additive_models", "tuned", "The mean and the six effects with the tuned penalty"),
    (
        "report",
        "step_gains",
        "By how much each model lowers the error of the one before it",
    ),
    ("ranking", "ranking", "The nine models by validation error, worst first"),
)


def report(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Write the report tables for the archive in ``input_dir`` and return the table of contents.

    Runs :func:`~halfstar.plans.analysis.analyse` and reuses completed stages, so all results
    come from the same split and fitted models.
    """
    analysis = analyse(spark, input_dir, output_dir, settings)
    return (
        analysis.stages.run("report", partial(_write_report, analysis))
        .read("contents")
        .frame
    )


def _write_report(analysis: AnalysisOutputs, version: Version) -> None:
    train = read_split(analysis.modelling_tables).train
    model = AdditiveModel.load(analysis.additive_models, "unshrunk")
    quarantine = analysis.ingested.read("quarantine").frame
    version.write_all(
        set_aside_lines=lambda: quarantine.groupBy("reason").agg(count("*").alias("n")),
        column_guide=lambda: profiling.describe_schema(train),
        first_rows=lambda: profiling.preview(train).select("place", *MODELLING_COLUMNS),
        id_effect_trends=lambda: fit_id_trends(model),
        time_effect_trends=lambda: fit_time_trends(model),
        step_gains=lambda: _compute_step_gains(analysis.ranking.read("ranking").frame),
    )
    entries = []
    for table_no, (stage, name, description) in enumerate(CONTENTS, 1):
        stage_version = version if stage == "report" else getattr(analysis, stage)
        relative_path = "/".join(stage_version.table_path(name).split("/")[-3:])
        entries.append(
            (
                table_no,
                name,
                description,
                stage_version.tables[name]["rows"],
                relative_path,
            )
        )
    schema = (
        "table_no int, table_name string, shows string, n_rows bigint, folder string"
    )
    version.write("contents", create_literal_df(version.spark, entries, schema))


def _compute_step_gains(ranking: DataFrame) -> DataFrame:
    previous_step = ranking.selectExpr("step + 1 AS step", "rmse_scored AS rmse_before")
    reduction_pct = 100 * (1 - try_divide("rmse_scored", "rmse_before"))
    return ranking.join(previous_step, "step").select(
        "step",
        "model",
        "rmse_before",
        "rmse_scored",
        reduction_pct.alias("rmse_drop_percent"),
    )


def analysis_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report tables for the archive in ``rating_lines`` and ``movie_lines``."""
    output_dir = resolve_output_dir(spark, output_dir)
    return report(spark, unpack_archive(spark, data_dir, output_dir), output_dir)
