"""End-to-end pipeline from the archive's text files to a persisted ranking of nine models.

Each stage reads the persisted output of upstream stages. Rerunning with the same directories
resumes from the unfinished stages; changing the input files or settings restarts the analysis.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import tuning
from halfstar.models.factors import FactorModel
from halfstar.operators.features import extract_release_years, with_time_features
from halfstar.plans.comparison import additive_errors, fit_additive_pair, rank_models
from halfstar.plans.ingestion import unpack_archive, write_ingested
from halfstar.plans.inputs import read_split, write_split
from halfstar.plans.settings import STANDARD, Settings
from halfstar.plans.training_profile import write_profile
from halfstar.session import run_concurrently
from halfstar.sources.archive import MOVIES_FILE, RATINGS_FILE
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.stages import StageRunner
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.versions import Version


@dataclass(frozen=True)
class AnalysisOutputs:
    """The persisted output of each stage of a completed analysis."""

    stages: StageRunner
    ingested: Version
    modelling_tables: Version
    profile: Version
    tuning: Version
    additive_models: Version
    factor_model: Version
    ranking: Version


def analyse(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = STANDARD
) -> AnalysisOutputs:
    """Run or resume the analysis of the archive in ``input_dir``."""
    input_paths = f"{input_dir}/{RATINGS_FILE}", f"{input_dir}/{MOVIES_FILE}"
    ingestion_runner = StageRunner(spark, output_dir, *input_paths)
    ingested = ingestion_runner.run("ingested", partial(write_ingested, input_dir))
    stages = StageRunner(spark, output_dir, *input_paths, **settings.notes())
    tables = stages.run("modelling_tables", partial(_write_split, ingested, settings))
    train = tables.read("train").frame

    def tune_and_fit() -> tuple[Version, Version]:
        tuned = stages.run("tuning", partial(_write_tuning, tables, settings))
        return tuned, stages.run(
            "additive_models", partial(_write_additive, tables, tuned)
        )

    profile, (tuned, effects), vectors = run_concurrently(
        spark,
        lambda: stages.run("profile", partial(write_profile, train)),
        tune_and_fit,
        lambda: stages.run(
            "factor_model", lambda version: settings.factorise(train).save(version)
        ),
    )
    ranking = stages.run("ranking", partial(_write_ranking, tables, effects, vectors))
    return AnalysisOutputs(
        stages, ingested, tables, profile, tuned, effects, vectors, ranking
    )


def _write_split(ingested: Version, settings: Settings, version: Version) -> None:
    ratings = ingested.read("ratings").frame.select(*RATING_COLUMNS)
    release_years = extract_release_years(ingested.read("movies").frame)
    write_split(settings.hold_out(with_time_features(ratings, release_years)), version)


def _write_tuning(tables: Version, settings: Settings, version: Version) -> None:
    curve = version.write(
        "penalty_curve", settings.penalty_curve(read_split(tables).train)
    )
    version.notes["penalty"] = tuning.best_penalty(curve.frame)


def _write_additive(tables: Version, tuned: Version, version: Version) -> None:
    models = fit_additive_pair(tables.read("train").frame, tuned.notes["penalty"])
    run_concurrently(
        version.spark,
        lambda: models.only(0).save(version, "unshrunk"),
        lambda: models.only(1).save(version, "tuned"),
        lambda: version.write(
            "errors", additive_errors(models, tables.read("validation").frame)
        ),
    )


def _write_ranking(
    tables: Version, effects: Version, vectors: Version, version: Version
) -> None:
    errors = effects.read("errors").frame
    penalty = effects.notes["tuned"]["penalty"]
    validation = tables.read("validation").frame
    version.write(
        "ranking", rank_models(errors, penalty, FactorModel.load(vectors), validation)
    )


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the archive in ``rating_lines`` and ``movie_lines`` and return the model ranking."""
    output_dir = resolve_output_dir(spark, output_dir)
    analysis = analyse(spark, unpack_archive(spark, data_dir, output_dir), output_dir)
    return analysis.ranking.read("ranking").frame.select(
        "step",
        "model",
        "lam",
        "n_train",
        "n",
        "n_missing",
        "rmse_scored",
        "exact_rmse",
        "place",
    )
