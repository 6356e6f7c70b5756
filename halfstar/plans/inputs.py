"""Loaders for the prepared inputs shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.features import (
    MODELLING_COLUMNS,
    TIME_COLUMNS,
    extract_release_years,
    with_time_features,
)
from halfstar.operators.sampling import SampleSpec
from halfstar.operators.splitting import Holdout, hold_out
from halfstar.sources.scratch import MaterializedTable
from halfstar.sources.stages import StageRunner
from halfstar.sources.tables import read_table, table_path, usable_ratings
from halfstar.sources.versions import Version


def load_release_years(spark: SparkSession, data_dir: str) -> MaterializedTable:
    """Load the release year of every movie in the catalogue."""
    return extract_release_years(read_table(spark, data_dir, "movies"))


def load_ratings_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings with their four time features."""
    return with_time_features(
        usable_ratings(spark, data_dir), load_release_years(spark, data_dir)
    )


def load_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: SampleSpec | None = None,
) -> Holdout:
    """Return the standard train/validation split, using the one in ``output_dir`` if given.

    ``tuning`` specifies the tuning split that will later be applied to the training set, if any.
    """
    if output_dir:
        return read_split(
            get_or_create_split(spark, data_dir, output_dir), without=TIME_COLUMNS
        )
    return hold_out(usable_ratings(spark, data_dir), tuning=tuning)


def load_holdout_with_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: SampleSpec | None = None,
) -> Holdout:
    """Return the same split as :func:`load_holdout`, with the four time features."""
    if output_dir:
        return read_split(get_or_create_split(spark, data_dir, output_dir))
    return hold_out(load_ratings_with_features(spark, data_dir), tuning=tuning)


def get_or_create_split(spark: SparkSession, data_dir: str, output_dir: str) -> Version:
    """Return the ``modelling_tables`` version for these inputs, creating it only if missing."""
    runner = StageRunner(
        spark, output_dir, *(table_path(data_dir, t) for t in ("ratings", "movies"))
    )
    return runner.run(
        "modelling_tables",
        lambda version: write_split(
            load_holdout_with_features(spark, data_dir), version
        ),
    )


def write_split(holdout: Holdout, version: Version) -> None:
    """Write 'train' and 'validation' with the seven modelling columns, plus timestamped copies.

    Downstream splits hash the timestamp to sample rows, and prediction outputs include it.
    """
    version.write_all(
        train=lambda: holdout.train.select(*MODELLING_COLUMNS),
        validation=lambda: holdout.validation.select(*MODELLING_COLUMNS),
        timed_train=lambda: holdout.labelled().where("side = 'train'").drop("side"),
        timed_validation=lambda: holdout.validation,
    )


def read_split(version: Version, without: Sequence[str] = ()) -> Holdout:
    """Read the split written by :func:`write_split`, dropping the columns in ``without``."""
    train, validation = (
        version.read(name).frame for name in ("timed_train", "timed_validation")
    )
    splits = train.where("NOT returned"), train.where("returned"), validation
    return Holdout(*(df.drop("returned", *without) for df in splits))
