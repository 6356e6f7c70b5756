"""Jobs that split ratings into training and evaluation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import splitting
from halfstar.operators.features import MODELLING_COLUMNS
from halfstar.operators.sampling import stratified_sample
from halfstar.operators.splitting import (
    TUNING_SAMPLE_SPEC,
    VALIDATION_SEED,
    VALIDATION_SHARE,
    union_splits,
)
from halfstar.plans.inputs import load_holdout, get_or_create_split
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import RATING_COLUMNS, read_valid_messages, usable_ratings


def stratified_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with its stratum and a flag for the 10% holdout sample."""
    return stratified_sample(
        usable_ratings(spark, data_dir), VALIDATION_SHARE, VALIDATION_SEED
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid rating as 'train' or 'validation'.

    ``returned`` flags held-out rows moved back to the training set because it lacked their user
    or movie.
    """
    return (
        load_holdout(spark, data_dir)
        .labelled()
        .select(*RATING_COLUMNS, "side", "returned")
    )


def tuning_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each training row as 'tune_train', 'tune_test' or 'discarded'."""
    return (
        load_holdout(spark, data_dir, output_dir, TUNING_SAMPLE_SPEC)
        .for_tuning()
        .labelled()
    )


def split_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the rating distributions of the validation and tuning sets with the overall one."""
    holdout = load_holdout(spark, data_dir, output_dir, TUNING_SAMPLE_SPEC)
    tuning = holdout.for_tuning().labelled()
    return splitting.compute_split_balance(
        tuning.unionByName(union_splits(validation=holdout.validation))
    )


def warm_and_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feed message's cold-start status relative to the stored ratings log."""
    messages = read_valid_messages(spark, data_dir).select(
        "message_id", "user_id", "movie_id"
    )
    return splitting.with_cold_start_status(messages, usable_ratings(spark, data_dir))


def prepare_modelling_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the train and validation tables in ``modelling_tables``, and return their rows.

    Held-out rows with an unseen user or movie are moved back to the training set, so every
    validation row can be scored. Model jobs given the same ``output_dir`` reuse these tables.
    """
    split = get_or_create_split(spark, data_dir, resolve_output_dir(spark, output_dir))
    combined = union_splits(
        **{name: split.read(name).frame for name in ("train", "validation")}
    )
    return combined.select("side", *MODELLING_COLUMNS)
