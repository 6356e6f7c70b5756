"""Train, validation and tuning splits with no cold-start users or movies in the evaluation sets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from halfstar.operators.lookup import lookup
from halfstar.operators.sampling import (
    NEXT_DRAW,
    SampleSpec,
    StagedSample,
    parse_hex_prefix,
    sample_and_stage_next,
    stratified_sample,
    ticket,
)
from halfstar.session import map_concurrently
from halfstar.sources.scratch import MaterializedTable, checkpointed, staged
from halfstar.sources.tables import USER_MOVIE_KEY

# Default holdout fraction and seed for each split.
VALIDATION_SHARE = Fraction(1, 10)
VALIDATION_SEED = 1
TUNING_SHARE = Fraction(1, 5)
TUNING_SEED = 820
TUNING_SAMPLE_SPEC = SampleSpec(TUNING_SHARE, TUNING_SEED)


@dataclass(frozen=True)
class Holdout:
    """Rows never held out, cold-start rows ``returned`` to train, and the validation rows."""

    kept: DataFrame
    returned: DataFrame
    validation: DataFrame
    ticketed_train: StagedSample | None = None

    @property
    def train(self) -> DataFrame:
        """All rows outside the validation set."""
        return self.kept.unionByName(self.returned)

    def labelled(self) -> DataFrame:
        """Return all rows with their split name in ``side`` and a ``returned`` flag."""
        not_returned = lit(False).alias("returned")
        returned = lit(True).alias("returned")
        return union_splits(
            train=self.kept.select("*", not_returned).unionByName(
                self.returned.select("*", returned)
            ),
            validation=self.validation.select("*", not_returned),
        )

    def for_tuning(self, spec: SampleSpec = TUNING_SAMPLE_SPEC) -> TuningSplit:
        """Split the training set, reusing the staged rows if :func:`hold_out` got this spec."""
        if self.ticketed_train and self.ticketed_train.lottery == spec:
            return TuningSplit(*_split_held_rows(self.ticketed_train.sample()))
        return split_for_tuning(self.train, spec.share, spec.seed)


@dataclass(frozen=True)
class TuningSplit:
    """Train and test sets for hyperparameter tuning, plus the discarded cold-start rows."""

    train: DataFrame
    test: DataFrame
    discarded: DataFrame

    def labelled(self) -> DataFrame:
        """Return all rows with their split name in ``side``."""
        return union_splits(
            tune_train=self.train, tune_test=self.test, discarded=self.discarded
        )


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union the splits, labelling each row with its split name in ``side``."""
    labelled = (df.withColumn("side", lit(name)) for name, df in splits.items())
    return reduce(DataFrame.unionByName, labelled)


def hold_out(
    ratings: DataFrame,
    fraction: Fraction = VALIDATION_SHARE,
    seed: int = VALIDATION_SEED,
    tuning: SampleSpec | None = None,
) -> Holdout:
    """Split valid ratings into train and validation sets, preserving any extra columns.

    No rows are dropped: held-out rows whose user or movie is missing from the remaining rows move
    back to train. Passing the upcoming ``tuning`` spec does not change the result, but lets both
    splits share one staged copy of the ratings.
    """
    if tuning is None:
        train, warm, cold = _split_held_rows(stratified_sample(ratings, fraction, seed))
        return Holdout(train, returned=cold, validation=warm)
    staged_sample = sample_and_stage_next(ratings, SampleSpec(fraction, seed), tuning)
    train, warm, cold = _split_held_rows(staged_sample.rows)
    splits = (split.drop(NEXT_DRAW) for split in (train, cold, warm))
    return Holdout(*splits, replace(staged_sample, rows=train.unionByName(cold)))


def split_for_tuning(
    train: DataFrame, fraction: Fraction = TUNING_SHARE, seed: int = TUNING_SEED
) -> TuningSplit:
    """Split the training set with recomputed strata, discarding held-out cold-start rows."""
    return TuningSplit(*_split_held_rows(stratified_sample(train, fraction, seed)))


def assign_fold(n_folds: int, seed: int = TUNING_SEED) -> Column:
    """Return each row's zero-based cross-validation fold. Duplicates get the same fold."""
    return (parse_hex_prefix(ticket(seed), 8) % n_folds).cast("int")


def _split_held_rows(df: DataFrame) -> tuple[DataFrame, ...]:
    """Return train rows, held-out rows with both user and movie in train, and cold-start rows."""
    columns = df.drop("stratum", "held").columns
    # Join on the fully held-out ids, since there are far fewer of them than of the other ids.
    by_id = df.groupingSets([[key] for key in USER_MOVIE_KEY], *USER_MOVIE_KEY).agg(
        bool_and("held").alias("cold")
    )
    cold_ids = checkpointed(
        by_id.where("cold"), **{key: count(key) for key in USER_MOVIE_KEY}
    )
    flagged = df.where("held")
    for key in USER_MOVIE_KEY:
        ids_for_key = cold_ids.where(col(key).isNotNull(), cold_ids.stats[key])
        flagged = lookup(
            flagged, ids_for_key.select(key, col("cold").alias(f"cold_{key}")), key
        )
    is_cold = coalesce("cold_user_id", "cold_movie_id", lit(False)).alias("cold")
    held_out = staged(flagged.select(*columns, is_cold)).frame
    return (
        df.where("NOT held").select(*columns),
        held_out.where("NOT cold").select(*columns),
        held_out.where("cold").select(*columns),
    )


def with_cold_start_status(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``status``: whether a row's user and movie appear in ``history``, together or not.

    The status is 'warm' if both appear. Otherwise it is 'cold_user', 'cold_movie' or 'cold_both',
    depending on which is missing.
    """

    def get_known_ids(key: str) -> MaterializedTable:
        return checkpointed(
            history.select(key).distinct().withColumn(f"has_{key}", lit(True))
        )

    users, movies = map_concurrently(
        history.sparkSession, get_known_ids, USER_MOVIE_KEY
    )
    has_user = col("has_user_id")
    has_movie = col("has_movie_id")
    status = (
        when(has_user & has_movie, "warm")
        .when(has_movie, "cold_user")
        .when(has_user, "cold_movie")
        .otherwise("cold_both")
    )
    joined = lookup(lookup(df, users, "user_id"), movies, "movie_id")
    return joined.select(*df.columns, status.alias("status"))


def compute_split_balance(labelled: DataFrame) -> DataFrame:
    """Count rows, users and movies per split and rating, with split and overall rating shares."""
    counts = checkpointed(
        labelled.groupBy("side", "rating").agg(
            count("*").alias("n"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
        ),
        n=F.sum("n"),
    )
    split_totals = checkpointed(
        counts.frame.groupBy("side").agg(F.sum("n").alias("n_side"))
    )
    n_rating = F.sum("n").over(Window.partitionBy("rating"))
    return lookup(counts.frame, split_totals, "side").select(
        *counts.frame.columns,
        (col("n") / col("n_side")).alias("side_share"),
        (n_rating / lit(counts.stats["n"])).alias("overall_share"),
    )
