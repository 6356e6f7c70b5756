"""Tests for stratified sampling and splits against a Python reference that sorts each stratum."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from halfstar.operators import sampling
from halfstar.operators.sampling import SampleSpec, stratified_sample
from halfstar.operators.splitting import TUNING_SAMPLE_SPEC, hold_out, split_for_tuning
from tests.helpers import create_ratings_df
from tests.made_up import make_random_ratings


def reference_stratified_sample(rows, fraction, seed):
    bin_edges = np.unique(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )
    strata = defaultdict(list)
    for user, movie, rating, ts in rows:
        row_hash = hashlib.md5(f"{seed}:{user}:{movie}:{ts}".encode()).hexdigest()
        strata[max(int((bin_edges < rating).sum()), 1)].append(
            (row_hash, rating, user, movie, ts)
        )
    return Counter(
        (
            user,
            movie,
            rating,
            ts,
            stratum,
            rank < math.ceil(len(stratum_rows) * fraction),
        )
        for stratum, stratum_rows in strata.items()
        for rank, (_, rating, user, movie, ts) in enumerate(sorted(stratum_rows))
    )


CASES = {
    "mixed": make_random_ratings(700, seed=4),
    "one row": [(1, 2, 3.0, 4)],
    "only copies": [(1, 2, 3.0, 4)] * 95,
    "every row eleven times": make_random_ratings(57, seed=5) * 11,
    "one ticket with many ratings": [
        (1, 2, rating_tenths / 10, 4) for rating_tenths in range(51)
    ]
    * 2,
    "continuous ratings": [
        (i, i % 7, random.Random(i).uniform(0, 5), i) for i in range(300)
    ],
}


@pytest.mark.parametrize("case", CASES)
def test_stratified_sample_matches_reference(spark, case):
    rows = CASES[case]
    sample_df = stratified_sample(
        create_ratings_df(spark, rows), Fraction(1, 10), seed=1
    )
    assert Counter(map(tuple, sample_df.collect())) == reference_stratified_sample(
        rows, Fraction(1, 10), 1
    )


def test_sample_size_has_no_floating_point_error(spark):
    ratings_df = create_ratings_df(spark, [(user, 1, 3.0, 0) for user in range(100)])
    assert (
        stratified_sample(ratings_df, Fraction(7, 100), seed=3).where("held").count()
        == 7
    )


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = CASES["mixed"]
    shuffled_df = create_ratings_df(spark, rows[::-1]).repartition(5, "movie_id")
    sample_df = stratified_sample(shuffled_df, Fraction(1, 5), seed=820)
    assert Counter(map(tuple, sample_df.collect())) == reference_stratified_sample(
        rows, Fraction(1, 5), 820
    )


def test_rejects_invalid_sample_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        stratified_sample(create_ratings_df(spark, []), Fraction(0), seed=1)


def test_splits_preserve_all_rows_and_exclude_cold_start_ids_from_evaluation(spark):
    rows = CASES["mixed"] + [(user, user, 3.0, 0) for user in range(2000, 2100)]
    holdout = hold_out(create_ratings_df(spark, rows))
    tuning = split_for_tuning(holdout.train)
    split_dfs = [holdout.validation, tuning.train, tuning.test, tuning.discarded]
    validation, train, test, discarded = (
        [tuple(r) for r in df.collect()] for df in split_dfs
    )

    assert Counter(validation + train + test + discarded) == Counter(rows)
    assert holdout.returned.count() > 0 and discarded
    for column in (0, 1):
        assert {r[column] for r in validation} <= {
            r[column] for r in train + test + discarded
        }
        assert {r[column] for r in test} <= {r[column] for r in train}


def assert_split_matches_reference(split, train_df, sample_spec):
    rows = [tuple(row) for row in train_df.collect()]
    sample = list(
        reference_stratified_sample(
            rows, sample_spec.share, sample_spec.seed
        ).elements()
    )
    train_users, train_movies = (
        {row[key] for row in sample if not row[-1]} for key in (0, 1)
    )

    def get_split_label(row):
        has_known_ids = row[0] in train_users and row[1] in train_movies
        return (
            "tune_train"
            if not row[-1]
            else "tune_test" if has_known_ids else "discarded"
        )

    expected = Counter((*row[:4], get_split_label(row)) for row in sample)
    assert Counter(map(tuple, split.labelled().collect())) == expected


@pytest.mark.parametrize(
    "rows",
    [CASES["one row"], CASES["every row eleven times"], [(1, 2, 3.0, 4)] * 20_000],
    ids=["one row", "tied cuts", "a cut far from its share"],
)
def test_precomputed_tuning_split_matches_reference(spark, rows):
    holdout = hold_out(create_ratings_df(spark, rows), tuning=TUNING_SAMPLE_SPEC)
    assert_split_matches_reference(
        holdout.for_tuning(), holdout.train, TUNING_SAMPLE_SPEC
    )


def test_tuning_split_restages_ratings_only_when_not_precomputed(spark, monkeypatch):
    staged_dfs, original_staged = [], sampling.staged
    monkeypatch.setattr(
        sampling, "staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    ratings_df = create_ratings_df(
        spark, CASES["mixed"] + [(n, n, 3.0, 0) for n in range(2000, 2100)]
    )
    holdout = hold_out(ratings_df, tuning=TUNING_SAMPLE_SPEC)
    other_spec = SampleSpec(Fraction(1, 3), seed=5)
    assert holdout.train.columns == holdout.validation.columns == ratings_df.columns

    assert_split_matches_reference(
        holdout.for_tuning(), holdout.train, TUNING_SAMPLE_SPEC
    )
    assert len(staged_dfs) == 1
    assert_split_matches_reference(
        holdout.for_tuning(other_spec), holdout.train, other_spec
    )
    assert len(staged_dfs) == 2
