"""Test jobs against reference implementations that use neither Spark nor SQL."""

import copy
import random

import numpy as np
import pytest

from halfstar.cli import discover_jobs
from halfstar.plans import effects, training_profile
from halfstar.session import map_concurrently
from halfstar.sources import versions
from tests.by_hand import ReferenceJobs
from tests.made_up import write_tables

JOB_NAMES = [name for name in discover_jobs() if hasattr(ReferenceJobs, name)]


def assert_rows_equal(actual, expected):
    def sort_key(row):
        return repr(
            [round(v, 6) + 0.0 if isinstance(v, int | float) else v for v in row]
        )

    def normalize(rows):
        return sorted(
            ([np.asarray(value).item() for value in row] for row in rows), key=sort_key
        )

    actual = normalize(actual)
    expected = normalize(expected)
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == [
            pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]


@pytest.fixture(scope="module")
def definitions(odd_dir):
    return ReferenceJobs(odd_dir)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    outputs = map_concurrently(
        spark, lambda name: discover_jobs()[name](spark, odd_dir).collect(), JOB_NAMES
    )
    return dict(zip(JOB_NAMES, outputs))


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_implementation(results, definitions, name):
    assert_rows_equal(results[name], getattr(definitions, name)())


def test_stored_charts_are_computed_from_training_set(
    spark, odd_dir, definitions, tmp_path
):
    training_profile.explore_training_set(spark, odd_dir, str(tmp_path))
    profile = versions.get_current_version(spark, f"{tmp_path}/profile")
    train_reference = copy.copy(definitions)
    train_reference.rows = definitions.train
    charts = set(profile.tables) - {"figures"}
    assert len(charts) == 7
    for name in charts:
        assert_rows_equal(
            profile.read(name).frame.collect(), getattr(train_reference, name)()
        )


def test_genre_recommendations_are_exact_with_many_tied_genre_sets(spark, tmp_path):
    rng = random.Random(4)
    genres = (
        "|".join(rng.sample("abcdefg", rng.choice([1, 1, 2, 3, 4]))) for _ in range(400)
    )
    movies = [
        (movie_id, "Untitled", genre_str) for movie_id, genre_str in enumerate(genres)
    ]
    ratings = [
        (user, movie, rng.choice([2.0, 4.0, 5.0]), 0)
        for user in range(80)
        for movie in rng.sample(range(300), rng.choice([1, 2, 5, 40, 300]))
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    actual = effects.content_recommend(spark, data_dir).collect()
    assert_rows_equal(actual, ReferenceJobs(data_dir).content_recommend())
