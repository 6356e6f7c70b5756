"""Tests for point-in-time replay and forward as-of joins against row-by-row references."""

import random
import re
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from halfstar.models import online
from halfstar.operators.timelines import SPAN_BITS, with_next_event
from halfstar.sources.literals import create_literal_df
from tests.helpers import create_ratings_df

# Epoch seconds on both sides of time bucket boundaries, including values before 1970.
BOUNDARY_TIMESTAMPS = [
    (bucket << SPAN_BITS) + offset
    for bucket in (-1, 0, 1, 900)
    for offset in (-1, 0, 1, 77)
]


def compute_sequential_reference(ratings):
    results = []
    for user, movie, rating, ts in sorted(ratings, key=lambda row: row[3]):
        history = [row for row in results if row[3] < ts]
        mu = fmean(row[2] for row in history) if history else None
        movie_residuals = [row[2] - mu for row in history if row[1] == movie]
        user_history = [row for row in history if row[0] == user]
        b_i = sum(movie_residuals) / (len(movie_residuals) + 5)
        b_u = sum(
            row[2] - row[6] - row[7] for row in user_history if row[6] is not None
        ) / (len(user_history) + 5)
        pred = mu + b_i + b_u if history else None
        results.append(
            (
                user,
                movie,
                rating,
                ts,
                len(movie_residuals),
                len(user_history),
                mu,
                b_i,
                b_u,
                pred,
            )
        )
    return sorted(results, key=lambda row: row[:4])


@pytest.mark.parametrize("broadcast", [True, False])
def test_replay_uses_only_strictly_earlier_ratings(request, spark, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    choices = (range(25), range(9), [0.5, 2.0, 3.3, 5.0], BOUNDARY_TIMESTAMPS)
    ratings = [tuple(map(rng.choice, choices)) for _ in range(400)] + [
        (1, 1, 4.0, 0)
    ] * 200
    actual = online.replay_ratings(
        create_ratings_df(spark, ratings).repartition(5)
    ).collect()
    expected = [
        pytest.approx(row, abs=1e-12) for row in compute_sequential_reference(ratings)
    ]
    assert sorted(map(tuple, actual), key=lambda row: row[:4]) == expected


def test_joins_first_event_with_same_key_at_or_after_row_timestamp(spark):
    rng = random.Random(2)
    keys = [1, 2, 3, 4, None]
    schema = "key int, ts long, number int"
    rows, events = (
        [(rng.choice(keys), rng.choice(BOUNDARY_TIMESTAMPS), n) for n in range(count)]
        for count in (300, 40)
    )
    left_df, events_df = (
        create_literal_df(spark, records, schema) for records in (rows, events)
    )
    actual_df = with_next_event(
        left_df, events_df, ["key"], col("number"), "next"
    ).sort("number")
    expected = [
        (
            key,
            ts,
            n,
            key
            and min((e for e in events if e[0] == key and e[1] >= ts), default=None),
        )
        for key, ts, n in rows
    ]
    assert actual_df.collect() == expected


def test_replay_is_exact_across_time_slices_without_shuffling_computed_columns(
    spark, capsys
):
    users = [2**62 + n for n in range(25)]
    rng = random.Random(3)
    choices = (users, range(9), [0.5, 2.0, 3.3, 5.0], BOUNDARY_TIMESTAMPS)
    ratings = [tuple(map(rng.choice, choices)) for _ in range(300)]
    ratings += [
        (*row[:3], ts) for row in ratings[:150] for ts in (min(BOUNDARY_TIMESTAMPS), 77)
    ]
    replayed_df = online.replay_ratings(
        create_ratings_df(spark, ratings), rows_per_slab=range(35, 40)
    )
    expected = compute_sequential_reference(ratings)
    actual = sorted(map(tuple, replayed_df.collect()), key=lambda row: row[:4])
    assert actual == [pytest.approx(row, abs=1e-12) for row in expected]
    replayed_df.explain("formatted")
    assert not re.search(r"Exchange\nInput .*\b(mu|b_i)#", capsys.readouterr().out)
