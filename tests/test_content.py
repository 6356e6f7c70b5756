"""Test that block-based and join-based genre recommendations match."""

import random

from halfstar.models import content
from halfstar.plans import effects
from tests.helpers import assert_tables_equal
from tests.made_up import write_tables


def test_block_recommendations_avoid_shuffle_and_match_joins(
    spark, tmp_path, capsys, monkeypatch
):
    rng = random.Random(7)
    genres = (
        "|".join(rng.sample("abcdefghij", rng.choice([1, 2, 3, 4]))) for _ in range(300)
    )
    movies = [
        (movie_id, "Untitled", genre_str)
        for movie_id, genre_str in enumerate([*genres, "z", None])
    ]
    ratings = [
        (user, movie, rng.choice([2.0, 4.0]) if user > 20 else 1.0, 0)
        for user in range(120)
        for movie in rng.choices(range(305), k=rng.choice([1, 2, 5, 40, 1_100]))
    ]
    data_dir = write_tables(
        tmp_path, ratings=[*ratings, (500, 300, 5.0, 0)], movies=movies
    )
    monkeypatch.setattr(content, "_PAIRS_AT_ONCE", 2_000)
    block_df = effects.content_recommend(spark, data_dir)
    block_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(content, "fits_broadcast", lambda *_: False)
    assert_tables_equal(
        block_df.toArrow(), effects.content_recommend(spark, data_dir).toArrow()
    )
