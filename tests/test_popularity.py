"""Tests for popularity recommendations based only on movie effects."""

from halfstar.models import additive, popularity
from tests.helpers import assert_tables_equal, create_ratings_df


def test_recommendations_for_selected_users_match_filtered_full_output(spark):
    ratings_df = create_ratings_df(
        spark, [(i % 7, i % 23, i % 5 + 0.5, 0) for i in range(60)]
    )
    model = additive.fit(ratings_df, depth=1)
    users_df = ratings_df.where("user_id < 2")
    expected = popularity.recommend(model, ratings_df).where("user_id < 2").toArrow()
    assert len(expected) == 20
    assert_tables_equal(
        popularity.recommend(model, ratings_df, users=users_df).toArrow(), expected
    )
