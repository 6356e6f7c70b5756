"""Tests that fitting on packed ratings, which needs one shuffle, matches fitting on rows."""

import pytest

from halfstar.models import additive, factors, packed
from halfstar.models.additive import ModelVariant
from halfstar.models.packed import pack_ratings
from halfstar.plans.inputs import load_holdout_with_features, load_ratings_with_features
from tests.helpers import assert_tables_equal


@pytest.fixture(scope="module")
def halves(spark, odd_dir):
    """Return all ratings, a subset, and the subset packed together with its complement.

    The subset is missing some users, movies and years.
    """
    ratings_df = load_ratings_with_features(spark, odd_dir)
    predicate = "year_rating < 2005 AND user_id <> 5"
    subset_df = ratings_df.where(predicate)
    complement_df = ratings_df.where(f"({predicate}) IS NOT TRUE")
    return ratings_df, subset_df, pack_ratings(subset_df, complement_df)


def test_packed_additive_fit_matches_row_fit_without_join(halves, monkeypatch):
    (_, subset_df, packed_ratings), variants = halves, [
        ModelVariant(0),
        ModelVariant(3),
    ]
    expected = additive.fit(subset_df, variants)
    monkeypatch.delattr(additive, "lookup")
    actual = additive.fit(subset_df, variants, packed=packed_ratings.part(0))
    for variant in (0, 1):
        assert_tables_equal(
            *(
                model.only(variant).effect_rows().toArrow()
                for model in (actual, expected)
            )
        )


@pytest.mark.parametrize("in_blocks", [True, False])
def test_packed_als_fit_matches_row_fit(halves, monkeypatch, in_blocks):
    (ratings_df, _, packed_ratings), config = halves, factors.Settings(rank=2, passes=1)
    expected = factors.fit(ratings_df, config)
    monkeypatch.setattr(factors, "_suits_blocks", lambda *_: in_blocks)
    actual = factors.fit(packed_ratings, config)
    assert_tables_equal(
        actual.predict(ratings_df).toArrow(), expected.predict(ratings_df).toArrow()
    )
    assert actual.curve[0].objective == pytest.approx(
        expected.curve[0].objective, rel=1e-9
    )


def test_packing_is_skipped_for_skewed_user(spark, halves, monkeypatch):
    ratings_df = halves[0]
    monkeypatch.setattr(packed, "MAX_ROWS_PER_USER", 2_000)
    assert (
        pack_ratings(ratings_df, ratings_df.limit(1).crossJoin(spark.range(2_500)))
        is None
    )


def test_large_catalogue_is_not_broadcast_to_blocks(halves, monkeypatch):
    ratings_df, _, packed_ratings = halves
    monkeypatch.setattr(additive, "fits_broadcast", lambda *_: False)
    monkeypatch.delattr(additive, "_movie_levels")
    models = (
        additive.fit(ratings_df, depth=2, packed=packed_input)
        for packed_input in (packed_ratings, None)
    )
    assert_tables_equal(*(model.effect_rows().toArrow() for model in models))
