"""Tests for factorising the additive model's residuals by reusing its packed training blocks."""

from halfstar.models import factors, stacking
from halfstar.plans.inputs import load_ratings_with_features
from tests.helpers import assert_tables_equal


def test_stacking_reuses_packed_blocks_and_matches_row_based_predictions(
    spark, odd_dir, monkeypatch
):
    ratings_df = load_ratings_with_features(spark, odd_dir)
    with monkeypatch.context() as patch:
        patch.delattr(stacking, "staged")
        patch.delattr(factors, "pack_sums_by_user")
        actual = stacking.predict_stacked(ratings_df, ratings_df).toArrow()
    monkeypatch.setattr(stacking, "pack_ratings", lambda *_: None)
    assert_tables_equal(
        actual, stacking.predict_stacked(ratings_df, ratings_df).toArrow()
    )
