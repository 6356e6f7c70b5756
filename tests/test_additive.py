"""Tests for the additive model against hand-computed values and dense least squares."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models import additive, joint
from halfstar.models.additive import EFFECT_KEYS, AdditiveModel, ModelVariant
from halfstar.plans import effects, effects_sql, preparation_sql
from halfstar.plans.inputs import load_ratings_with_features
from halfstar.session import BROADCAST_LIMIT_SETTING
from halfstar.sources import versions
from tests.helpers import assert_tables_equal, create_ratings_df, run_sql, to_pandas

TRAIN = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 1), (3, 10, 3), (3, 20, 2)]
TEST = [(1, 30, 2), (2, 20, 3), (3, 30, 0.5)]


def frame(spark, rows):
    return create_ratings_df(spark, [(*row, 0) for row in rows])


@pytest.fixture(scope="module")
def model(spark):
    return additive.fit(
        frame(spark, TRAIN), [ModelVariant(0), ModelVariant(1)], depth=2
    )


def test_variant_with_training_filter_matches_fit_on_filtered_rows(spark, odd_dir):
    df = load_ratings_with_features(spark, odd_dir)
    predicate = "year_rating < 2005 AND user_id <> 5"
    variant_model = additive.fit(
        df, [ModelVariant(), ModelVariant(0, learns_from=predicate)]
    ).only(1)
    subset_model = additive.fit(df.where(predicate), [ModelVariant(0)])
    assert_tables_equal(
        variant_model.explain(df).toArrow(), subset_model.explain(df).toArrow()
    )


def test_save_and_load_preserves_predictions(spark, odd_dir, tmp_path):
    df = load_ratings_with_features(spark, odd_dir)
    fitted = additive.fit(df, [ModelVariant(3)])
    with versions.publish(spark, str(tmp_path)) as version:
        fitted.save(version)
    loaded = AdditiveModel.load(versions.get_current_version(spark, str(tmp_path)))
    assert loaded.variants == (ModelVariant(3),)
    assert_tables_equal(loaded.explain(df).toArrow(), fitted.explain(df).toArrow())


def compute_objective_and_max_update(ratings, fitted, penalty=5):
    """Return the L2-penalized squared error and the largest update from refitting any one key."""
    ratings, fitted = ratings.fillna(-1e9), fitted.fillna(-1e9)
    coefs = {
        name: fitted[fitted["effect"] == name].set_index("key_value")["effect_value"]
        for name in EFFECT_KEYS
    }
    contributions = pd.DataFrame(
        {name: ratings[key].map(coefs[name]) for name, key in EFFECT_KEYS.items()}
    )
    residual = (
        ratings["rating"]
        - ratings["rating"].mean()
        - contributions.sum(axis=1, skipna=False)
    )
    updates = []
    for name, key in EFFECT_KEYS.items():
        groups = (residual + contributions[name]).groupby(ratings[key])
        updates.extend(groups.sum() / (groups.size() + penalty) - coefs[name])
    squared_norm = sum((coef**2).sum() for coef in coefs.values())
    return (residual**2).sum() + penalty * squared_norm, np.abs(updates).max()


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_joint_fit_converges_to_lower_objective_than_one_pass_fit(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    ratings = run_sql(data_dir, preparation_sql.TIME_FEATURES).to_pandas()
    one_pass = run_sql(data_dir, effects_sql.SHRUNK_EFFECTS).to_pandas()
    fitted = to_pandas(effects.joint_bias_fit(spark, data_dir))
    objective, max_update = compute_objective_and_max_update(ratings, fitted)
    assert max_update < joint.TOLERANCE
    assert objective < compute_objective_and_max_update(ratings, one_pass)[0]
    assert (fitted.groupby("effect")["n"].sum() == len(ratings)).all()


def test_joint_fit_reaches_the_ridge_solution(spark, odd_dir):
    df = load_ratings_with_features(spark, odd_dir)
    scored = to_pandas(joint.fit(df, tolerance=1e-8).score(df))
    design = pd.get_dummies(scored[list(EFFECT_KEYS.values())].astype(str)).to_numpy(
        float
    )
    centred = scored["rating"] - scored["rating"].mean()
    ridge = np.linalg.lstsq(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ centred
    )[0]
    assert scored["pred"].to_numpy() == pytest.approx(
        scored["rating"].mean() + design @ ridge
    )


def test_joint_fit_is_independent_of_broadcast_threshold(spark, odd_dir):
    def fit_effects():
        return effects.joint_bias_fit(spark, odd_dir).toArrow()

    expected = fit_effects()
    try:
        for limit in (2 << 20, 0):
            spark.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
            assert_tables_equal(fit_effects(), expected)
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_joint_fit_avoids_per_iteration_ratings_joins_with_few_movies(
    spark, monkeypatch
):
    df = frame(spark, TRAIN * 300).selectExpr(
        "*",
        "int(user_id % 2) AS month_rating",
        "int(nullif(movie_id, 20)) AS year_release",
        "25 AS year_rating",
        "int(25 - nullif(movie_id, 20)) AS years_lapsed",
    )
    with monkeypatch.context() as patch:
        patch.delattr(joint, "lookup")
        fitted = to_pandas(joint.fit(df).effect_rows())
    assert compute_objective_and_max_update(to_pandas(df), fitted)[1] < joint.TOLERANCE
    assert (fitted.groupby("effect")["n"].sum() == 300 * len(TRAIN)).all()
