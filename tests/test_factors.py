"""Test matrix factorisation and its jobs using a NumPy reference and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, xxhash64

from halfstar.functions.metrics import rmse
from halfstar.models import factors
from halfstar.models.factors import Settings
from halfstar.operators.features import with_matrix_indexes
from halfstar.plans import factorization, splits_sql
from halfstar.plans.inputs import load_holdout
from halfstar.plans.inputs_sql import MESSAGES_CTE
from halfstar.sources import versions
from halfstar.sources.tables import usable_ratings
from tests.helpers import (
    assert_tables_equal,
    root_mean_square,
    run_sql,
    to_pandas,
    read_usable_ratings,
)
from tests.made_up import MOVIES

FAST_SETTINGS = Settings(rank=4, passes=2)


def collect_vectors(model):
    """Collect the model's user and movie vectors into two dicts keyed by ID."""
    return [
        {row[0]: np.array(row.factors) for row in table.frame.collect()}
        for table in (model.users, model.movies)
    ]


def reference_solve(ratings, key, fixed_key, fixed_vectors, penalty=0.1):
    vectors = {}
    for entity_id, group in ratings.groupby(key):
        design = np.array([fixed_vectors[fixed_id] for fixed_id in group[fixed_key]])
        gram = design.T @ design + penalty * len(group) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.solve(gram, design.T @ group["rating"])
    return vectors


def assert_vectors_close(actual, expected):
    assert actual.keys() == expected.keys()
    for key in expected:
        assert actual[key] == pytest.approx(expected[key], abs=1e-8)


@pytest.fixture(scope="module")
def brief_model(spark, odd_dir):
    return factors.fit(usable_ratings(spark, odd_dir), FAST_SETTINGS)


def test_als_pass_solves_users_then_movies(spark, odd_dir, brief_model):
    ratings = read_usable_ratings(odd_dir)
    model = factors.fit(
        usable_ratings(spark, odd_dir),
        replace(FAST_SETTINGS, passes=1),
        start=brief_model,
    )
    users, movies = collect_vectors(model)
    _, initial_movies = collect_vectors(brief_model)
    assert_vectors_close(
        users, reference_solve(ratings, "user_id", "movie_id", initial_movies)
    )
    assert_vectors_close(movies, reference_solve(ratings, "movie_id", "user_id", users))

    u = np.stack(ratings["user_id"].map(users))
    v = np.stack(ratings["movie_id"].map(movies))
    errors = ratings["rating"] - (u * v).sum(axis=1)
    assert model.curve[0].train_rmse == pytest.approx(root_mean_square(errors))
    assert model.curve[0].objective == pytest.approx(
        (errors**2).sum() + 0.1 * (u**2 + v**2).sum()
    )


def test_join_based_fit_matches_broadcast_fit(
    spark, odd_dir, brief_model, no_broadcasts
):
    join_model = factors.fit(usable_ratings(spark, odd_dir), FAST_SETTINGS)
    for actual, expected in zip(
        collect_vectors(join_model), collect_vectors(brief_model)
    ):
        assert_vectors_close(actual, expected)
    assert join_model.curve[-1].objective == pytest.approx(
        brief_model.curve[-1].objective
    )


def test_rejects_invalid_config(spark, odd_dir, brief_model):
    with pytest.raises(ValueError, match="positive"):
        Settings(penalty=0)
    with pytest.raises(ValueError, match="same rank"):
        factors.fit(usable_ratings(spark, odd_dir), start=brief_model)


def test_validation_rmse_beats_mean_baseline_and_matches_mllib(
    spark, medium_dir, tmp_path
):
    predictions = factorization.model_factorization(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    validation_query = (
        f"SELECT * FROM ({splits_sql.HOLDOUT_SPLIT}) WHERE side = 'validation'"
    )
    expected = run_sql(medium_dir, validation_query).drop_columns(["side", "returned"])
    assert_tables_equal(predictions.drop_columns("pred"), expected)
    ratings = predictions["rating"].to_numpy()
    validation_rmse = root_mean_square(predictions["pred"].to_numpy() - ratings)
    assert validation_rmse < 0.85 * ratings.std()
    reported = (
        versions.get_current_version(spark, f"{tmp_path}/factor_validation")
        .read("error")
        .frame.first()
    )
    assert reported.rmse == pytest.approx(validation_rmse)

    indexed = with_matrix_indexes(load_holdout(spark, medium_dir).labelled())
    als = ALS(
        maxIter=20, userCol="user_index", itemCol="movie_index", seed=820
    ).setNumBlocks(2)
    scored = als.fit(indexed.where("side = 'train'")).transform(
        indexed.where("side <> 'train'")
    )
    assert validation_rmse < 1.02 * scored.agg(rmse(col("prediction"))).first()[0]


def test_fits_with_shared_passes_match_separate_fits(spark, odd_dir, monkeypatch):
    ratings = usable_ratings(spark, odd_dir)
    calls = []
    candidates = [FAST_SETTINGS, Settings(rank=2, penalty=0.3, passes=3)]
    separate_models = [factors.fit(ratings, config) for config in candidates]
    original_sum = factors.sum_over_blocks
    monkeypatch.setattr(
        factors, "sum_over_blocks", lambda *args: calls.append(1) or original_sum(*args)
    )
    for shared, separate in zip(
        factors.fit_candidates(ratings, candidates), separate_models
    ):
        assert_tables_equal(
            shared.predict(ratings).toArrow(), separate.predict(ratings).toArrow()
        )
    assert len(calls) == 3


def test_grid_search_flags_lowest_test_rmse(spark, medium_dir):
    grid = to_pandas(factorization.mf_tuning_grid(spark, medium_dir))
    expected_params = [
        (rank, penalty) for rank in (5, 10, 20) for penalty in (0.05, 0.1, 0.2)
    ]
    assert list(zip(grid["n_factors"], grid["penalty"])) == expected_params
    splits = (
        run_sql(medium_dir, splits_sql.TUNING_SPLIT)
        .to_pandas()
        .groupby("side")["rating"]
    )
    train = splits.get_group("tune_train")
    test = splits.get_group("tune_test")
    assert set(grid["n_train"]) == {len(train)} and set(grid["n"]) == {len(test)}
    assert grid["rmse_mean"].to_numpy() == pytest.approx(
        root_mean_square(test - train.mean())
    )
    assert (grid["train_rmse"] < grid["rmse"]).all()
    assert (
        grid[grid["best"]]["rmse"].item()
        == grid["rmse"].min()
        < grid["rmse_mean"].min()
    )


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory):
    """Map each job name to its result on the edge-case data and the shared model's vectors."""
    output_dir = tmp_path_factory.mktemp("factor_jobs")
    jobs = [
        factorization.mf_train,
        factorization.mf_score_requests,
        factorization.mf_recommend,
        factorization.mf_similar_movies,
        factorization.mf_fold_in_users,
    ]
    results = {
        job.__name__: job(spark, odd_dir, str(output_dir)).collect() for job in jobs
    }
    assert len(list(output_dir.glob("factor_model/v*"))) == 1
    vectors = collect_vectors(
        factorization.load_or_fit_model(spark, odd_dir, str(output_dir))
    )
    return {name: (result, *vectors) for name, result in results.items()}


def test_every_user_and_movie_has_vector_keyed_by_original_id(served, odd_dir):
    result = served["mf_train"][0]
    ratings = read_usable_ratings(odd_dir)
    for kind in ("user", "movie"):
        counts = {row.id: row.n for row in result if row.kind == kind}
        assert counts == ratings[f"{kind}_id"].value_counts().to_dict()
    assert (
        np.isfinite([row.factors for row in result]).all()
        and len(result[0].factors) == 10
    )


def test_scoring_uses_dot_product_with_mean_fallback_for_cold_start(served, odd_dir):
    result, users, movies = served["mf_score_requests"]
    mean = pytest.approx(read_usable_ratings(odd_dir)["rating"].mean())
    assert len(result) == 48 and {row.cold for row in result} == {True, False}
    for row in result:
        if row.user_id in users and row.movie_id in movies:
            dot_product = pytest.approx(users[row.user_id] @ movies[row.movie_id])
            assert (row.cold, row.fallback, row.pred) == (False, None, dot_product)
        else:
            assert (row.cold, row.fallback, row.pred) == (True, mean, mean)


def expected_top_ten(query_id, scores):
    top_items = sorted(scores, key=lambda item: (-round(scores[item], 10), item))[:10]
    return [
        (query_id, rank, item, pytest.approx(scores[item]))
        for rank, item in enumerate(top_items, 1)
    ]


def test_recommends_top_unrated_catalogue_movies(served, odd_dir):
    result, users, movies = served["mf_recommend"]
    candidates = movies.keys() & {movie_id for movie_id, _, _ in MOVIES}
    expected = []
    for user, rated in read_usable_ratings(odd_dir).groupby("user_id")["movie_id"]:
        expected += expected_top_ten(
            user, {m: users[user] @ movies[m] for m in candidates - set(rated)}
        )
    assert sorted(map(tuple, result)) == expected


def test_similar_movies_have_highest_cosine_similarity(served):
    result, _, movies = served["mf_similar_movies"]
    unit = {movie: vector / np.linalg.norm(vector) for movie, vector in movies.items()}
    expected = []
    for movie in sorted(unit):
        expected += expected_top_ten(
            movie, {m: unit[movie] @ unit[m] for m in unit if m != movie}
        )
    assert sorted(map(tuple, result)) == expected


def test_new_users_are_folded_in_from_stored_movie_vectors(served, odd_dir):
    result, users, movies = served["mf_fold_in_users"]
    feed = run_sql(odd_dir, f"WITH {MESSAGES_CTE} SELECT * FROM messages").to_pandas()
    new_user_ratings = feed[
        ~feed["user_id"].isin(users) & feed["movie_id"].isin(movies)
    ]
    expected = reference_solve(new_user_ratings, "user_id", "movie_id", movies)
    assert_vectors_close({row.user_id: row.factors for row in result}, expected)
    assert len(result) == 2
    for row in result:
        ratings = new_user_ratings[new_user_ratings["user_id"] == row.user_id]
        errors = (
            ratings["rating"] - np.stack(ratings["movie_id"].map(movies)) @ row.factors
        )
        assert (row.n, row.fit_rmse) == (
            len(ratings),
            pytest.approx(root_mean_square(errors)),
        )


def test_objective_decreases_on_every_pass(spark, small_dir):
    curve = to_pandas(factorization.mf_training_curve(spark, small_dir))
    assert curve["pass_no"].tolist() == list(range(1, 21))
    assert (curve["objective_drop"][1:] > 0).all()
    assert (
        curve["train_rmse"].iloc[-1]
        < 0.8 * read_usable_ratings(small_dir)["rating"].std()
    )


def test_hit_rate_counts_liked_movies_in_top_ten(spark, small_dir):
    result = factorization.mf_hit_rate(spark, small_dir).collect()
    split = run_sql(small_dir, splits_sql.HOLDOUT_SPLIT).to_pandas()
    rated = split.query("side == 'train'").groupby("user_id")["movie_id"].agg(set)
    positives = split.query("side == 'validation' and rating >= 4").groupby("user_id")[
        "movie_id"
    ]
    liked = {
        user: unseen
        for user, movies in positives
        if (unseen := set(movies) - rated[user])
    }
    assert sorted(row.user_id for row in result) == sorted(liked)
    for row in result:
        hits = len(liked[row.user_id] & set(row.recommended))
        n_liked = len(liked[row.user_id])
        assert len(set(row.recommended) - rated[row.user_id]) == 10
        assert (row.n_liked, *row[3:]) == (n_liked, hits, hits / 10, hits / n_liked)


def test_trials_match_full_model_rmse_without_building_factor_tables(
    spark, odd_dir, brief_model
):
    ratings = usable_ratings(spark, odd_dir)
    test_df = ratings.union(ratings.withColumn("user_id", xxhash64("user_id"))).where(
        "ts % 2 = 0"
    )
    (test_rmse,) = brief_model.predict(test_df).agg(rmse(col("pred"))).first()
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(factors, "map_blocks")
        (trial,) = factors.evaluate_candidates(ratings, test_df, [FAST_SETTINGS])
    expected = (
        brief_model.n,
        brief_model.mean,
        brief_model.curve[-1].train_rmse,
        test_rmse,
    )
    assert test_rmse > 0 and tuple(trial) == pytest.approx(expected, rel=1e-9)
