"""Test deterministic columns and holdout accuracy of models with no reference predictions."""

import pytest

from halfstar.cli import discover_jobs
from halfstar.models.boosting import predict_with_boosting
from halfstar.plans import challengers
from halfstar.plans.validation_sql import SHRUNK_MODEL_CTES
from halfstar.session import map_concurrently
from tests.helpers import assert_tables_equal, root_mean_square, run_sql


def query_validation_rows(data_dir, columns):
    query = (
        f"SELECT user_id, movie_id, rating, ts, {columns} FROM fitted WHERE NOT learn"
    )
    return run_sql(data_dir, f"WITH {SHRUNK_MODEL_CTES} {query}")


def error(table, prediction_col):
    return root_mean_square(
        table[prediction_col].to_numpy() - table["rating"].to_numpy()
    )


@pytest.mark.parametrize(
    ("job", "fixed", "baseline", "share_of_its_error"),
    [
        (challengers.model_bias_plus_factors, "base", "base", 0.95),
        (challengers.model_boosted_trees, "b_i, b_u", "mu", 0.9),
    ],
)
def test_predicts_every_validation_row_and_beats_baseline(
    spark, odd_dir, medium_dir, job, fixed, baseline, share_of_its_error
):
    edge_case, medium = map_concurrently(
        spark, lambda d: job(spark, d).toArrow(), [odd_dir, medium_dir]
    )
    assert_tables_equal(
        edge_case.drop_columns("pred"), query_validation_rows(odd_dir, fixed)
    )
    assert error(edge_case, "pred") < 5
    baseline_rmse = error(query_validation_rows(medium_dir, baseline), baseline)
    assert error(medium, "pred") < share_of_its_error * baseline_rmse


@pytest.mark.parametrize("leave_one_out", [False, True])
def test_boosted_trees_learn_non_additive_interaction(spark, leave_one_out):
    df = spark.range(6_000).selectExpr(
        "id",
        "pmod(hash(id, 1), 50) AS user_id",
        "pmod(hash(id, 2), 40) AS movie_id",
        "pmod(hash(id, 3), 12) + 1 AS month_rating",
        "1960 + movie_id AS year_release",
        "2020 AS year_rating",
        "if(id % 9 = 0, NULL, year_rating - year_release) AS years_lapsed",
        "if((month_rating <= 5) = (year_release < 1976), 4.5D, 1.5D) AS rating",
    )
    train_df = df.where("id >= 500")
    test_df = df.where("id < 500")
    predictions = predict_with_boosting(train_df, test_df, leave_one_out=leave_one_out)
    table = predictions.selectExpr("*", "3 + b_i + b_u AS additive").toArrow()
    assert error(table, "pred") < 0.3 * error(table, "additive")
