"""Test jobs with approximate or partly free-text output against exact pandas results."""

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.operators.trends import fit_binned_trends
from halfstar.plans import chart_data, effects_sql, exploration, preparation_sql
from tests.helpers import root_mean_square, run_sql, to_pandas


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    return (
        run_sql(data_dir, preparation_sql.TIME_FEATURES).to_pandas().drop(columns="ts")
    )


def test_table_profile_counts_exactly_and_describes_every_column(spark, data_dir, rows):
    profile = to_pandas(exploration.table_profile(spark, data_dir)).sort_values(
        "column_no"
    )
    assert profile["column_name"].tolist() == rows.columns.tolist()
    assert profile["data_type"].tolist() == ["bigint", "bigint", "double"] + ["int"] * 4
    assert profile["n_distinct"].tolist() == rows.nunique().tolist()
    assert set(profile["n_rows"]) == {len(rows)} and all(profile["description"])


def test_approx_quartiles_are_within_rank_error_tolerance(spark, data_dir, rows):
    result = exploration.approx_summary_stats(spark, data_dir).collect()
    assert len(result) == 6 * rows["year_rating"].nunique()
    for stats in result:
        values = np.sort(
            rows[rows["year_rating"] == stats.year_rating][stats.column_name].dropna()
        )
        n = len(values)
        assert (stats.n, stats.min_value, stats.max_value) == (n, values[0], values[-1])
        assert stats.mean == pytest.approx(values.mean())
        for p, estimate in ((0.25, stats.q1), (0.5, stats.median), (0.75, stats.q3)):
            min_rank = math.floor((p - 0.001) * n)
            max_rank = math.ceil((p + 0.001) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, rows):
    year = rows["year_rating"].astype(str)
    month = year + rows["month_rating"].map("-{:02}".format)
    periods = pd.concat(
        rows.assign(period=name) for name in (month, year, "all")
    ).groupby("period")
    actual = to_pandas(exploration.approx_distinct_counts(spark, data_dir)).set_index(
        "period_name"
    )
    assert actual["n"].to_dict() == periods.size().to_dict()
    for estimate_col, key in (
        ("approx_users", "user_id"),
        ("approx_movies", "movie_id"),
    ):
        exact = periods[key].nunique().to_dict()
        assert actual[estimate_col].to_dict() == pytest.approx(exact, rel=0.05, abs=3)


def compute_exact_curve(x, y):
    grid = np.linspace(x.min(), x.max(), 80)
    fit = []
    leverage = []
    for centre in grid:
        u = (x - centre) / np.sort(np.abs(x - centre))[int(0.75 * len(x)) - 1]
        sqrt_weights = np.sqrt((1 - np.minimum(np.abs(u), 1) ** 3) ** 3)
        coefficients = (
            np.linalg.pinv(np.vander(u, 3) * sqrt_weights[:, None])[-1] * sqrt_weights
        )
        fit.append(coefficients @ y)
        leverage.append(coefficients @ coefficients)
    margin = 1.96 * root_mean_square(y - np.interp(x, grid, fit)) * np.sqrt(leverage)
    return pd.DataFrame({"x": grid, "fit": fit, "lo": fit - margin, "hi": fit + margin})


def assert_close_to_the_exact_curve(actual, x, y):
    exact = compute_exact_curve(x, y)
    actual = actual.sort_values("grid_idx", ignore_index=True)
    assert actual["x"].to_numpy() == pytest.approx(exact["x"].to_numpy())
    for name in ("fit", "lo", "hi"):
        assert (
            (actual[name] - exact[name]).abs() <= 0.01 * (exact["hi"] - exact["lo"])
        ).all()


def test_id_trend_error_is_within_one_percent_of_confidence_band(spark, medium_dir):
    curves = to_pandas(chart_data.id_effect_trends(spark, medium_dir)).groupby("effect")
    movies = run_sql(medium_dir, effects_sql.MOVIE_EFFECTS).to_pandas().to_numpy()
    users = run_sql(medium_dir, effects_sql.USER_EFFECTS).to_pandas().to_numpy()
    assert_close_to_the_exact_curve(
        curves.get_group("b_i"), np.log10(movies[:, 0]), movies[:, 2]
    )
    assert_close_to_the_exact_curve(curves.get_group("b_u"), users[:, 0], users[:, 2])


def test_extreme_outlier_does_not_coarsen_trend_bins(spark):
    rng = np.random.default_rng(3)
    x = np.r_[rng.uniform(0, 1, 60_000), 500]
    y = np.sin(6 * x) + rng.normal(0, 0.3, len(x))
    points = pd.DataFrame({"effect": "many", "x": x, "y": y})
    small_group = points[:7].assign(effect="few")
    actual = to_pandas(
        fit_binned_trends(spark.createDataFrame(pd.concat([points, small_group])))
    )
    assert_close_to_the_exact_curve(actual, x, y)
