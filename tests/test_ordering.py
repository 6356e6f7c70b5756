"""Tests for exact quantiles and global row indexes, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from halfstar.operators.quantiles import Series, compute_quantiles
from halfstar.operators.ranking import first_rows, mark_best, add_row_index
from halfstar.sources.literals import create_literal_df
from tests.helpers import to_pandas

PROBABILITIES = (0, 0.25, 0.5, 0.75, 1)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    value_counts=st.lists(
        st.tuples(st.floats(-1e12, 1e12), st.integers(1, 4)), min_size=1, max_size=30
    ),
    guess=st.floats(-100, 100),
)
def test_weighted_quantiles_are_exact_for_any_initial_bounds(
    spark, value_counts, guess
):
    df = create_literal_df(spark, value_counts, "x double, n bigint")
    series = {"x": Series(col("x"), guess, guess + 1)}
    n, actual = compute_quantiles(df, series, PROBABILITIES, weight=col("n"))["x"]
    values = np.repeat(*zip(*value_counts))
    assert n == len(values)
    assert actual == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-9, abs=1e-9
    )


def test_quantiles_converge_on_dense_cluster_with_outlier(spark):
    df = spark.range(50_001).selectExpr(
        "if(id = 0, 1e18, id * id) AS x", "double(NULL) AS none"
    )
    series = {name: Series(col(name), 0, 1e18) for name in df.columns}
    expected = np.quantile(to_pandas(df)["x"], PROBABILITIES).tolist()
    assert compute_quantiles(df, series, PROBABILITIES) == {"x": (50_001, expected)}


def test_row_index_is_contiguous_across_partitions(spark):
    keys_df = spark.range(400_000).select(xxhash64("id").alias("key"))
    table = add_row_index(keys_df, ["key"], "position")
    assert table.frame.select(spark_partition_id()).distinct().count() > 1
    assert (
        to_pandas(table.frame).sort_values("key")["position"] == np.arange(400_000)
    ).all()


def test_duplicate_rows_get_distinct_ranks(spark):
    df = create_literal_df(spark, [(2,), (1,), (1,), (3,)], "x int")
    assert first_rows(df, [col("x")], 3).collect() == [(1, 1), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([0.9, 0.8, 0.8], 1),
        ([None, 0.9, 0.8], 2),
        ([None] * 3, 0),
        ([3e-16, 0.0, 1e-16], 0),
    ],
)
def test_mark_best_selects_lowest_error_then_smallest_hyperparameter(
    spark, errors, best
):
    curve_df = create_literal_df(spark, enumerate(errors), "lam int, rmse double")
    assert [
        row.lam for row in mark_best(curve_df, 3, "rmse", "lam").collect() if row.best
    ] == [best]
