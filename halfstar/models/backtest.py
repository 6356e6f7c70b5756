"""Expanding-window backtest of the movie-and-user model, retrained at the start of each year.

All yearly models are fitted together. Each year's movie effects come from cumulative totals over
the earlier years, and a user's effect is only computed for the years in which that user returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    try_divide,
    var_pop,
    when,
)

from halfstar.models.additive import DEFAULT_PENALTY
from halfstar.operators.lookup import lookup
from halfstar.session import run_concurrently
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import MaterializedTable, checkpointed


def compute_yearly_errors(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Evaluate each ``year_rating`` after the first with a model fitted on all earlier years.

    Reports the RMSE of the mean, of the mean plus the movie effect, and of all three terms.
    ``n_cold`` counts cold-start rows, whose user or movie is new; missing effects count as zero.
    """
    ratings = ratings.select("user_id", "movie_id", "rating", "year_rating").dropna()
    active_years = collect_set("year_rating").alias("own_years")
    returning_users = (
        ratings.groupBy("user_id").agg(active_years).where(size("own_years") > 1)
    )
    user_years, (yearly_means, movie_effects) = run_concurrently(
        ratings.sparkSession,
        lambda: checkpointed(returning_users),
        lambda: _fit_yearly_movie_models(ratings, penalty),
    )

    # Each row is test data for its own year and training data for its user's later active years.
    test_year = col("year")
    rating_year = col("year_rating")
    exploded = (
        lookup(ratings, user_years, "user_id")
        .withColumn("year", explode(coalesce("own_years", array(rating_year))))
        .where(test_year >= rating_year)
    )
    with_effects = lookup(
        lookup(exploded, movie_effects, "movie_id", "year"), yearly_means, "year"
    )
    is_test = test_year == rating_year
    centered_rating = col("rating") - col("mu")
    movie_residual = centered_rating - coalesce("b_i", lit(0.0))
    per_user = (
        with_effects.where(col("mu").isNotNull())
        .groupBy("user_id", "year", "n_train")
        .agg(
            count_if(is_test).alias("n"),
            count_if(is_test & col("b_i").isNull()).alias("n_cold_movie"),
            avg(when(is_test, centered_rating * centered_rating)).alias("mean_square"),
            avg(when(is_test, movie_residual)).alias("offset"),
            var_pop(when(is_test, movie_residual)).alias("variance"),
            try_divide(
                F.sum(when(~is_test, movie_residual)), count_if(~is_test) + penalty
            ).alias("b_u"),
        )
    )

    def pooled_rmse_sql(mse_expr: str) -> str:
        return f"sqrt(sum(n * ({mse_expr})) / sum(n))"

    return per_user.groupBy(test_year.alias("year_rating"), "n_train").agg(
        expr("sum(n) AS n"),
        expr("sum(if(b_u IS NULL, n, n_cold_movie)) AS n_cold"),
        expr(pooled_rmse_sql("mean_square")).alias("rmse_mean"),
        expr(pooled_rmse_sql("variance + pow(`offset`, 2)")).alias("rmse_movie"),
        expr(pooled_rmse_sql("variance + pow(`offset` - coalesce(b_u, 0), 2)")).alias(
            "rmse_user"
        ),
    )


def _fit_yearly_movie_models(
    ratings: DataFrame, penalty: float
) -> tuple[MaterializedTable, MaterializedTable]:
    """Fit the mean and the movie effects for each ``year`` after the first, on all earlier years.

    Returns two tables: ``n_train`` and ``mu`` per year, and ``b_i`` per movie and year.
    """
    sum_exprs = (F.sum("n").alias("n"), F.sum("total").alias("total"))
    movie_year_totals = checkpointed(
        ratings.groupBy("movie_id", "year_rating").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    ).frame
    mean_rows, n_train, total_train = [], 0, 0.0
    for year, n, total in sorted(
        movie_year_totals.groupBy("year_rating").agg(*sum_exprs).collect()
    ):
        if n_train:
            mean_rows.append((year, n_train, total_train / n_train))
        n_train = n_train + n
        total_train = total_train + total
    schema = "year int, n_train bigint, mu double"
    yearly_means = checkpointed(
        create_literal_df(ratings.sparkSession, mean_rows, schema)
    )

    test_years = lit([year for year, _, _ in mean_rows]).cast("array<int>")
    prior_totals = (
        movie_year_totals.withColumn("year", explode(test_years))
        .where(col("year") > col("year_rating"))
        .groupBy("movie_id", "year")
        .agg(*sum_exprs)
    )
    effect = (col("total") - col("n") * col("mu")) / (col("n") + penalty)
    movie_effects = lookup(prior_totals, yearly_means, "year").select(
        "movie_id", "year", effect.alias("b_i")
    )
    return yearly_means, checkpointed(movie_effects)
