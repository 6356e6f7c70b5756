"""Data profiling for rating tables: counts, summary statistics and correlations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.functions.scale import MAX_RATING, MIN_RATING, whole_stars
from halfstar.operators.features import MODELLING_COLUMNS, TIME_COLUMNS
from halfstar.operators.lookup import lookup
from halfstar.operators.quantiles import QUARTILES, Series, compute_quantiles
from halfstar.operators.ranking import first_rows
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import checkpointed

PREVIEW_ROWS = 6

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000

COLUMN_DESCRIPTIONS = {
    "user_id": "Who gave the rating",
    "movie_id": "The movie that was rated",
    "rating": "Stars given, from 0 to 5",
    "month_rating": "UTC month in which the rating was given, from 1 to 12",
    "year_release": "Release year at the end of the movie's title; null if it has none",
    "year_rating": "UTC year in which the rating was given",
    "years_lapsed": "The movie's age when it was rated; entry errors can make it negative",
}


def preview(ratings: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows ordered by user, movie, timestamp and rating, numbered by ``place``."""
    sort_cols = [col(name) for name in ("user_id", "movie_id", "ts", "rating")]
    return first_rows(ratings, sort_cols, count)


def compute_matrix_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with the user-movie matrix's exact size and density, and the mean rating."""
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    counts = pairs.agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        count_distinct("user_id").alias("number_of_users"),
        count_distinct("movie_id").alias("number_of_movies"),
        F.count("*").alias("number_of_pairs"),
        (F.sum("total") / F.sum("n")).alias("mu"),
    )
    num_cells = col("number_of_users").cast("double") * col("number_of_movies")
    filled_share = try_divide("number_of_pairs", num_cells).alias("filled_share")
    return counts.select(*counts.columns[:-1], filled_share, "mu")


def count_by_key(
    ratings: DataFrame, key: str, distinct_col: str, output_col: str
) -> DataFrame:
    """Count rows (``n``) and exact distinct ``distinct_col`` values (``output_col``) per ``key``.

    Spark first groups by both columns, which mitigates skew from hot keys.
    """
    return ratings.groupBy(key).agg(
        F.count("*").alias("n"), count_distinct(distinct_col).alias(output_col)
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the exact count of distinct non-nulls, ``n_distinct``, per column."""
    counts = array_from_exprs(
        f"struct('{name}' AS column_name, count(1) AS n_rows, count(DISTINCT {name}) AS n_distinct)"
        for name in columns
    )
    return df.agg(counts.alias("counts")).select(inline("counts"))


def describe_schema(
    df: DataFrame, descriptions: Mapping[str, str] = COLUMN_DESCRIPTIONS
) -> DataFrame:
    """Return each described column's position, type, row count, distinct count and description."""
    dtypes = dict(df.dtypes)
    map_entries = []
    for position, (name, description) in enumerate(descriptions.items(), 1):
        metadata = {
            "column_no": position,
            "data_type": dtypes[name],
            "description": description,
        }
        map_entries += [
            lit(name),
            struct(*(lit(metadata[key]).alias(key) for key in metadata)),
        ]
    return (
        count_distinct_values(df, list(descriptions))
        .withColumn("about", create_map(*map_entries)[col("column_name")])
        .select(
            "column_name",
            "about.column_no",
            "about.data_type",
            "n_rows",
            "n_distinct",
            "about.description",
        )
    )


def summary(df: DataFrame, columns: Sequence[str] = MODELLING_COLUMNS) -> DataFrame:
    """Return the exact count, null count, min, max, quartiles and mean of each column."""
    stats = df.selectExpr(
        "count(1) AS _rows",
        *(
            f"struct(double(min({c})) AS low, avg({c}) AS mean, double(max({c})) AS high) AS {c}"
            for c in columns
        ),
    ).first()
    series = {
        name: Series(col(name), stats[name].low, stats[name].high)
        for name in columns
        if stats[name].low is not None
    }
    quartiles = compute_quantiles(df, series, QUARTILES)
    summary_rows = []
    for name in columns:
        low, mean, high = stats[name]
        n, (q1, median, q3) = quartiles.get(name, (0, [None] * 3))
        summary_rows.append(
            (name, n, stats["_rows"] - n, low, q1, median, mean, q3, high)
        )
    return create_literal_df(
        df.sparkSession,
        summary_rows,
        "column_name string, n bigint, n_missing bigint, min_value double, q1 double, "
        "median double, mean double, q3 double, max_value double",
    )


def approximate_summary(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Summarize columns per group in one pass: exact count, min, max, mean; approximate quartiles."""
    probabilities = ", ".join(f"{p}D" for p in QUARTILES)
    column_stats = array_from_exprs(
        f"struct('{c}' AS column_name, count({c}) AS n, double(min({c})) AS min_value, "
        f"avg({c}) AS mean, double(max({c})) AS max_value, "
        f"percentile_approx(double({c}), array({probabilities}), {QUANTILE_ACCURACY}) AS quartiles)"
        for c in columns
    )
    return (
        df.groupBy(group_col)
        .agg(column_stats.alias("described"))
        .select(group_col, inline("described"))
        .selectExpr(
            group_col,
            "column_name",
            "n",
            "min_value",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "mean",
            "quartiles[2] AS q3",
            "max_value",
        )
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = MODELLING_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The coefficient is null if either column is constant on those rows. Moments are computed once
    per null pattern and centred on that pattern's means, for numerical stability with large values
    such as ids. Each pair then pools the few patterns in which both columns are non-null.
    """
    null_mask = " + ".join(
        f"if({c} IS NULL, {1 << i}L, 0L)" for i, c in enumerate(columns)
    )
    with_pattern = df.selectExpr(*columns, f"{null_mask} AS pattern")
    stat_exprs = (
        f"{stat}({c}) AS `{stat} {c}`"
        for c in columns
        for stat in ("avg", "min", "max")
    )
    pattern_stats = checkpointed(
        with_pattern.groupBy("pattern").agg(*map(expr, stat_exprs))
    )
    column_pairs = combinations_with_replacement(columns, 2)
    covariance_exprs = (f"avg({a} * {b}) AS `{a} {b}`" for b, a in column_pairs)
    moments = (
        lookup(with_pattern, pattern_stats, "pattern")
        .selectExpr("pattern", *(f"{c} - `avg {c}` AS {c}" for c in columns))
        .groupBy("pattern")
        .agg(F.count("*").alias("n"), *map(expr, covariance_exprs))
    )
    patterns = lookup(moments, pattern_stats, "pattern").collect()
    correlations = []
    for b, a in combinations(columns, 2):
        complete_patterns = [row for row in patterns if row[f"{a} {b}"] is not None]
        correlations.append(
            (
                a,
                b,
                sum(row.n for row in complete_patterns),
                _pooled_correlation(complete_patterns, a, b),
            )
        )
    schema = "col_a string, col_b string, n bigint, corr double"
    return create_literal_df(df.sparkSession, correlations, schema)


def _pooled_correlation(patterns: Sequence[Row], a: str, b: str) -> float | None:
    def has_variance(column: str) -> bool:
        return (
            len(
                {row[f"{stat} {column}"] for row in patterns for stat in ("min", "max")}
            )
            > 1
        )

    def centred_means(column: str) -> np.ndarray:
        means = np.array([row[f"avg {column}"] for row in patterns])
        return means - np.average(means, weights=sizes)

    def covariance(left: str, right: str) -> float:
        within_cov = np.array([row[f"{left} {right}"] for row in patterns])
        return float(
            np.average(
                within_cov + centred_means(left) * centred_means(right), weights=sizes
            )
        )

    sizes = [row.n for row in patterns]
    stddev_product = (
        math.sqrt(covariance(a, a) * covariance(b, b))
        if has_variance(a) and has_variance(b)
        else 0
    )
    return covariance(a, b) / stddev_product if stddev_product else None


def compute_rating_shares(
    df: DataFrame, features: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Return the mean rating and the shares of whole-star and extreme ratings per feature value."""
    rating = col("rating")
    stars = whole_stars(rating)
    aggregated = df.groupBy(*features).agg(
        F.count("*").alias("n"),
        F.sum(rating).alias("total"),
        count_if(rating == stars).alias("whole"),
        count_if(stars.isin(MIN_RATING, MAX_RATING)).alias("extreme"),
    )
    return (
        aggregated.unpivot(
            ["n", "total", "whole", "extreme"], list(features), "feature", "key_value"
        )
        .groupBy("feature", "key_value")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            (F.sum("whole") / F.sum("n")).alias("whole_share"),
            (F.sum("extreme") / F.sum("n")).alias("extreme_share"),
        )
    )


def approximate_activity(df: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Return row counts and approximate distinct users and movies per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for longer periods. The default
    sketch size has a standard error of 0.6%.
    """
    monthly_sketches = df.groupBy("year_rating", "month_rating").agg(
        F.count("*").alias("n"),
        hll_sketch_agg("user_id", sketch_bits).alias("users"),
        hll_sketch_agg("movie_id", sketch_bits).alias("movies"),
    )
    periods = array(
        format_string("%04d-%02d", "year_rating", "month_rating"),
        format_string("%04d", "year_rating"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
        )
    )
