"""Profile the training set and write the results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.operators import charts, profiling
from halfstar.operators.features import TIME_COLUMNS
from halfstar.plans.inputs import load_holdout_with_features
from halfstar.session import run_concurrently
from halfstar.sources.scratch import checkpointed, resolve_output_dir
from halfstar.sources.versions import Version, publish

_SUMMARY_STATISTICS = {
    "min": "min_value",
    "q1": "q1",
    "median": "median",
    "mean": "mean",
    "q3": "q3",
    "max": "max_value",
    "missing": "n_missing",
}


def compute_profile_metrics(train: DataFrame) -> DataFrame:
    """Compute counts, summary statistics and correlations in long format.

    The result has one ``figure`` value per section, item and statistic.
    """
    summary, correlations = run_concurrently(
        train.sparkSession,
        lambda: profiling.summary(train),
        lambda: profiling.compute_correlations(train),
    )
    counts = profiling.count_distinct_values(train, ["user_id", "movie_id"]).selectExpr(
        "'train' AS item",
        "max(n_rows) AS `rows`",
        "max(n_distinct) FILTER (WHERE column_name = 'user_id') AS users",
        "max(n_distinct) FILTER (WHERE column_name = 'movie_id') AS movies",
    )
    statistics = [
        col(column).alias(name) for name, column in _SUMMARY_STATISTICS.items()
    ]
    counts, summary, correlations = (
        metrics.toDF("item", "statistic", "figure").select(
            lit(section).alias("section"),
            "item",
            "statistic",
            col("figure").cast("double"),
        )
        for section, metrics in {
            "size": counts.unpivot("item", None, "statistic", "figure"),
            "summary": summary.unpivot(
                "column_name", statistics, "statistic", "figure"
            ),
            "correlation": correlations.drop("n"),
        }.items()
    )
    return counts.union(summary).union(correlations)


def _write_rating_charts(train: DataFrame, version: Version) -> None:
    # These five charts need no user or movie ids, so they can share a single pre-aggregation.
    counts = checkpointed(train.groupBy("rating", *TIME_COLUMNS).count()).frame
    version.write_all(
        rating_histogram=lambda: charts.star_histogram(counts, "count"),
        rating_year_histogram=lambda: charts.year_histogram(counts, "count"),
        rating_density_by_month=lambda: charts.monthly_densities(counts, "count"),
        release_year_density_share=lambda: charts.stacked_star_densities(
            counts, "year_release", "count"
        ),
        years_lapsed_density_share=lambda: charts.stacked_star_densities(
            counts, "years_lapsed", "count"
        ),
    )


def _write_id_tables(train: DataFrame, version: Version) -> None:
    version.write_all(
        figures=lambda: compute_profile_metrics(train),
        movie_popularity_histogram=lambda: charts.activity_histogram(train, "movie_id"),
        user_activity_histogram=lambda: charts.activity_histogram(train, "user_id"),
    )


def write_profile(train: DataFrame, version: Version) -> DataFrame:
    """Write the profile metrics ('figures') and seven chart tables, and return the metrics."""
    run_concurrently(
        version.spark,
        lambda: _write_id_tables(train, version),
        lambda: _write_rating_charts(train, version),
    )
    return version.read("figures").frame


def explore_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training set profile as ``profile`` and return its metrics.

    Validation rows are excluded, so inspecting the profile cannot cause data leakage.
    """
    train = load_holdout_with_features(spark, data_dir, output_dir).train
    with publish(spark, f"{resolve_output_dir(spark, output_dir)}/profile") as version:
        return write_profile(train, version)
