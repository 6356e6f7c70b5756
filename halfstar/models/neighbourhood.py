"""Item-based neighbourhood model: correct the additive prediction with similar movies' residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    struct,
)

from halfstar.models import additive
from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import task_count
from halfstar.operators.co_rating import find_nearest_movies
from halfstar.operators.lookup import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import MaterializedTable, checkpointed
from halfstar.sources.tables import USER_MOVIE_KEY

NEIGHBOURS = 20
MIN_COMMON_USERS = 5
OPINIONS_PER_TASK = range(25_000, 1_000_000)

_USED_WEIGHT = "sum(similarity) FILTER (WHERE value IS NOT NULL)"


@dataclass(frozen=True)
class NeighbourhoodModel:
    """Additive effects, the mean residual ``value`` per user-movie pair, and movie neighbours."""

    effects: AdditiveModel
    opinions: MaterializedTable
    neighbours: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the additive ``base``, the number of rated neighbours ``n_used``, and ``pred``.

        The correction is the similarity-weighted mean of the user's residuals on those neighbours.
        Adding 1 to the denominator shrinks it towards zero when the total similarity is low.
        """
        neighbour_list = collect_list(struct("neighbour_id", "similarity")).alias(
            "near"
        )
        by_movie = self.neighbours.groupBy("movie_id").agg(neighbour_list)
        neighbour_arrays = checkpointed(
            by_movie.select("movie_id", "near.neighbour_id", "near.similarity")
        )
        # Shuffle each user's residuals once, as a map bounded by the catalogue size. Neighbours
        # are looked up in the map after the join, so they do not multiply the shuffled rows.
        spark = rows.sparkSession
        min_tasks = task_count(spark, self.opinions.rows, OPINIONS_PER_TASK)
        num_partitions = max(min_tasks, get_shuffle_partitions(spark))
        map_entries = collect_list(struct("movie_id", "value"))
        by_user = self.opinions.frame.repartition(num_partitions, "user_id").groupBy(
            "user_id"
        )
        residual_maps = by_user.agg(map_from_entries(map_entries).alias("opinions"))
        query_pairs = (
            rows.select(*USER_MOVIE_KEY)
            .distinct()
            .repartition(num_partitions, "user_id")
        )
        corrections = checkpointed(
            lookup(query_pairs, neighbour_arrays, "movie_id")
            .join(residual_maps.hint("shuffle_hash"), "user_id")
            .withColumn(
                "value", expr("transform(neighbour_id, movie -> opinions[movie])")
            )
            .select(*USER_MOVIE_KEY, inline_outer(arrays_zip("similarity", "value")))
            .groupBy(*USER_MOVIE_KEY)
            .agg(
                expr("int(count(value)) AS n_used"),
                expr(f"sum(similarity * value) / (1 + {_USED_WEIGHT}) AS correction"),
            )
            .where("n_used > 0")
        )
        base = self.effects.estimate()
        return self.effects.attach(lookup(rows, corrections, *USER_MOVIE_KEY)).select(
            *rows.columns,
            base.alias("base"),
            coalesce("n_used", lit(0)).alias("n_used"),
            (base + coalesce("correction", lit(0.0))).alias("pred"),
        )


def fit(
    ratings: DataFrame, neighbours: int = NEIGHBOURS, min_common: int = MIN_COMMON_USERS
) -> NeighbourhoodModel:
    """Fit movie and user effects, then find each movie's nearest neighbours from the residuals."""
    effects = additive.fit(ratings, depth=2)
    mean_ratings = ratings.groupBy(*USER_MOVIE_KEY).agg(avg("rating").alias("rating"))
    residual = (col("rating") - effects.prediction()).alias("value")
    residuals = checkpointed(
        effects.attach(mean_ratings).select(*USER_MOVIE_KEY, residual)
    )
    return NeighbourhoodModel(
        effects, residuals, find_nearest_movies(residuals, neighbours, min_common)
    )
