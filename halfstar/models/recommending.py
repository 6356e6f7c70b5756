"""Top-k recommendations from a factor model, and metrics to evaluate them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from halfstar.functions.arrays import dot_product
from halfstar.models.factors import FactorModel
from halfstar.models.popularity import DEFAULT_TOP_K
from halfstar.operators.top_products import top_k_dot_products
from halfstar.sources.scratch import MaterializedTable
from halfstar.sources.tables import USER_MOVIE_KEY

MIN_LIKED_RATING = 4.0


def _filter_vectors(
    vectors: MaterializedTable, key: str, allowed: DataFrame | None, alias: str
) -> MaterializedTable:
    if allowed is not None:
        vectors = replace(
            vectors, frame=vectors.frame.join(allowed.select(key), key, "left_semi")
        )
    return vectors.select(col(key).alias(alias), "factors")


def recommend(
    model: FactorModel,
    rated: DataFrame,
    users: DataFrame | None = None,
    movies: DataFrame | None = None,
    length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each user's highest-scoring movies not already ``rated``, with the rank in ``place``.

    ``users`` and ``movies`` restrict the target users and the candidate movies.
    """
    top_k = top_k_dot_products(
        _filter_vectors(model.users, "user_id", users, "query"),
        _filter_vectors(model.movies, "movie_id", movies, "item"),
        rated.selectExpr("user_id AS query", "movie_id AS item"),
        length,
    )
    return top_k.withColumnsRenamed({"query": "user_id", "item": "movie_id"})


def find_similar_movies(model: FactorModel, length: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's nearest neighbours by cosine similarity, excluding the movie itself."""
    norm = sqrt(dot_product("factors", "factors", model.settings.rank)).alias("norm")
    unit_vector = expr(
        "transform(factors, x -> coalesce(try_divide(x, norm), 0D)) AS factors"
    )
    movies = model.movies.select("movie_id", "factors", norm).select(
        "movie_id", unit_vector
    )
    top_k = top_k_dot_products(
        _filter_vectors(movies, "movie_id", None, "query"),
        _filter_vectors(movies, "movie_id", None, "item"),
        movies.frame.selectExpr("movie_id AS query", "movie_id AS item"),
        length,
    )
    return top_k.toDF("movie_id", "place", "similar_id", "similarity")


def get_new_liked_pairs(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return user-movie pairs rated at least four stars in ``validation`` and not in ``train``."""
    liked = validation.where(col("rating") >= MIN_LIKED_RATING).select(
        *USER_MOVIE_KEY, lit(True).alias("new")
    )
    combined = liked.union(train.select(*USER_MOVIE_KEY, lit(False)))
    return (
        combined.groupBy(*USER_MOVIE_KEY)
        .agg(bool_and("new").alias("new"))
        .where("new")
        .drop("new")
    )


def compute_hit_rates(
    recommendations: DataFrame, liked: DataFrame, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the recommended movies, hit count, precision and recall for each user in ``liked``."""
    ranked_movie = when(col("place").isNotNull(), struct("place", "movie_id"))
    user_stats = (
        recommendations.select(*USER_MOVIE_KEY, "place")
        .join(liked.withColumn("liked", lit(True)), list(USER_MOVIE_KEY), "full")
        .groupBy("user_id")
        .agg(
            count("liked").alias("n_liked"),
            sort_array(collect_list(ranked_movie))["movie_id"].alias("recommended"),
            count_if(col("liked") & col("place").isNotNull())
            .cast("int")
            .alias("n_hits"),
        )
    )
    return user_stats.where(col("n_liked") > 0).withColumns(
        {
            f"precision_at_{length}": col("n_hits") / length,
            f"recall_at_{length}": col("n_hits") / col("n_liked"),
        }
    )


def summarize_hit_rates(
    recommendations: DataFrame, liked: DataFrame, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the share of users in ``liked`` with a hit, and their mean precision and recall."""
    metrics = (f"precision_at_{length}", f"recall_at_{length}")
    return compute_hit_rates(recommendations, liked, length).agg(
        count("*").alias("n_users"),
        avg((col("n_hits") > 0).cast("int")).alias("hit_share"),
        *(avg(metric).alias(metric) for metric in metrics),
    )
