"""Rankings based only on the movie effects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from halfstar.functions.metrics import COMPARISON_DECIMALS
from halfstar.models.additive import AdditiveModel
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import first_rows, add_row_index

DEFAULT_TOP_K = 10


def get_best_and_worst_movies(
    model: AdditiveModel, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the 'best' and 'worst' movies by effect per penalty ``lam``, breaking ties by lowest id."""
    rankings = []
    for variant_idx, variant in enumerate(model.variants):
        effects = model.only(variant_idx).effect_table("b_i")
        for list_name, direction in (("best", -1), ("worst", 1)):
            order = [direction * F.round("b_i", COMPARISON_DECIMALS), col("movie_id")]
            labels = (
                lit(variant.penalty).alias("lam"),
                lit(list_name).alias("list_name"),
            )
            rankings.append(first_rows(effects, order, length).select(*labels, "*"))
    return reduce(DataFrame.union, rankings)


def recommend(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame | None = None,
    by: str = "b_i",
    length: int = DEFAULT_TOP_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top unrated ``movies`` by effect, or by rating count if ``by`` is 'n'.

    ``model`` holds the movie effects of ``ratings``. All users share one global ranking, so a user
    who has rated k of its movies needs only the first k + ``length`` positions, which avoids a
    cross join with the catalogue. ``pred`` includes the user's own effect. ``users`` restricts
    which users get recommendations.
    """
    candidates = model.effect_table("b_i")
    if movies is not None:
        candidates = candidates.join(movies.select("movie_id"), "movie_id", "left_semi")
    order = [F.round(by, COMPARISON_DECIMALS).desc(), col("movie_id")]
    ranking = add_row_index(candidates, order, "position").select(
        "movie_id", "b_i", "position"
    )

    ranked_ratings = lookup(
        model.attach(ratings), ranking.select("movie_id", "position"), "movie_id"
    )
    user_effect = model.variants[0].effect(
        "b_u", "sum(rating - mu - b_i[0])", "count(1)"
    )
    # collect_set deduplicates, so the catalogue size bounds the set however often a user rates.
    user_profiles = ranked_ratings.groupBy("user_id").agg(
        expr(user_effect).alias("b_u"), collect_set("position").alias("rated")
    )
    if users is not None:
        user_profiles = user_profiles.join(
            users.select("user_id"), "user_id", "left_semi"
        )
    top_positions = sequence(lit(0), (size("rated") + length - 1).cast("long"))
    unrated = F.slice(array_except(top_positions, "rated"), 1, length)
    recommendations = user_profiles.select(
        "user_id", "b_u", posexplode(unrated).alias("index", "position")
    )
    return lookup(
        recommendations.where(col("position") < ranking.rows), ranking, "position"
    ).select(
        "user_id",
        (col("index") + 1).alias("place"),
        "movie_id",
        (lit(model.mu) + col("b_i") + col("b_u")).alias("pred"),
    )
