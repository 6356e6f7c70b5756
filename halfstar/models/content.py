"""Content-based recommendations by genre, which also cover cold-start movies with no ratings.

Movies with identical genres form a *genre group* (the ``shelf`` column), sorted by movie effect,
and have the same similarity to any given user. Users are therefore scored against groups, and only
the top movies of a few groups are considered.

If the catalogue fits the broadcast limit, the ratings are shuffled once into blocks partitioned by
user, and each user's recommendations are computed within their block. Otherwise a join-based
fallback produces the same results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
)

from halfstar.functions.arrays import array_from_exprs, compact, dot_product, to_matrix
from halfstar.functions.metrics import COMPARISON_DECIMALS
from halfstar.functions.text import genre_list
from halfstar.models.additive import AdditiveModel
from halfstar.models.popularity import DEFAULT_TOP_K
from halfstar.models.recommending import MIN_LIKED_RATING
from halfstar.operators.blocks import Columns, map_blocks, pack_sums_by_user
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import add_row_index
from halfstar.operators.top_products import generate_candidates, top_k_dot_products
from halfstar.session import fits_broadcast
from halfstar.sources.scratch import MaterializedTable, checkpointed, staged
from halfstar.sources.tables import USER_MOVIE_KEY

# Tasks batch users so that each batch stays within this many user-group pairs, even if all tie.
_PAIRS_AT_ONCE = 1 << 20
_SCHEMA = "user_id bigint, place int, movie_id bigint, score double, b_i double"


def recommend(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each user's top unrated movies by cosine similarity to their genre profile.

    A user's profile counts, per genre, the distinct movies that they rated four stars or more.
    Ties are broken by the higher movie effect in ``model``, then by the smaller id. Returns
    ``user_id``, ``place``, ``movie_id``, ``score`` and ``b_i``; movies that share no genre with
    the profile are never recommended.
    """
    chart, n_genres = _build_genre_groups(model, movies)
    can_broadcast = chart.rows > 0 and fits_broadcast(ratings.sparkSession, chart.size)
    return (_recommend_in_blocks if can_broadcast else _recommend_by_joins)(
        ratings, chart, n_genres, length
    )


class _Catalogue(NamedTuple):
    """Movie and genre group arrays that are broadcast to every block.

    ``movie_id``, ``b_i`` and ``shelf`` are indexed by movie position, and ``genres`` and ``sizes``
    by genre group. ``shelved`` holds all movie positions, sorted by group.
    """

    movie_id: np.ndarray
    b_i: np.ndarray
    shelf: np.ndarray
    genres: np.ndarray
    sizes: np.ndarray
    shelved: np.ndarray


class _UserBlock(NamedTuple):
    """Users and their rated movies in CSR layout. User k's entries begin at ``starts[k]``."""

    user_ids: np.ndarray
    starts: np.ndarray
    position: np.ndarray
    liked: np.ndarray


def _recommend_in_blocks(
    ratings: DataFrame, chart: MaterializedTable, n_genres: int, length: int
) -> DataFrame:
    ranked_movies = chart.frame.toArrow().sort_by("position")
    first_positions, group_idx = np.unique(
        ranked_movies["shelf"].to_numpy(), return_inverse=True
    )
    catalogue = _Catalogue(
        ranked_movies["movie_id"].to_numpy().astype(np.int64),
        ranked_movies["b_i"].to_numpy(),
        group_idx,
        genres=to_matrix(ranked_movies["genres"], n_genres)[first_positions],
        sizes=np.bincount(group_idx),
        shelved=np.argsort(group_idx, kind="stable"),
    )
    interactions = (
        lookup(ratings, chart.select("movie_id", "position"), "movie_id")
        .where("position IS NOT NULL")
        .selectExpr(
            "bigint(user_id)",
            "position",
            f"if(rating >= {MIN_LIKED_RATING}, 1L, 0L) AS likes",
        )
    )
    packed = pack_sums_by_user(
        interactions, ["user_id", "position"], ratings.count(), _build_user_block
    )
    return map_blocks(
        packed, catalogue, lambda *args: _recommend_for_block(*args, length), _SCHEMA
    )


def _build_user_block(entries: Columns) -> _UserBlock:
    user_ids, starts = np.unique(entries["user_id"], return_index=True)
    position = compact(entries["position"])
    return _UserBlock(
        user_ids, np.r_[starts, len(position)], position, entries["likes"] > 0
    )


def _recommend_for_block(
    block: _UserBlock, catalogue: _Catalogue, length: int
) -> Columns:
    batch_size = max(_PAIRS_AT_ONCE // len(catalogue.sizes), 1)
    batches = []
    for offset in range(0, len(block.user_ids), batch_size):
        starts = block.starts[offset : offset + batch_size + 1]
        user = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        batch_slice = slice(*starts[[0, -1]])
        user, *rest = _top_unrated_movies(
            user,
            block.position[batch_slice],
            block.liked[batch_slice],
            catalogue,
            length,
        )
        batches.append((block.user_ids[offset + user], *rest))
    user_id, rank, position, score = map(np.concatenate, zip(*batches))
    movie_id = catalogue.movie_id[position]
    b_i = catalogue.b_i[position]
    return {
        "user_id": user_id,
        "place": rank,
        "movie_id": movie_id,
        "score": score,
        "b_i": b_i,
    }


def _top_unrated_movies(
    user_idx: np.ndarray,
    movie_idx: np.ndarray,
    liked: np.ndarray,
    catalogue: _Catalogue,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Return user, rank, movie position and score arrays for a batch of users indexed from 0."""
    sizes = catalogue.sizes
    n_movies = len(catalogue.shelf)
    user, group, score, n_rated = _rank_genre_groups(
        user_idx, movie_idx, liked, catalogue, length
    )
    # A user's groups with tied scores form a tier, which fills the slots left by higher tiers.
    rounded_score = score.round(COMPARISON_DECIMALS)
    is_tier_start = (np.diff(user, prepend=-1) != 0) | (
        np.diff(rounded_score, prepend=-1) != 0
    )
    tier = np.flatnonzero(is_tier_start)[is_tier_start.cumsum() - 1]
    n_unrated = sizes[group] - n_rated
    n_preceding = n_unrated.cumsum() - n_unrated
    slots_left = length - n_preceding[tier] + n_preceding[np.searchsorted(user, user)]
    n_candidates = np.where(
        slots_left > 0, np.minimum(slots_left + n_rated, sizes[group]), 0
    )

    match_idx = np.repeat(np.arange(len(user)), n_candidates)
    offsets = (sizes.cumsum() - sizes)[group] - (n_candidates.cumsum() - n_candidates)
    position = catalogue.shelved[np.arange(len(match_idx)) + offsets[match_idx]]
    pair_keys = user[match_idx] * n_movies + position, user_idx * n_movies + movie_idx
    unrated_idx = np.flatnonzero(np.isin(*pair_keys, assume_unique=True, invert=True))
    order = unrated_idx[
        np.argsort(
            tier[match_idx[unrated_idx]] * n_movies + position[unrated_idx],
            kind="stable",
        )
    ]
    user, position, score = (
        user[match_idx[order]],
        position[order],
        score[match_idx[order]],
    )
    rank = (np.arange(len(user)) - np.searchsorted(user, user) + 1).astype(np.int32)
    return tuple(column[rank <= length] for column in (user, rank, position, score))


def _rank_genre_groups(
    user_idx: np.ndarray,
    movie_idx: np.ndarray,
    liked: np.ndarray,
    catalogue: _Catalogue,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Rank each user's candidate genre groups by descending cosine similarity.

    Returns arrays of user, group, similarity and the number of movies the user rated in the group.
    """
    genres = catalogue.genres
    sizes = catalogue.sizes
    rated_groups = catalogue.shelf[movie_idx]
    profile_users, starts = np.unique(user_idx[liked], return_index=True)
    if not len(profile_users):
        return profile_users, profile_users, np.zeros(0), profile_users
    profiles = np.add.reduceat(genres[rated_groups[liked]], starts)
    rated_keys, counts = np.unique(
        user_idx * len(sizes) + rated_groups, return_counts=True
    )
    user, group = np.divmod(rated_keys, len(sizes))
    fully_rated = (counts == sizes[group]) & np.isin(user, profile_users)
    exclusions = np.stack(
        [np.searchsorted(profile_users, user[fully_rated]), group[fully_rated]]
    )

    profile_norms = np.linalg.norm(profiles, axis=1)
    group_norms = np.linalg.norm(genres, axis=1)
    unit_vectors = profiles / profile_norms[:, None], genres / group_norms[:, None]
    candidates = (
        (row, group, np.einsum("ij,ij->i", profiles[row], genres[group]))
        for row, group in generate_candidates(
            *unit_vectors, exclusions, length, 10.0**-COMPARISON_DECIMALS, len(sizes)
        )
    )
    row, group, dot_products = map(np.concatenate, zip(*candidates))
    score = dot_products / profile_norms[row] / group_norms[group]
    order = np.lexsort((-score.round(COMPARISON_DECIMALS), row))
    order = order[dot_products[order] > 0]
    user, group = profile_users[row[order]], group[order]
    candidate_keys = user * len(sizes) + group
    key_idx = np.searchsorted(rated_keys[:-1], candidate_keys)
    return (
        user,
        group,
        score[order],
        np.where(rated_keys[key_idx] == candidate_keys, counts[key_idx], 0),
    )


def _recommend_by_joins(
    ratings: DataFrame, chart: MaterializedTable, n_genres: int, length: int
) -> DataFrame:
    genre_groups = chart.where(col("depth") == 0).select("shelf", "genres")
    interactions = ratings.groupBy(*USER_MOVIE_KEY).agg(
        (F.max("rating") >= MIN_LIKED_RATING).alias("liked")
    )
    user_groups = staged(
        lookup(
            interactions,
            chart.select("movie_id", "shelf", "depth", "n"),
            "movie_id",
            counts="n",
        )
        .where("shelf IS NOT NULL")
        .groupBy("user_id", "shelf")
        .agg(collect_list("depth").alias("rated"), count_if("liked").alias("liked"))
    ).frame
    rated_groups = lookup(user_groups, genre_groups, "shelf")
    genre_counts = array_from_exprs(
        f"sum(liked * genres[{i}])" for i in range(n_genres)
    ).alias("counts")
    profiles = checkpointed(
        rated_groups.where("liked > 0")
        .groupBy("user_id")
        .agg(genre_counts)
        .select("user_id", _normalize_vector("counts"))
    )

    # The top movie of a group that the user has not rated outranks every movie in lower-ranked
    # groups, so only the top ``length`` such groups are needed.
    unrated_group_matches = top_k_dot_products(
        profiles.select(col("user_id").alias("query"), "factors"),
        genre_groups.select(col("shelf").alias("item"), _normalize_vector("genres")),
        user_groups.selectExpr("user_id AS query", "shelf AS item"),
        length,
        decimals=COMPARISON_DECIMALS,
    ).selectExpr("query", "item", "score", f"sequence(0, {length} - place)")
    cosine = dot_product("factors", "genres", n_genres) / sqrt(
        dot_product("genres", "genres", n_genres)
    )
    unrated_depths = array_except(sequence(lit(0), size("rated") + length - 1), "rated")
    rated_group_matches = lookup(rated_groups, profiles, "user_id").select(
        "user_id",
        "shelf",
        cosine.alias("score"),
        F.slice(unrated_depths, 1, length).alias("depths"),
    )

    matches = rated_group_matches.union(unrated_group_matches).where("score > 0")
    rank_window = Window.partitionBy("user_id").orderBy(
        -F.round("score", COMPARISON_DECIMALS), "position"
    )
    return (
        lookup(matches.withColumn("depth", explode("depths")), chart, "shelf", "depth")
        .where("movie_id IS NOT NULL")
        .select(
            "user_id",
            row_number().over(rank_window).alias("place"),
            "movie_id",
            "score",
            "b_i",
        )
        .where(col("place") <= length)
    )


def _normalize_vector(vector_col: str) -> Column:
    norm = f"sqrt(aggregate({vector_col}, 0D, (squares, x) -> squares + x * x))"
    return expr(
        f"transform(array({norm}), l -> transform({vector_col}, x -> x / l))[0] AS factors"
    )


def _build_genre_groups(
    model: AdditiveModel, movies: DataFrame
) -> tuple[MaterializedTable, int]:
    """Return the ranked movies with ``genres`` as a multi-hot vector, and that vector's length.

    ``position`` is a movie's overall rank and ``depth`` its rank within its genre group. ``shelf``
    identifies the group by the position of its top movie.
    """
    movie_genres = movies.select(
        "movie_id", explode(genre_list(col("genres"))).alias("genre")
    )
    genre_index = add_row_index(
        movie_genres.groupBy("genre").count(), ["genre"], "axis"
    )
    n_genres = max(genre_index.rows, 1)
    multi_hot = array_from_exprs(
        f"max(double(axis = {i}))" for i in range(n_genres)
    ).alias("genres")
    movie_vectors = (
        lookup(movie_genres, genre_index, "genre", counts="count")
        .groupBy("movie_id")
        .agg(multi_hot)
    )
    with_effects = movie_vectors.join(
        model.effect_table("b_i"), "movie_id", "left"
    ).fillna(0, ["n", "b_i"])
    order = [F.round("b_i", COMPARISON_DECIMALS).desc(), col("movie_id")]
    group_window = Window.partitionBy("genres").orderBy("position")
    group_columns = {
        "shelf": F.min("position").over(group_window),
        "depth": row_number().over(group_window) - 1,
    }
    return (
        checkpointed(
            add_row_index(with_effects, order, "position").frame.withColumns(
                group_columns
            )
        ),
        n_genres,
    )
