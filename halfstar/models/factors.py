"""Matrix factorisation by alternating least squares (Zhou et al., 2008).

A rating is predicted as the dot product of its user and movie factor vectors. The objective is the
squared error plus an L2 penalty on both vectors, summed over the ratings. Each iteration solves for
the user factors with the movie factors fixed, and then vice versa.

MLlib's ALS fits the same model, but it gathers all ratings of a movie in one task, supports only
32-bit ids, and can neither warm-start from a saved model nor report its progress. Here each movie
is solved from partial sums that every task computes over its own ratings, in one of two ways:

* If the movie side fits the broadcast limit, the ratings are partitioned into blocks by user. Each
  iteration broadcasts the movie factors and aggregates the partial sums; neither ratings nor user
  factors are shuffled.
* Otherwise, each half-iteration is a join and an aggregation, and nothing is collected.

Both strategies produce the same factors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from halfstar.functions.arrays import (
    array_from_exprs,
    compact,
    dot_product,
    run_lengths,
    to_list_array,
    to_matrix,
)
from halfstar.functions.metrics import rmse
from halfstar.models.least_squares import (
    LeastSquaresProblems,
    compute_normal_sums,
    normal_sums_sql,
    solve_problems,
    solve_normal_equations,
    normal_sums_width,
)
from halfstar.models.packed import PackedRatings
from halfstar.operators.blocks import (
    Columns,
    map_blocks,
    pack_by_user,
    pack_sums_by_user,
    sum_over_blocks,
)
from halfstar.operators.lookup import lookup, prune_lookup_table
from halfstar.session import run_concurrently, fits_broadcast, map_concurrently
from halfstar.sources.scratch import WORD_BYTES, MaterializedTable, checkpointed, staged
from halfstar.sources.tables import USER_MOVIE_KEY
from halfstar.sources.versions import Version

# Maximum magnitude of the random noise added to each factor at initialisation.
START_SPREAD = 0.05

_SUMS = ("count(1) AS n", "sum(rating) AS total", "sum(rating * rating) AS squares")


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters: rank, L2 penalty per rating, number of iterations and random seed."""

    rank: int = 10
    penalty: float = 0.1
    passes: int = 20
    seed: int = 820

    def __post_init__(self) -> None:
        if self.rank < 1 or self.passes < 1 or self.penalty <= 0:
            raise ValueError(f"Rank, passes and penalty must all be positive: {self}")


@dataclass(frozen=True)
class IterationMetrics:
    """Training RMSE and objective value after one iteration."""

    train_rmse: float
    objective: float


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. Both tables have an id, a rating count ``n`` and ``factors``."""

    settings: Settings
    n: int
    mean: float | None
    users: MaterializedTable
    movies: MaterializedTable
    curve: tuple[IterationMetrics, ...]

    @property
    def n_parameters(self) -> int:
        """The number of learned parameters."""
        return self.settings.rank * (self.users.rows + self.movies.rows)

    def predict(self, rows: DataFrame, name: str = "pred") -> DataFrame:
        """Add the unclipped prediction, which is null for an unknown user or movie."""
        joined = _join_factors(rows, self.users, "user_id", "user_factors")
        joined = _join_factors(joined, self.movies, "movie_id", "movie_factors")
        prediction = dot_product(
            "user_factors", "movie_factors", self.settings.rank
        ).alias(name)
        return joined.select(*rows.columns, prediction)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``pred``, ``cold`` and ``fallback``. Cold-start rows fall back to the mean rating."""
        is_cold = col("product").isNull()
        fallback = when(is_cold, lit(self.mean).cast("double"))
        return self.predict(rows, "product").select(
            *rows.columns,
            is_cold.alias("cold"),
            fallback.alias("fallback"),
            coalesce("product", fallback).alias("pred"),
        )

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables as ``kind``, ``id``, ``n`` and ``factors``."""
        users, movies = (
            table.frame.selectExpr(
                f"'{kind}' AS kind", f"{kind}_id AS id", "n", "factors"
            )
            for kind, table in (("user", self.users), ("movie", self.movies))
        )
        return users.union(movies)

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for the new users in ``ratings`` from their ratings of known movies.

        Returns ``user_id``, ``n``, ``factors`` and the error ``fit_rmse`` on those ratings.
        """
        entries = _entries_without_factors(ratings, self.users, "user_id")
        solved = _solve_factors_by_join(entries, "user_id", self.movies, self.settings)
        fit_rmse = sqrt(greatest(col("squares") - col("gain"), lit(0.0)) / col("n"))
        return solved.select("user_id", "n", "factors", fit_rmse.alias("fit_rmse"))

    def newcomers(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute factors for the new users and the new movies in ``ratings``.

        Runs one ALS iteration with the existing factors held fixed. The new rows have ``n`` = 0,
        because no fit has counted their ratings yet.
        """

        def solve_factors(
            entries: DataFrame, key: str, partners: MaterializedTable
        ) -> DataFrame:
            solved = _solve_factors_by_join(entries, key, partners, self.settings)
            return solved.selectExpr(key, "0L AS n", "factors")

        new_user_entries = _entries_without_factors(ratings, self.users, "user_id")
        new_movie_entries = _entries_without_factors(ratings, self.movies, "movie_id")
        aggs = F.sum("n").alias("n"), avg("total").alias("mean")
        new_movies = checkpointed(
            new_movie_entries.groupBy("movie_id").agg(*aggs), mean=avg("mean")
        )
        movie_factors = self.movies.union(
            _initialize_movie_factors(new_movies, self.settings, None)
        )
        new_users = checkpointed(
            solve_factors(new_user_entries, "user_id", movie_factors)
        )
        user_factors = prune_lookup_table(
            self.users, new_movie_entries, "user_id"
        ).union(new_users)
        return new_users.frame, solve_factors(
            new_movie_entries, "movie_id", user_factors
        )

    def save(self, version: Version) -> FactorModel:
        """Write the factor tables and metadata to ``version`` and return the reloaded model."""
        run_concurrently(
            version.spark,
            lambda: version.write("user_vectors", self.users.frame),
            lambda: version.write("movie_vectors", self.movies.frame),
        )
        curve = [asdict(metrics) for metrics in self.curve]
        version.notes.update(
            settings=asdict(self.settings), n=self.n, mean=self.mean, curve=curve
        )
        return self.load(version)

    @classmethod
    def load(cls, version: Version) -> FactorModel:
        """Load the model that :meth:`save` wrote to ``version``."""
        metadata = version.notes
        curve = tuple(IterationMetrics(**metrics) for metrics in metadata["curve"])
        tables = version.read("user_vectors"), version.read("movie_vectors")
        return cls(
            Settings(**metadata["settings"]),
            metadata["n"],
            metadata["mean"],
            *tables,
            curve,
        )


DEFAULT_SETTINGS = Settings()


def fit(
    ratings: DataFrame | PackedRatings,
    settings: Settings = DEFAULT_SETTINGS,
    start: FactorModel | None = None,
) -> FactorModel:
    """Fit user and movie factors to ``ratings``, optionally warm-starting from ``start``."""
    return fit_candidates(ratings, [settings], start)[0]


def fit_candidates(
    ratings: DataFrame | PackedRatings,
    candidates: Sequence[Settings],
    start: FactorModel | None = None,
) -> list[FactorModel]:
    """Fit one model per candidate config, sharing the prepared ratings and each pass over them."""
    if start and any(settings.rank != start.settings.rank for settings in candidates):
        raise ValueError("A fit can only start from a model of the same rank.")
    movies = _compute_movie_stats(ratings)
    spark = movies.frame.sparkSession
    initial_factors = map_concurrently(
        spark,
        lambda config: _initialize_movie_factors(movies, config, start),
        candidates,
    )
    # Repeat ratings are aggregated into one entry, so no user has more entries than there are movies.
    if _suits_blocks(movies, candidates):
        fits = _run_als_in_blocks(
            _pack_user_blocks(ratings, movies), initial_factors, candidates
        )
    else:
        run_als = partial(
            _run_als_by_joins, staged(_aggregate_by_user_movie(ratings)).frame
        )
        fits = map_concurrently(
            spark, lambda args: run_als(*args), zip(initial_factors, candidates)
        )

    n, mean = movies.stats["n"], movies.stats["mean"]
    return [
        FactorModel(
            settings, n, mean, *tables, _build_learning_curve(movies, settings, passes)
        )
        for settings, (*tables, passes) in zip(candidates, fits)
    ]


class TrialResult(NamedTuple):
    """A candidate's training rating count and mean, with its training and holdout RMSE."""

    n: int
    mean: float | None
    train_rmse: float | None
    rmse: float | None


def evaluate_candidates(
    ratings: DataFrame, holdout: DataFrame, candidates: Sequence[Settings]
) -> list[TrialResult]:
    """Fit like :func:`fit_candidates` and evaluate on ``holdout``, excluding cold-start rows.

    With the block strategy, a user's holdout rows are co-located with their training ratings and
    predicted in the task that solves for that user, so user factors are never stored or shuffled.
    """
    spark = ratings.sparkSession
    movies = _compute_movie_stats(ratings)
    n, mean = movies.stats["n"], movies.stats["mean"]

    def evaluate_by_joins(model: FactorModel) -> TrialResult:
        (holdout_rmse,) = model.predict(holdout).agg(rmse(col("pred"))).first()
        return TrialResult(
            n, mean, model.curve[-1].train_rmse if model.curve else None, holdout_rmse
        )

    if not _suits_blocks(movies, candidates):
        return map_concurrently(
            spark, evaluate_by_joins, fit_candidates(ratings, candidates)
        )

    columns = "user_id", "movie_id", "rating"
    flagged_holdout = holdout.selectExpr(*columns, "1 AS held")
    combined = flagged_holdout.union(ratings.selectExpr(*columns, "0"))
    entries = combined.groupBy("user_id", "movie_id", "held").agg(*map(expr, _SUMS))
    build_block = partial(
        _build_user_block_with_holdout, movie_ids=_collect_sorted_movie_ids(movies)
    )
    packed = pack_by_user(entries, n + flagged_holdout.count(), build_block)
    initial_factors = map_concurrently(
        spark,
        lambda config: _initialize_movie_factors(movies, config, None),
        candidates,
    )
    _, last_broadcasts, movie_factors, passes = _run_block_iterations(
        packed, initial_factors, candidates
    )
    ((count, *squared_errors),) = sum_over_blocks(
        packed, list(zip(last_broadcasts, movie_factors)), _compute_holdout_errors, 1
    )
    curves = (_build_learning_curve(movies, *args) for args in zip(candidates, passes))
    return [
        TrialResult(
            n,
            mean,
            curve[-1].train_rmse,
            math.sqrt(max(sse, 0) / count) if count else None,
        )
        for curve, sse in zip(curves, squared_errors)
    ]


def _aggregate_by_movie(ratings: DataFrame | PackedRatings) -> DataFrame:
    if isinstance(ratings, PackedRatings):
        return ratings.by_movie()
    return ratings.groupBy("movie_id").agg(*map(expr, _SUMS))


def _aggregate_by_user_movie(ratings: DataFrame | PackedRatings) -> DataFrame:
    if isinstance(ratings, PackedRatings):
        return ratings.by_pair()
    return ratings.groupBy(*USER_MOVIE_KEY).agg(*map(expr, _SUMS))


def _pack_user_blocks(
    ratings: DataFrame | PackedRatings, movies: MaterializedTable
) -> MaterializedTable:
    build_block = partial(
        _build_user_block, movie_ids=_collect_sorted_movie_ids(movies)
    )
    if isinstance(ratings, PackedRatings):
        return ratings.blocks_by_pair(build_block)
    rows = ratings.selectExpr(*USER_MOVIE_KEY, "double(rating) AS total")
    return pack_sums_by_user(rows, USER_MOVIE_KEY, movies.stats["n"], build_block)


def _compute_movie_stats(ratings: DataFrame | PackedRatings) -> MaterializedTable:
    return checkpointed(
        _aggregate_by_movie(ratings),
        n=coalesce(F.sum("n"), lit(0)),
        mean=F.sum("total") / F.sum("n"),
        squares=F.sum("squares"),
    )


def _suits_blocks(movies: MaterializedTable, candidates: Sequence[Settings]) -> bool:
    ranks = [settings.rank for settings in candidates]
    size_bytes = (
        movies.rows * max(sum(ranks), normal_sums_width(max(ranks))) * WORD_BYTES
    )
    return movies.rows > 0 and fits_broadcast(movies.frame.sparkSession, size_bytes)


def _collect_sorted_movie_ids(movies: MaterializedTable) -> np.ndarray:
    return np.sort(movies.frame.select("movie_id").toArrow()["movie_id"].to_numpy())


def _build_learning_curve(
    movies: MaterializedTable, settings: Settings, passes: list[tuple[float, float]]
) -> tuple[IterationMetrics, ...]:
    curve, n = [], movies.stats["n"]
    for gain, squared_norms in passes:
        sse = max(movies.stats["squares"] - gain, 0.0)
        curve.append(
            IterationMetrics(math.sqrt(sse / n), sse + settings.penalty * squared_norms)
        )
    return tuple(curve)


def _join_factors(
    rows: DataFrame, factors: MaterializedTable, key: str, name: str
) -> DataFrame:
    table = factors.select(key, col("factors").alias(name), col("n").alias("_ratings"))
    return lookup(rows, table, key, counts="_ratings").drop("_ratings")


def _entries_without_factors(
    ratings: DataFrame, factors: MaterializedTable, key: str
) -> DataFrame:
    """Return one entry per rating whose ``key`` is missing from ``factors``."""
    known_keys = factors.select(key, col("n").alias("known"))
    unmatched = lookup(ratings, known_keys, key, counts="known").where(
        col("known").isNull()
    )
    return unmatched.selectExpr(
        "user_id",
        "movie_id",
        "1L AS n",
        "rating AS total",
        "rating * rating AS squares",
    )


def _initialize_movie_factors(
    movies: MaterializedTable, settings: Settings, start: FactorModel | None
) -> MaterializedTable:
    """Initialise movie factors from ``start`` where available, else from a hash of id and seed.

    The first factor is offset by the square root of the mean rating, which saves the iterations
    that would otherwise be spent learning the mean.
    """
    noise = f"xxhash64(movie_id, {settings.seed}, i) / pow(2, 63) * {START_SPREAD}D"
    offset = math.sqrt(abs(movies.stats["mean"] or 0.0))
    factors = expr(
        f"transform(sequence(0, {settings.rank - 1}), i -> {noise} + if(i = 0, {offset!r}D, 0))"
    )
    movie_counts = movies.frame.select("movie_id", "n")
    if start:
        movie_counts = lookup(
            movie_counts, start.movies.select("movie_id", "factors"), "movie_id"
        )
        factors = coalesce("factors", factors)
    return checkpointed(movie_counts.withColumn("factors", factors))


class _FitResult(NamedTuple):
    """Both factor tables, plus the gain (SSE reduction) and squared norms after each iteration."""

    users: MaterializedTable
    movies: MaterializedTable
    passes: list[tuple[float, float]]


class _UserBlock(NamedTuple):
    """A block's user ids and rating counts, with its entries grouped by user and by movie."""

    user_ids: np.ndarray
    n: np.ndarray
    by_user: LeastSquaresProblems
    by_movie: LeastSquaresProblems
    held: Columns | None = None


class _MovieFactors(NamedTuple):
    """Per-iteration broadcast payload: the movie factors, sorted by movie id, and the penalty."""

    vectors: np.ndarray
    penalty: float


def _build_user_block(entries: Columns, movie_ids: np.ndarray) -> _UserBlock:
    count, total = entries["n"], entries["total"]
    user_sizes = run_lengths(entries["user_id"]) if len(count) else np.zeros(0, int)
    offsets = user_sizes.cumsum() - user_sizes
    user_idx = np.repeat(np.arange(len(user_sizes)), user_sizes)
    movie_idx = np.searchsorted(movie_ids, entries["movie_id"])
    order = np.argsort(compact(movie_idx), kind="stable")
    movie_sizes = np.bincount(movie_idx, minlength=len(movie_ids))
    return _UserBlock(
        entries["user_id"][offsets],
        np.add.reduceat(count, offsets),
        by_user=LeastSquaresProblems(user_sizes, movie_idx, count, total),
        by_movie=LeastSquaresProblems(
            movie_sizes, user_idx[order], count[order], total[order]
        ),
    )


def _build_user_block_with_holdout(
    entries: Columns, movie_ids: np.ndarray
) -> _UserBlock:
    """Build a block and attach the holdout entries whose user and movie occur in training."""
    train, holdout = (
        {k: v[entries["held"] == flag] for k, v in entries.items()} for flag in (0, 1)
    )
    block = _build_user_block(train, movie_ids)
    is_known = np.isin(holdout["user_id"], block.user_ids) & np.isin(
        holdout["movie_id"], movie_ids
    )
    known_holdout = {
        name: holdout[name][is_known] for name in ("n", "total", "squares")
    }
    known_holdout["user"] = np.searchsorted(
        block.user_ids, holdout["user_id"][is_known]
    ).astype(np.int32)
    known_holdout["movie"] = np.searchsorted(
        movie_ids, holdout["movie_id"][is_known]
    ).astype(np.int32)
    return block._replace(held=known_holdout)


def _compute_holdout_errors(
    block: _UserBlock, fits: Sequence[tuple[_MovieFactors, np.ndarray]]
) -> np.ndarray:
    """Return one row: the holdout rating count, then each fit's sum of squared errors."""
    holdout = block.held
    totals = [holdout["n"].sum()]
    for last_broadcast, movie_factors in fits:
        user_factors = solve_problems(block.by_user, *last_broadcast)
        pred = np.einsum(
            "ij,ij->i", user_factors[holdout["user"]], movie_factors[holdout["movie"]]
        )
        totals.append(
            (
                holdout["squares"] - pred * (2 * holdout["total"] - holdout["n"] * pred)
            ).sum()
        )
    return np.array([totals], float)


def _compute_movie_normal_sums(
    block: _UserBlock, sides: Sequence[_MovieFactors]
) -> np.ndarray:
    user_factors = (
        solve_problems(block.by_user, *movie_factors) for movie_factors in sides
    )
    return np.hstack(
        [compute_normal_sums(block.by_movie, factors) for factors in user_factors]
    )


def _solve_movie_factors(
    sums: np.ndarray, candidates: Sequence[Settings]
) -> np.ndarray:
    parts = np.hsplit(
        sums, np.cumsum([normal_sums_width(config.rank) for config in candidates])
    )
    return np.hstack(
        [
            solve_normal_equations(part, config.rank, config.penalty)
            for part, config in zip(parts, candidates)
        ]
    )


def _build_user_factor_rows(
    block: _UserBlock, movies: _MovieFactors
) -> dict[str, np.ndarray | pa.Array]:
    factors = to_list_array(solve_problems(block.by_user, *movies))
    return {"user_id": block.user_ids, "n": block.n, "factors": factors}


def _run_block_iterations(
    packed: MaterializedTable,
    initial_factors: Sequence[MaterializedTable],
    candidates: Sequence[Settings],
) -> tuple[list[pa.Table], list[_MovieFactors], list[np.ndarray], list[list]]:
    """Run the ALS iterations over the user blocks.

    Returns, per candidate, the initial movie table, the last broadcast payload, the final movie
    factors and the per-iteration statistics.
    """
    spark = packed.frame.sparkSession
    tables = map_concurrently(
        spark, lambda table: table.frame.toArrow().sort_by("movie_id"), initial_factors
    )
    movie_factors = [
        to_matrix(table["factors"], config.rank)
        for table, config in zip(tables, candidates)
    ]
    last_broadcasts, passes = {}, [[] for _ in candidates]
    for iteration in range(max(config.passes for config in candidates)):
        active = {
            i: config
            for i, config in enumerate(candidates)
            if iteration < config.passes
        }
        last_broadcasts |= {
            i: _MovieFactors(movie_factors[i], config.penalty)
            for i, config in active.items()
        }
        solve = partial(_solve_movie_factors, candidates=list(active.values()))
        payloads = [last_broadcasts[i] for i in active]
        solved = sum_over_blocks(
            packed, payloads, _compute_movie_normal_sums, len(tables[0]), solve
        )
        widths = [config.rank + 2 for config in active.values()]
        for i, part in zip(active, np.hsplit(solved, np.cumsum(widths))):
            movie_factors[i] = part[:, :-2]
            passes[i].append(tuple(part[:, -2:].sum(axis=0).tolist()))
    return tables, list(last_broadcasts.values()), movie_factors, passes


def _run_als_in_blocks(
    packed: MaterializedTable,
    initial_factors: Sequence[MaterializedTable],
    candidates: Sequence[Settings],
) -> list[_FitResult]:
    spark = packed.frame.sparkSession
    tables, last_broadcasts, movie_factors, passes = _run_block_iterations(
        packed, initial_factors, candidates
    )

    def build_result(i: int) -> _FitResult:
        # The last iteration's user factors existed only inside the tasks, so recompute them.
        schema = "user_id bigint, n bigint, factors array<double>"
        movie_table = (
            tables[i]
            .drop_columns("factors")
            .append_column("factors", to_list_array(movie_factors[i]))
        )
        users, movies = run_concurrently(
            spark,
            lambda: checkpointed(
                map_blocks(packed, last_broadcasts[i], _build_user_factor_rows, schema)
            ),
            lambda: checkpointed(spark.createDataFrame(movie_table)),
        )
        return _FitResult(users, movies, passes[i])

    return map_concurrently(spark, build_result, range(len(candidates)))


def _run_als_by_joins(
    entries: DataFrame, movies: MaterializedTable, settings: Settings
) -> _FitResult:
    def update_factors(key: str, partners: MaterializedTable) -> MaterializedTable:
        solved = _solve_factors_by_join(entries, key, partners, settings)
        table = checkpointed(solved, gain=F.sum("gain"), lengths=F.sum("lengths"))
        return table.select(key, "n", "factors")

    passes = []
    for _ in range(settings.passes):
        users = update_factors("user_id", movies)
        if not users.rows:
            break
        movies = update_factors("movie_id", users)
        passes.append((movies.stats["gain"], movies.stats["lengths"]))
    return _FitResult(users, movies, passes)


def _solve_factors_by_join(
    entries: DataFrame, key: str, partners: MaterializedTable, settings: Settings
) -> DataFrame:
    """Solve for each ``key``'s factors, skipping entries with no match in ``partners``."""
    rank, penalty = settings.rank, settings.penalty
    join_key = "movie_id" if key == "user_id" else "user_id"

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        matrix = to_matrix(sums, normal_sums_width(rank))
        return to_list_array(solve_normal_equations(matrix, rank, penalty))

    sums = array_from_exprs(normal_sums_sql("factors", rank))
    return (
        _join_factors(entries, partners, join_key, "factors")
        .where(col("factors").isNotNull())
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"), F.sum("squares").alias("squares"), sums.alias("sums")
        )
        .withColumn("solved", solve("sums"))
        .selectExpr(
            key,
            "n",
            "squares",
            f"slice(solved, 1, {rank}) AS factors",
            f"solved[{rank}] AS gain",
            f"solved[{rank + 1}] AS lengths",
        )
    )
