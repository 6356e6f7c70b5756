"""Joint fit of the additive model, minimising its penalised squared error over all effects.

A single pass over the effects only approximates the minimum, and repeated passes converge slowly
because the movie, year and age effects are highly collinear. Instead, the user effects are
eliminated, since they have a closed form given the movie and time effects. This leaves a linear
system with one unknown per movie and time key, which conjugate gradient solves in a few iterations.

The algorithm is the same at every scale. The movie components of each vector stay in a table, and
only the time components are held in an array. If the movies can be broadcast, the ratings are
partitioned into blocks by user, and each iteration only aggregates per-block sums. Otherwise, each
iteration joins the ratings to the movies.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from halfstar.functions.arrays import (
    array_from_exprs,
    compact,
    run_lengths,
    to_list_array,
)
from halfstar.models import additive
from halfstar.models.additive import (
    DEFAULT_PENALTY,
    EFFECT_KEYS,
    TIME_EFFECTS,
    AdditiveModel,
    ModelVariant,
)
from halfstar.operators.blocks import (
    Columns,
    map_blocks,
    pack_sums_by_user,
    sum_over_blocks,
)
from halfstar.operators.features import TIME_COLUMNS
from halfstar.operators.lookup import lookup
from halfstar.session import run_concurrently, fits_broadcast, get_shuffle_partitions
from halfstar.sources.scratch import (
    MaterializedTable,
    write_bucketed,
    checkpointed,
    staged,
)

TOLERANCE = 0.005
MAX_STEPS = 1_000

# Sentinel for a null time key, far outside the range of any month, year or age.
_NULL_KEY = -(2**31)


def fit(
    train: DataFrame, penalty: float = DEFAULT_PENALTY, tolerance: float = TOLERANCE
) -> AdditiveModel:
    """Fit all six effects jointly, holding the mean rating fixed.

    At convergence, refitting any single key to the residuals of the other five effects would
    change it by less than ``tolerance``. The solver starts from the single-pass fit and never
    increases the objective.
    """
    if penalty <= 0:
        raise ValueError("Without a penalty the joint minimum is not unique.")
    start = additive.fit(train, [ModelVariant(penalty)])
    if not start.n:
        return start
    use_blocks = fits_broadcast(train.sparkSession, start.effects["b_i"].size)
    system = (_BlockedJointSystem if use_blocks else _JointSystem)(train, start)
    return system.model(*_solve_conjugate_gradient(system, tolerance))


def _solve_conjugate_gradient(
    system: _JointSystem, tolerance: float
) -> tuple[MaterializedTable, np.ndarray]:
    """Solve for the movie effects (``value``) and time effects by preconditioned CG.

    In the movie table, ``slope`` is the negative gradient, ``bend`` is its change along the search
    ``direction``, and ``stiffness`` is the diagonal term: the rating count plus the penalty.
    """
    times = system.starting_times
    movies, time_residual = system.downhill(
        system.movies, "value", times, "slope", with_ratings=True
    )
    movies = _with_columns(movies, direction=lit(0.0))
    time_direction = np.zeros_like(times)
    rho = 1.0
    for _ in range(MAX_STEPS):
        max_movie_update, movie_rho = movies.frame.selectExpr(
            "max(abs(slope) / stiffness)", "sum(slope * slope / stiffness)"
        ).first()
        if (
            max(max_movie_update, *np.abs(time_residual) / system.time_stiffness)
            < tolerance
        ):
            return movies, times

        # The preconditioner solves for the movie and time effects with the user effects held fixed.
        reduced_residual = time_residual - system.borne_by_movies(movies, "slope")
        time_step = system.time_inverse @ reduced_residual
        movie_step = col("slope") / col("stiffness") - _weighted_time_sum(time_step)
        prev_rho = rho
        rho = movie_rho + float(reduced_residual @ time_step)
        time_direction = time_step + rho / prev_rho * time_direction
        movies = _with_columns(
            movies, direction=movie_step + rho / prev_rho * col("direction")
        )

        movies, time_residual_delta = system.downhill(
            movies, "direction", time_direction, "bend"
        )
        step_size = -rho / (
            movies.stats["product"] + float(time_direction @ time_residual_delta)
        )
        times = times + step_size * time_direction
        time_residual = time_residual + step_size * time_residual_delta
        movies = _with_columns(
            movies,
            value=col("value") + step_size * col("direction"),
            slope=col("slope") + step_size * col("bend"),
        )
    raise RuntimeError(f"The joint fit has not converged in {MAX_STEPS} steps.")


class _JointSystem:
    """The linear system for the movie and time effects, evaluated with joins.

    Holds the ratings aggregated into cells, and the co-occurrence of movies and time keys. The
    ``place`` column is a time key's index in ``time_keys``.
    """

    def __init__(self, train: DataFrame, start: AdditiveModel) -> None:
        self.start = start
        self.penalty = start.variants[0].penalty
        self.time_keys = (
            start.effect_rows(TIME_EFFECTS).sort("effect", "key_value").collect()
        )
        self.starting_times = np.array([key.effect_value for key in self.time_keys])
        self.time_stiffness = np.array([key.n for key in self.time_keys]) + self.penalty

        # A user has at most one cell per movie and month, regardless of their number of ratings.
        self.cells, (self.movies, time_system) = run_concurrently(
            train.sparkSession,
            lambda: self._cells(train),
            lambda: self._overlaps(train),
        )
        # Avoid inv(): OpenBLAS's threaded LU can deadlock once the process has forked for the JVM.
        self.time_inverse = np.linalg.pinv(time_system, hermitian=True)

    def downhill(
        self,
        movies: MaterializedTable,
        input_col: str,
        times: np.ndarray,
        name: str,
        with_ratings: bool = False,
    ) -> tuple[MaterializedTable, np.ndarray]:
        """Compute the objective's negative gradient at the point (``input_col``, ``times``).

        Returns the movie components in column ``name`` and the time components as an array. If
        ``with_ratings`` is false, the input is treated as a direction and the result is the
        negative Hessian-vector product. The table's ``product`` statistic is the dot product of
        ``input_col`` and ``name`` over all movies.
        """
        movie_sums, time_sums = self._rests(movies, input_col, times, with_ratings)
        joined = movies.frame.join(movie_sums, "movie_id")
        with_gradient = joined.withColumn(
            name, col("rest") - self.penalty * col(input_col)
        ).drop("rest")
        # A checkpoint would inherit its plan's size estimate, which each further join multiplies.
        table = staged(with_gradient, product=F.sum(col(input_col) * col(name)))
        return table, time_sums - self.penalty * times

    def borne_by_movies(self, movies: MaterializedTable, column: str) -> np.ndarray:
        """Sum ``column`` over the movies per time key, weighted by each movie's ``share``."""
        shares = movies.frame.select(column, inline("shares")).groupBy("place")
        return _to_array_by_index(
            shares.agg(F.sum(col("share") * col(column))).collect()
        )

    def model(self, movies: MaterializedTable, times: np.ndarray) -> AdditiveModel:
        """Build the model from the given movie and time effects and the optimal user effects."""
        effects = {
            "b_i": movies.select("movie_id", "n", array("value").alias("value")),
            "b_u": checkpointed(self._users(movies, times)),
        }
        for name in TIME_EFFECTS:
            value = array(_array_literal(times)[self._place(name)]).alias("value")
            effects[name] = self.start.effects[name].select(
                EFFECT_KEYS[name], "n", value
            )
        return replace(self.start, effects=effects)

    def _place(self, name: str) -> Column:
        key_values = (
            key.key_value if key.effect == name else "NULL" for key in self.time_keys
        )
        keys = array_from_exprs(
            str(_NULL_KEY if key is None else key) for key in key_values
        )
        position = array_position(keys, coalesce(EFFECT_KEYS[name], lit(_NULL_KEY)))
        return (position - 1).cast("int")

    def _cells(self, train: DataFrame) -> MaterializedTable:
        time_indices = [self._place(name).alias(name) for name in TIME_EFFECTS]
        cells = train.groupBy("user_id", "movie_id", *time_indices).agg(
            count("*").alias("n"), F.sum(col("rating") - self.start.mu).alias("excess")
        )
        by_user = cells.repartition(
            get_shuffle_partitions(train.sparkSession), "user_id"
        )
        return write_bucketed(by_user, "user_id")

    def _rests(
        self,
        movies: MaterializedTable,
        input_col: str,
        times: np.ndarray,
        with_ratings: bool,
    ) -> tuple[DataFrame, np.ndarray]:
        """Sum the residuals of all six effects per movie (as ``rest``) and per time key."""
        # Movies use the sentinel index -1, so that one aggregation covers both kinds of key.
        time_index = explode(array(*TIME_EFFECTS, lit(-1))).alias("place")
        sums = checkpointed(
            self._with_user_effects(movies, input_col, times, with_ratings)
            .select("movie_id", time_index, expr("residual - n * b_u AS rest"))
            .groupBy("place", expr("if(place < 0, movie_id, NULL) AS movie_id"))
            .agg(F.sum("rest").alias("rest")),
            times=expr("collect_list(if(place < 0, NULL, struct(place, rest)))"),
        )
        return sums.frame.drop("place"), _to_array_by_index(sums.stats["times"])

    def _users(self, movies: MaterializedTable, times: np.ndarray) -> DataFrame:
        cells = self._with_user_effects(movies, "value", times, with_ratings=True)
        return cells.groupBy("user_id").agg(
            F.sum("n").alias("n"), array(F.min("b_u")).alias("value")
        )

    def _with_user_effects(
        self,
        movies: MaterializedTable,
        input_col: str,
        times: np.ndarray,
        with_ratings: bool,
    ) -> DataFrame:
        """Add each cell's ``residual`` after movie and time effects, and the optimal ``b_u``."""
        effects = movies.frame.selectExpr(
            "movie_id", "n AS raters", f"{input_col} AS b_i"
        )
        lookup_table = replace(self.start.effects["b_i"], frame=effects)
        explained = sum(
            (_array_literal(times)[col(name)] for name in TIME_EFFECTS), col("b_i")
        )
        residual = (col("excess") if with_ratings else 0) - col("n") * explained
        user_window = Window.partitionBy("user_id")
        user_effect = F.sum("residual").over(user_window) / (
            F.sum("n").over(user_window) + self.penalty
        )
        cells = lookup(self.cells.frame, lookup_table, "movie_id", counts="raters")
        return cells.withColumn("residual", residual).withColumn("b_u", user_effect)

    def _overlaps(self, train: DataFrame) -> tuple[MaterializedTable, np.ndarray]:
        """Build the movie table and the time system from rating counts per movie and month."""
        counts = train.groupBy("movie_id", *TIME_COLUMNS).agg(count("*").alias("n"))
        time_indices = array(*map(self._place, TIME_EFFECTS)).alias("places")
        months = staged(counts.select("movie_id", time_indices, "n")).frame
        movies = self._movies(months)
        return movies, self._time_system(months, movies)

    def _movies(self, months: DataFrame) -> MaterializedTable:
        """Compute each movie's initial ``value``, ``stiffness`` and per-time-key ``shares``."""
        cooccurrences = months.select("movie_id", explode("places").alias("place"), "n")
        counts_by_movie = (
            cooccurrences.groupBy("movie_id", "place")
            .agg(F.sum("n").alias("n"))
            .groupBy("movie_id")
            .agg(collect_list(struct("place", "n")).alias("overlaps"))
        )
        movies = self.start.effect_table("b_i").withColumn(
            "stiffness", col("n") + self.penalty
        )
        shares_sql = "transform(overlaps, o -> struct(o.place AS place, o.n / stiffness AS share))"
        return staged(
            movies.join(counts_by_movie, "movie_id").selectExpr(
                "movie_id", "n", "stiffness", "b_i AS value", f"{shares_sql} AS shares"
            )
        )

    def _time_system(self, months: DataFrame, movies: MaterializedTable) -> np.ndarray:
        """Build the time effects' Schur complement: movies eliminated, user effects held fixed."""
        calendar_cells = months.groupBy("places").agg(F.sum("n").alias("weight"))
        direct_terms = calendar_cells.selectExpr(
            "transform(places, p -> struct(p AS place, 1D AS share)) AS shares",
            "weight",
        )
        entries = (
            direct_terms.union(movies.frame.selectExpr("shares", "-stiffness"))
            .select("*", explode("shares").alias("a"))
            .select("a", "weight", explode("shares").alias("b"))
            .groupBy("a.place", "b.place")
            .agg(expr("sum(weight * a.share * b.share)"))
        )
        rows, columns, values = (
            column.to_numpy() for column in entries.toArrow().columns
        )
        system = float(self.penalty) * np.eye(len(self.time_keys))
        system[rows, columns] += values
        return system


class _BlockedJointSystem(_JointSystem):
    """The same system for a broadcastable movie table, with cells packed into blocks by user."""

    def _cells(self, train: DataFrame) -> MaterializedTable:
        calendar = {column: ([], []) for column in TIME_COLUMNS}
        for index, key in enumerate(self.time_keys):
            values, indices = calendar[EFFECT_KEYS[key.effect]]
            values.append(_NULL_KEY if key.key_value is None else key.key_value)
            indices.append(index)
        movie_ids, _ = _collect_sorted_by_id(self.start.effects["b_i"], "n")
        build_block = partial(_build_user_block, movie_ids=movie_ids, calendar=calendar)
        centered_rating = (col("rating") - self.start.mu).alias("excess")
        rows = train.select(
            col("user_id").cast("long"), "movie_id", *TIME_COLUMNS, centered_rating
        )
        filled = rows.fillna(_NULL_KEY, TIME_COLUMNS)
        return pack_sums_by_user(filled, rows.columns[:-1], self.start.n, build_block)

    def _rests(
        self,
        movies: MaterializedTable,
        input_col: str,
        times: np.ndarray,
        with_ratings: bool,
    ) -> tuple[DataFrame, np.ndarray]:
        ids, values = _collect_sorted_by_id(movies, input_col)
        effects = _BroadcastEffects(values, times, self.penalty, with_ratings)
        sums = sum_over_blocks(
            self.cells, effects, _block_residual_sums, len(ids) + len(times)
        ).ravel()
        movie_sums = pa.table({"movie_id": ids, "rest": sums[: len(ids)]})
        return (
            broadcast(movies.frame.sparkSession.createDataFrame(movie_sums)),
            sums[len(ids) :],
        )

    def _users(self, movies: MaterializedTable, times: np.ndarray) -> DataFrame:
        effects = _BroadcastEffects(
            _collect_sorted_by_id(movies, "value")[1],
            times,
            self.penalty,
            with_ratings=True,
        )
        schema = "user_id bigint, n bigint, value array<double>"
        return map_blocks(self.cells, effects, _block_user_effects, schema)


class _UserBlock(NamedTuple):
    """A block's user ids, cell counts and cells. ``places`` has one index row per time effect."""

    user_ids: np.ndarray
    sizes: np.ndarray
    movie: np.ndarray
    places: np.ndarray
    n: np.ndarray
    excess: np.ndarray

    def per_user(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.sizes.cumsum() - self.sizes, dtype=float)


class _BroadcastEffects(NamedTuple):
    """Per-iteration broadcast payload. The movie effects are sorted by movie id."""

    movies: np.ndarray
    times: np.ndarray
    penalty: float
    with_ratings: bool


def _build_user_block(
    cells: Columns, movie_ids: np.ndarray, calendar: dict[str, tuple]
) -> _UserBlock:
    sizes = run_lengths(cells["user_id"])
    time_indices = [
        np.take(indices, np.searchsorted(values, cells[column]))
        for column, (values, indices) in calendar.items()
    ]
    int_arrays = (
        np.searchsorted(movie_ids, cells["movie_id"]),
        np.stack(time_indices),
        cells["n"],
    )
    user_ids = cells["user_id"][sizes.cumsum() - 1]
    return _UserBlock(user_ids, sizes, *map(compact, int_arrays), cells["excess"])


def _solve_user_effects(
    block: _UserBlock, effects: _BroadcastEffects
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's residual after movie and time effects, and each user's optimal effect."""
    explained = sum(
        map(effects.times.take, block.places), effects.movies.take(block.movie)
    )
    residual = (block.excess if effects.with_ratings else 0) - block.n * explained
    return residual, block.per_user(residual) / (
        block.per_user(block.n) + effects.penalty
    )


def _block_residual_sums(block: _UserBlock, effects: _BroadcastEffects) -> np.ndarray:
    partial_residual, b_u = _solve_user_effects(block, effects)
    residual = partial_residual - block.n * b_u.repeat(block.sizes)
    time_sums = sum(
        np.bincount(indices, residual, len(effects.times)) for indices in block.places
    )
    return np.r_[np.bincount(block.movie, residual, len(effects.movies)), time_sums][
        :, None
    ]


def _block_user_effects(
    block: _UserBlock, effects: _BroadcastEffects
) -> dict[str, np.ndarray | pa.Array]:
    n, (_, b_u) = block.per_user(block.n).astype(np.int64), _solve_user_effects(
        block, effects
    )
    return {"user_id": block.user_ids, "n": n, "value": to_list_array(b_u[:, None])}


def _collect_sorted_by_id(movies: MaterializedTable, column: str) -> list[np.ndarray]:
    """Collect ``movie_id`` and ``column``, sorted by id. The table must be broadcast-sized."""
    table = movies.frame.select("movie_id", column).toArrow().sort_by("movie_id")
    return [values.to_numpy() for values in table.columns]


def _with_columns(movies: MaterializedTable, **columns: Column) -> MaterializedTable:
    return replace(movies, frame=movies.frame.withColumns(columns))


def _array_literal(values: np.ndarray) -> Column:
    return array_from_exprs(f"{value!r}D" for value in values.tolist())


def _to_array_by_index(indexed_sums: list[tuple[int, float]]) -> np.ndarray:
    return np.array([total for _, total in sorted(indexed_sums)])


def _weighted_time_sum(times: np.ndarray) -> Column:
    """Sum ``times`` for each movie, weighted by its ``shares``."""
    values = _array_literal(times)
    return aggregate(
        "shares", lit(0.0), lambda acc, x: acc + x["share"] * values[x["place"]]
    )
