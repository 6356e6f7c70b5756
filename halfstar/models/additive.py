"""The additive model: the mean rating plus effects of the movie, the user and four time columns.

Each effect is fitted once, in order, on the residuals of the previous effects. A key's effect is
the sum of its rows' residuals divided by their count plus a regularization penalty, which shrinks
the effects of rare keys towards zero. Null is treated as a regular key.

Fitting makes three passes over the data: grouping by movie, by user, and by all time columns at
once. The four time effects are then derived from those aggregates alone. Any number of variants,
such as penalties or folds, share the three passes, as each effect is an array with one value per
variant. If the ratings are already packed into user blocks, the passes read those instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    posexplode,
)

from halfstar.functions.arrays import array_from_exprs, to_matrix
from halfstar.models import packed_effects
from halfstar.models.packed import NULL_KEY, PackedRatings
from halfstar.operators.features import TIME_COLUMNS
from halfstar.operators.lookup import lookup, prune_lookup_table
from halfstar.session import fits_broadcast
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import WORD_BYTES, MaterializedTable, checkpointed
from halfstar.sources.versions import Version

# Maps each effect to its key column, in fitting order.
EFFECT_KEYS = {
    "b_i": "movie_id",
    "b_u": "user_id",
    "b_m": "month_rating",
    "b_y": "year_release",
    "b_yr": "year_rating",
    "b_yl": "years_lapsed",
}
TIME_EFFECTS = tuple(name for name, key in EFFECT_KEYS.items() if key in TIME_COLUMNS)

DEFAULT_PENALTY = 5

EFFECTS_SCHEMA = "effect string, key_value bigint, n bigint, effect_value double"


@dataclass(frozen=True)
class ModelVariant:
    """One configuration for fitting the model.

    ``left_out`` names a key column whose effect is fixed at zero. ``learns_from`` is a SQL
    predicate that selects this variant's training rows.
    """

    penalty: float = DEFAULT_PENALTY
    left_out: str | None = None
    learns_from: str = "true"

    def effect(self, name: str, residual_sum: str, count: str) -> str:
        """Return SQL for a key's effect, given SQL for its residual sum and row count."""
        if EFFECT_KEYS[name] == self.left_out:
            return "0D"
        return f"({residual_sum}) / ({count} + {float(self.penalty)!r}D)"

    def aggregate(self, agg_expr: str) -> str:
        """Return SQL that restricts an aggregate, such as 'sum(rating)', to this variant's rows."""
        return f"{agg_expr} FILTER (WHERE {self.learns_from})"


SHRUNK = ModelVariant()
UNSHRUNK = ModelVariant(penalty=0)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Each effect table has its key, ``n`` and one ``value`` per variant.

    Both here and in the tables, ``n`` counts all training rows, ignoring the variants' filters.
    With ``users_in_place``, user effects are computed within the training data's buckets instead
    of being materialized.
    """

    variants: tuple[ModelVariant, ...]
    n: int
    means: tuple[float | None, ...]
    effects: Mapping[str, MaterializedTable]
    users_in_place: bool = False

    @property
    def mu(self) -> float | None:
        """The first variant's mean rating, or None if it had no training rows."""
        return self.means[0]

    @property
    def n_parameters(self) -> int:
        """The number of learned parameters per variant."""
        return 1 + sum(table.rows for table in self.effects.values())

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``mu`` and, per effect, its values as ``<name>`` and training count as ``n_<name>``.

        Both effect columns are null for keys not seen in training.
        """
        # Join user effects first: that join shuffles, so run it while the rows are still narrow.
        for name in sorted(self.effects, key=lambda effect: effect != "b_u"):
            key = EFFECT_KEYS[name]
            table = self.effects[name].select(
                key, expr(f"n AS n_{name}"), expr(f"value AS {name}")
            )
            if name == "b_u" and self.users_in_place:
                rows = rows.join(table.frame.hint("shuffle_hash"), key, "left")
                continue
            rows = lookup(
                rows, table, key, match_nulls=name in TIME_EFFECTS, counts=f"n_{name}"
            )
        return rows.withColumn("mu", lit(self.mu).cast("double"))

    def prediction(self, variant: int = 0, depth: int | None = None) -> Column:
        """Return the mean plus the first ``depth`` effects, or null if any of them is missing.

        Requires the columns added by :meth:`attach`.
        """
        terms = [f"{name}[{variant}]" for name in self.effects][:depth]
        return expr(" + ".join([_sql_double_literal(self.means[variant]), *terms]))

    def estimate(self, variant: int = 0) -> Column:
        """Return the prediction with missing effects treated as zero. Requires :meth:`attach`."""
        terms = [f"coalesce({name}[{variant}], 0D)" for name in self.effects]
        return expr(" + ".join([_sql_double_literal(self.means[variant]), *terms]))

    def unseen_keys(self) -> Column:
        """Count a row's keys that were not seen in training. Requires :meth:`attach`."""
        return expr(" + ".join(f"int({name} IS NULL)" for name in self.effects))

    def score(self, rows: DataFrame, name: str = "pred") -> DataFrame:
        """Add the first variant's estimate as ``name`` and the unseen key count as ``n_unseen``."""
        return self.attach(rows).select(
            *rows.columns,
            self.estimate().alias(name),
            self.unseen_keys().alias("n_unseen"),
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add the first variant's ``mu``, each of its effects, and its prediction as ``pred``."""
        effect_exprs = (f"{name}[0] AS {name}" for name in self.effects)
        return self.attach(rows).select(
            *rows.columns,
            "mu",
            *map(expr, effect_exprs),
            self.prediction().alias("pred"),
        )

    def only(self, variant: int) -> AdditiveModel:
        """Return a model containing only the given variant."""
        value = array_from_exprs([f"value[{variant}]"]).alias("value")
        effects = {
            name: table.select(EFFECT_KEYS[name], "n", value)
            for name, table in self.effects.items()
        }
        return AdditiveModel(
            (self.variants[variant],), self.n, (self.means[variant],), effects
        )

    def for_users_of(self, rows: DataFrame) -> AdditiveModel:
        """Prune the user effects so that a small batch gets the same scores at lower cost."""
        user_effects = prune_lookup_table(self.effects["b_u"], rows, "user_id")
        return replace(self, effects={**self.effects, "b_u": user_effects})

    def effect_table(self, name: str) -> DataFrame:
        """Return one effect of the first variant: its key, ``n``, and its value as ``name``."""
        return self.effects[name].frame.selectExpr(
            EFFECT_KEYS[name], "n", f"value[0] AS {name}"
        )

    def effect_rows(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the first variant's effects in long format, matching ``EFFECTS_SCHEMA``."""
        effect_dfs = (
            self.effects[name].frame.selectExpr(
                f"'{name}' AS effect",
                f"bigint({EFFECT_KEYS[name]}) AS key_value",
                "n",
                "value[0] AS effect_value",
            )
            for name in names or self.effects
        )
        return reduce(DataFrame.union, effect_dfs)

    def save(self, version: Version, table: str = "effects") -> DataFrame:
        """Write the first variant, with one partition per effect plus 'mu', and return its rows."""
        mean_df = create_literal_df(
            version.spark, [("mu", 0, self.n, self.mu)], EFFECTS_SCHEMA
        )
        stored = version.write(
            table, self.effect_rows().union(mean_df), partition_by=["effect"]
        )
        version.notes[table] = {
            "n": self.n,
            "mu": self.mu,
            "penalty": self.variants[0].penalty,
            "keys": {name: effect.rows for name, effect in self.effects.items()},
        }
        return stored.frame

    @classmethod
    def load(cls, version: Version, table: str = "effects") -> AdditiveModel:
        """Load the model that :meth:`save` wrote to ``version``."""
        stored = version.read(table)
        metadata = version.notes[table]
        effects = {}
        for name, row_count in metadata["keys"].items():
            key = col("key_value").cast("int" if name in TIME_EFFECTS else "long")
            effects[name] = stored.where(col("effect") == name, row_count).select(
                key.alias(EFFECT_KEYS[name]), "n", array("effect_value").alias("value")
            )
        return cls(
            (ModelVariant(metadata["penalty"]),),
            metadata["n"],
            (metadata["mu"],),
            effects,
        )


def fit(
    train: DataFrame,
    variants: Sequence[ModelVariant] = (SHRUNK,),
    depth: int = len(EFFECT_KEYS),
    users_in_place: bool = False,
    packed: PackedRatings | None = None,
) -> AdditiveModel:
    """Fit the mean and the first ``depth`` effects, from one to six, for all variants at once.

    ``train`` needs ``rating`` and the ids, plus the time columns if ``depth`` is above two.
    Use ``users_in_place`` when many variants are fitted on, and then joined to, data stored in
    small buckets by user: it avoids shuffling both that data and the wide user effect arrays.
    ``packed`` optionally holds the same ratings as ``train``; it saves shuffles without changing
    the result.
    """
    if any(variant != ModelVariant(variant.penalty) for variant in variants):
        packed = None
    model = replace(
        _fit_movie_effects(train, tuple(variants), packed),
        users_in_place=users_in_place,
    )
    movie_baselines = (
        _movie_levels(model) if packed and can_broadcast_movie_effects(model) else None
    )
    if depth > 1:
        if movie_baselines:
            user_effects = checkpointed(
                packed_effects.compute_user_effects(packed, movie_baselines)
            )
        else:
            user_effects = _fit_user_effects(train, model)
        model = replace(model, effects={**model.effects, "b_u": user_effects})
    if depth > 2:
        if movie_baselines:
            time_cells = packed_effects.aggregate_time_cells(packed, movie_baselines)
        else:
            time_cells = _sum_residuals(train, model, TIME_COLUMNS)
        time_effects = list(_fit_time_effects(time_cells, model).items())[: depth - 2]
        model = replace(model, effects={**model.effects, **dict(time_effects)})
    return model


def residuals(model: AdditiveModel, packed: PackedRatings) -> PackedRatings:
    """Return the residuals of the packed training ratings under the first variant's six effects.

    The model must satisfy :func:`can_broadcast_movie_effects`.
    """
    time_effects = {name: {} for name in TIME_EFFECTS}
    for name, key, _, value in model.effect_rows(TIME_EFFECTS).collect():
        time_effects[name][NULL_KEY if key is None else key] = value
    return packed_effects.subtract_effects(
        packed, _movie_levels(model.only(0)), list(time_effects.values())
    )


def can_broadcast_movie_effects(model: AdditiveModel) -> bool:
    """Return whether the model is non-empty and its movie effects fit the broadcast limit."""
    movie_effects = model.effects["b_i"]
    return model.n > 0 and fits_broadcast(
        movie_effects.frame.sparkSession, movie_effects.size
    )


def _movie_levels(model: AdditiveModel) -> packed_effects.MovieBaselines:
    movie_effects = model.effects["b_i"].frame.toArrow().sort_by("movie_id")
    baselines = to_matrix(movie_effects["value"], len(model.variants)) + np.array(
        model.means
    )
    penalties = [float(variant.penalty) for variant in model.variants]
    return packed_effects.MovieBaselines(
        movie_effects["movie_id"].to_numpy(), baselines.T, penalties
    )


def _sql_double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"{value!r}D"


def _aggregate_per_variant(variants: Sequence[ModelVariant], agg_expr: str) -> Column:
    return array_from_exprs(variant.aggregate(agg_expr) for variant in variants)


def _fit_movie_effects(
    train: DataFrame, variants: tuple[ModelVariant, ...], packed: PackedRatings | None
) -> AdditiveModel:
    if packed:
        counts, sums = (array_repeat(name, len(variants)) for name in ("n", "total"))
        movie_sums = packed.by_movie().select(
            "movie_id", "n", counts.alias("seen"), sums.alias("total")
        )
    else:
        movie_sums = train.groupBy("movie_id").agg(
            F.count("*").alias("n"),
            _aggregate_per_variant(variants, "count(1)").alias("seen"),
            _aggregate_per_variant(variants, "sum(rating)").alias("total"),
        )
    totals = checkpointed(
        movie_sums,
        n=F.sum("n"),
        means=array_from_exprs(
            f"sum(total[{i}]) / sum(seen[{i}])" for i in range(len(variants))
        ),
    )
    means = tuple(totals.stats["means"])
    values = array_from_exprs(
        variant.effect(
            "b_i",
            f"total[{i}] - seen[{i}] * {_sql_double_literal(means[i])}",
            f"seen[{i}]",
        )
        for i, variant in enumerate(variants)
    )
    movie_effects = totals.select("movie_id", "n", values.alias("value"))
    return AdditiveModel(
        variants, totals.stats["n"] or 0, means, {"b_i": movie_effects}
    )


def _sum_residuals(
    train: DataFrame, model: AdditiveModel, keys: Sequence[str]
) -> DataFrame:
    """Aggregate by ``keys``: ``n``, plus each variant's count (``seen``) and ``residual`` sum."""
    residual_sums = []
    for i, (variant, mean) in enumerate(zip(model.variants, model.means)):
        fitted_terms = " - ".join(
            [_sql_double_literal(mean), *(f"{name}[{i}]" for name in model.effects)]
        )
        residual_sums.append(variant.aggregate(f"sum(rating - {fitted_terms})"))
    counts = _aggregate_per_variant(model.variants, "count(1)").alias("seen")
    grouped = model.attach(train).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("n"),
        counts,
        array_from_exprs(residual_sums).alias("residual"),
    )


def _fit_user_effects(train: DataFrame, model: AdditiveModel) -> MaterializedTable:
    values = array_from_exprs(
        variant.effect("b_u", f"residual[{i}]", f"seen[{i}]")
        for i, variant in enumerate(model.variants)
    )
    user_effects = _sum_residuals(train, model, ["user_id"]).select(
        "user_id", "n", values.alias("value")
    )
    if model.users_in_place:
        return MaterializedTable(
            user_effects, model.n, model.n * (len(model.variants) + 6) * WORD_BYTES
        )
    return checkpointed(user_effects)


def _fit_time_effects(
    time_cells: DataFrame, model: AdditiveModel
) -> dict[str, MaterializedTable]:
    # There is one cell per month, release year and rating year, so window sizes are bounded by the
    # date range, not the number of ratings. One shuffle by variant serves all four windows.
    by_variant = posexplode(arrays_zip("seen", "residual")).alias("variant", "sums")
    cells = time_cells.select("*", by_variant)
    cells = cells.select(*TIME_COLUMNS, "n", "variant", "sums.*").repartition("variant")
    for name in TIME_EFFECTS:
        window = Window.partitionBy("variant", EFFECT_KEYS[name])
        key_sums = {
            "key_sum": F.sum("residual").over(window),
            "key_n": F.sum("seen").over(window),
        }
        variant_effects = array_from_exprs(
            variant.effect(name, "key_sum", "key_n") for variant in model.variants
        )
        cells = (
            cells.withColumns(key_sums)
            .withColumn(name, variant_effects[col("variant")])
            .withColumn("residual", expr(f"residual - seen * {name}"))
        )

    effect_structs = array_from_exprs(
        f"struct('{name}' AS effect, {EFFECT_KEYS[name]} AS key_value, {name} AS value)"
        for name in TIME_EFFECTS
    )
    # All cells of a key have the same value; use min() because, unlike first(), it needs no sort.
    values = array_from_exprs(
        f"min(if(variant = {i}, value, NULL))" for i in range(len(model.variants))
    )
    effects = checkpointed(
        cells.select("variant", "n", inline(effect_structs))
        .groupBy("effect", "key_value")
        .agg(expr("sum(if(variant = 0, n, 0)) AS n"), values.alias("value")),
        **{name: expr(f"count_if(effect = '{name}')") for name in TIME_EFFECTS},
    )
    return {
        name: effects.where(expr(f"effect = '{name}'"), effects.stats[name]).select(
            expr(f"key_value AS {EFFECT_KEYS[name]}"), "n", "value"
        )
        for name in TIME_EFFECTS
    }


def compare_effects(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two saved models: return old and new counts and values for each key in ``new_df``."""
    keys = ["effect", "key_value"]
    combined = old_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )
    return (
        combined.groupBy(*keys)
        .agg(
            expr("max(if(is_new, 0, n)) AS n_old"),
            expr("max(if(is_new, n, NULL)) AS n_new"),
            expr("max(if(is_new, NULL, effect_value)) AS old_value"),
            expr("max(if(is_new, effect_value, NULL)) AS new_value"),
        )
        .where(col("n_new").isNotNull())
    )
