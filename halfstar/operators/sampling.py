"""Exact, deterministic sampling stratified by rating quartile.

Each row gets an MD5 hash (``ticket``) of the seed, user, movie and timestamp. Each stratum holds
out the rows with the lowest hashes. To avoid a sort, rows are staged with a numeric hash prefix
(``draw``) and each stratum's cutoff is found by counting. Sampling is then a per-row comparison
with the cutoff. The ratings are never shuffled, and their order and partitioning do not affect the
result. A second sample of the remaining rows can reuse the first sample's staged table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    md5,
    struct,
    substring,
    when,
)

from halfstar.functions.scale import MAX_RATING, MIN_RATING
from halfstar.operators.quantiles import (
    QUARTILES,
    Series,
    compute_order_statistics,
    compute_quantiles,
)
from halfstar.sources.scratch import staged

# Hash prefix length in hex digits, short enough for a double to represent the value exactly.
DRAW_DIGITS = 13
NEXT_DRAW = "next_draw"

_ALL_DRAWS = range(16**DRAW_DIGITS)
_MARGIN_IN_DEVIATIONS = 25
_MIN_MARGIN = 0.002


@dataclass(frozen=True)
class SampleSpec:
    """Sampling parameters: the ``share`` of each stratum to hold out and the hash ``seed``."""

    share: Fraction
    seed: int

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"The held-out share must lie between 0 and 1, not {self.share}."
            )


@dataclass(frozen=True)
class StagedSample:
    """Staged ``rows`` with ``NEXT_DRAW`` precomputed for the sample specified by ``lottery``.

    The draws are exact only within ``window``. ``rows`` can be replaced with any subset of them.
    """

    rows: DataFrame
    lottery: SampleSpec
    window: range

    def sample(self) -> DataFrame:
        """Return the same result as :func:`stratified_sample`, reusing the staged rows."""
        with_draws = self.rows.withColumnRenamed(NEXT_DRAW, "draw")
        return _draw_sample(
            with_draws, _Strata.of(with_draws), self.lottery, self.window
        )


@dataclass(frozen=True)
class _Strata:
    """The rating boundaries that divide ``n`` rows into strata."""

    n: int
    breaks: list[float]

    @classmethod
    def of(cls, ratings: DataFrame) -> _Strata:
        series = {"rating": Series(col("rating"), MIN_RATING, MAX_RATING)}
        n, breaks = compute_quantiles(ratings, series, (0, *QUARTILES, 1)).get(
            "rating", (0, [])
        )
        return cls(n, sorted(set(breaks))[1:-1])

    def number(self) -> Column:
        return sum(((col("rating") > edge).cast("int") for edge in self.breaks), lit(1))


@dataclass(frozen=True)
class _Cutoff:
    """A stratum's sample size (``quota``), last sampled ``draw``, and whether the next row ties."""

    quota: int
    draw: int
    tied: bool


def stratified_sample(ratings: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Add ``stratum`` and ``held`` to valid ratings, holding out ``fraction`` of each stratum.

    Strata are right-closed intervals, numbered from 1, between the distinct values of the ratings'
    min, quartiles and max. Each stratum's sample size is rounded up. Hash ties are broken by
    rating, and exact duplicates are interchangeable.
    """
    spec = SampleSpec(fraction, seed)
    return _draw_sample(ratings, _Strata.of(ratings), spec)


def sample_and_stage_next(
    ratings: DataFrame, spec: SampleSpec, next_spec: SampleSpec
) -> StagedSample:
    """Sample with ``spec`` and stage the draws for sampling the remainder with ``next_spec``."""
    strata = _Strata.of(ratings)
    window = _estimate_cutoff_range(
        next_spec.share, max(int(strata.n * (1 - spec.share)), 1)
    )
    with_next_draws = _with_draws(ratings, next_spec.seed, window).withColumnRenamed(
        "draw", NEXT_DRAW
    )
    return StagedSample(_draw_sample(with_next_draws, strata, spec), next_spec, window)


def _draw_sample(
    ratings: DataFrame, strata: _Strata, spec: SampleSpec, window: range | None = None
) -> DataFrame:
    """Sample the ratings. If ``window`` is given, they must already be staged with ``draw``."""
    if not strata.n:
        return ratings.drop("draw").withColumns({"stratum": lit(1), "held": lit(False)})
    stratified = ratings.withColumn("stratum", strata.number())
    n_strata = len(strata.breaks) + 1
    if window is None:
        window = _estimate_cutoff_range(spec.share, strata.n)
        stratified = staged(_with_draws(stratified, spec.seed, window)).frame
    cutoffs = _find_cutoffs(stratified, n_strata, spec.share, window)
    if any(cutoff.draw not in window for cutoff in cutoffs.values()):
        stratified = staged(_with_draws(stratified, spec.seed, _ALL_DRAWS)).frame
        cutoffs = _find_cutoffs(stratified, n_strata, spec.share, _ALL_DRAWS)
    return _flag_held_rows(stratified, cutoffs, spec.seed).drop("draw")


def ticket(seed: int) -> Column:
    """Return the MD5 hex digest of 'seed:user_id:movie_id:ts'."""
    return md5(concat_ws(":", lit(str(seed)), "user_id", "movie_id", "ts"))


def parse_hex_prefix(digest: Column, n_digits: int) -> Column:
    """Parse the first ``n_digits`` hex digits of a digest as a long."""
    return conv(substring(digest, 1, n_digits), 16, 10).cast("long")


def _estimate_cutoff_range(fraction: Fraction, n: int) -> range:
    """Estimate the range containing the cutoffs for ``n`` rows, barring heavy duplication.

    Hashes are uniform, so the cutoffs fall near ``fraction`` of the hash range. Draws far from
    that point can be clamped, so they compress away in the staged table.
    """
    margin = max(
        _MARGIN_IN_DEVIATIONS * math.sqrt(fraction * (1 - fraction) / n), _MIN_MARGIN
    )
    low = max(fraction - margin, 0)
    high = min(fraction + margin, 1)
    return range(int(low * _ALL_DRAWS.stop), int(high * _ALL_DRAWS.stop))


def _with_draws(rows: DataFrame, seed: int, window: range) -> DataFrame:
    """Add ``draw``, the numeric hash prefix, clamped to one past either end of ``window``."""
    prefix = substring("ticket", 1, DRAW_DIGITS)
    draw = (
        when(prefix > f"{window.stop - 1:0{DRAW_DIGITS}x}", window.stop)
        .when(prefix < f"{window.start:0{DRAW_DIGITS}x}", window.start - 1)
        .otherwise(parse_hex_prefix(prefix, DRAW_DIGITS))
    )
    return (
        rows.withColumn("ticket", ticket(seed)).withColumn("draw", draw).drop("ticket")
    )


def _find_cutoffs(
    df: DataFrame, n_strata: int, fraction: Fraction, window: range
) -> dict[int, _Cutoff]:
    def get_boundary_ranks(size: int) -> list[int]:
        quota = math.ceil(size * fraction)
        return [rank for rank in (quota - 1, quota) if rank < size]

    series = {
        stratum_id: Series(
            when(col("stratum") == stratum_id, col("draw")), window.start, window.stop
        )
        for stratum_id in range(1, n_strata + 1)
    }
    cutoffs = {}
    for stratum, stats in compute_order_statistics(
        df, series, get_boundary_ranks
    ).items():
        if stats.n:
            quota = math.ceil(stats.n * fraction)
            cutoff_draw = stats.at[quota - 1]
            cutoffs[stratum] = _Cutoff(
                quota, int(cutoff_draw), tied=stats.at.get(quota) == cutoff_draw
            )
    return cutoffs


def _lookup_by_stratum(values: Mapping[int, object]) -> Column:
    return coalesce(
        *(when(col("stratum") == key, value) for key, value in values.items())
    )


def _flag_held_rows(
    df: DataFrame, cutoffs: Mapping[int, _Cutoff], seed: int
) -> DataFrame:
    """Add ``held`` by comparing each row with its stratum's cutoff, breaking ties at the cutoff."""
    draw = col("draw")
    cutoff_draw = _lookup_by_stratum(
        {key: cutoff.draw for key, cutoff in cutoffs.items()}
    )
    quotas = {
        stratum: cutoff.quota for stratum, cutoff in cutoffs.items() if cutoff.tied
    }
    if not quotas:
        return df.withColumn("held", draw <= cutoff_draw)

    columns = ["rating", *(name for name in df.columns if name != "rating")]
    sort_key = struct(ticket(seed).alias("ticket"), *columns)
    dtypes = dict(df.dtypes, ticket="string")
    candidates = df.where(col("stratum").isin(*quotas) & (draw <= cutoff_draw))
    boundary_dfs, boundary_keys = [], {}
    for boundary in _find_boundary_rows(
        candidates, when(draw == cutoff_draw, sort_key), quotas
    ):
        values = boundary.position.asDict()
        fields = [
            lit(value).cast(dtypes[name]).alias(name) for name, value in values.items()
        ]
        boundary_keys[boundary.stratum] = struct(*fields)
        # No expression can distinguish exact duplicates, and numbering them would run in a single
        # task. Regenerate them in parallel with sequential ids instead.
        duplicates = df.sparkSession.range(boundary.copies)
        boundary_dfs.append(
            duplicates.select(*fields[1:], (col("id") < boundary.held).alias("held"))
        )

    boundary_key = _lookup_by_stratum(boundary_keys)
    is_tied = col("stratum").isin(*quotas) & (draw == cutoff_draw)
    is_held = when(is_tied, sort_key < boundary_key).otherwise(draw <= cutoff_draw)
    non_boundary_df = df.where(~is_tied | (sort_key != boundary_key)).withColumn(
        "held", is_held
    )
    return reduce(DataFrame.unionByName, boundary_dfs, non_boundary_df)


def _find_boundary_rows(
    candidates: DataFrame, sort_key: Column, quotas: Mapping[int, int]
) -> list[Row]:
    """Return each stratum's last sampled row, its count (``copies``) and how many are ``held``."""
    # ``sort_key`` is null below the cutoff, so all earlier rows collapse into one leading group.
    stratum_window = Window.partitionBy("stratum").orderBy("position")
    n_preceding = F.sum("copies").over(stratum_window) - col("copies")
    return (
        candidates.groupBy("stratum", sort_key.alias("position"))
        .agg(count("*").alias("copies"))
        .withColumn("held", _lookup_by_stratum(quotas) - n_preceding)
        .where(col("held").between(1, col("copies")))
        .collect()
    )
