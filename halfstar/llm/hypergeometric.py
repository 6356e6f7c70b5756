"""Allocate exact source quotas to shards, distributed as in a uniform shuffle of all blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.arrays import array_from_exprs
from halfstar.sources.scratch import staged

# By Hoeffding's bound, the probability mass beyond 5 * sqrt(draws) from the mean is below 1e-21.
SUPPORT_RADIUS = 5
STEPS_PER_PLAN = 8
# Two indices stay adjacent only if every round treats them the same way (probability 2 ** -32).
SHUFFLE_ROUNDS = 32

# A node covers a shard range and a source range, each given as a start and a power-of-two width.
_NODE_COLUMNS = ("shard", "shards", "source", "sources")
# ``early`` counts a node's blocks in the first half of its shards, and ``low`` counts those in the
# first half of its sources.
_COUNT_COLUMNS = ("blocks", "early", "low", "first_slot")


def uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the keys."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` without replacement, seeded by ``key``.

    Uses weighted reservoir sampling: each outcome in turn replaces the current sample according to
    its share of the cumulative probability. This only needs the ratio of adjacent probabilities.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    radius = SUPPORT_RADIUS * sqrt(least(draws, successes))
    lower = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper = least(draws, successes, ceil(mean + radius))

    def update_sample(state: Column, outcome: Column) -> Column:
        weight = (
            (successes - outcome + 1).cast("double")
            * (draws - outcome + 1)
            * state["share"]
        )
        previous_weight = outcome.cast("double") * (
            population - successes - draws + outcome
        )
        share = coalesce(weight / (weight + previous_weight), lit(1.0))
        sample = when(uniform(key, outcome) < share, outcome).otherwise(state["pick"])
        return struct(share.alias("share"), sample.alias("pick"))

    initial_state = expr(
        "struct(cast(NULL AS double) AS share, cast(NULL AS long) AS pick)"
    )
    return aggregate(sequence(lower, upper), initial_state, update_sample)["pick"]


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of [0, ``size``), seeded by ``key``.

    Implements the swap-or-not shuffle (Hoang et al., CRYPTO 2012): each round pairs up the indices,
    and a hash bit shared by the pair decides whether they swap. Each row computes its new index
    independently, so no sort is needed.
    """

    def swap(current: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - current, size)
        should_swap = xxhash64(key, step, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def allocate_shard_quotas(
    quotas: DataFrame, num_sources: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each source's blocks across shards so that shard totals differ by at most one block.

    ``quotas`` holds the number of ``blocks`` per ``source``, numbered 0 to ``num_sources`` - 1.
    Returns ``shard``, ``source``, ``first_slot`` and ``blocks``. A source's slot ranges cover its
    quota without gaps or overlaps.

    Bisecting a shard range requires a multivariate hypergeometric sample over all sources, which is
    computed by bisecting source ranges. Each node is therefore one narrow row with one univariate
    sample, regardless of the number of sources. A node receives one marginal total from its parent
    along each axis, and each iteration samples all nodes that have received both.
    """
    shard_levels, source_levels = (
        max(n - 1, 0).bit_length() for n in (num_shards, num_sources)
    )
    source_ranges = staged(
        _build_source_ranges(quotas, source_levels, 1 << shard_levels)
    ).frame
    key = xxhash64(lit(seed), *_NODE_COLUMNS)
    sample = sample_hypergeometric(col("blocks"), col("low"), col("early"), key)
    corner = when(least("shards", "sources") > 1, sample)
    # Nodes that span all sources split evenly; the first shards each get one remainder block.
    actual_shards, first_half = (
        f"least({width}, {num_shards} - shard)" for width in ("shards", "shards DIV 2")
    )
    even_split = expr(
        f"blocks DIV {actual_shards} * {first_half} + least(blocks % {actual_shards}, {first_half})"
    )

    nodes = source_ranges.where(f"sources = {1 << source_levels}")
    for step in range(1, shard_levels + source_levels + 1):
        sampled = nodes.withColumn("early", coalesce("early", even_split)).withColumn(
            "corner", corner
        )
        children = sampled.select(inline(_split_node())).where("blocks > 0")
        children = children.union(
            source_ranges.where(f"sources = {1 << source_levels >> step}")
        )
        nodes = children.groupBy(*_NODE_COLUMNS).agg(
            *(F.max(name).alias(name) for name in _COUNT_COLUMNS)
        )
        if step % STEPS_PER_PLAN == 0:
            nodes = staged(nodes).frame
    return nodes.select("shard", "source", "first_slot", "blocks")


def _build_source_ranges(quotas: DataFrame, levels: int, num_shards: int) -> DataFrame:
    """Build the nodes that span all shards by summing the quotas in each source range."""
    widths = explode(
        lit([1 << level for level in range(levels + 1)]).cast("array<long>")
    )
    exploded = quotas.where("blocks > 0").select(
        "source", "blocks", widths.alias("sources")
    )
    node_keys = (
        "0L AS shard",
        f"{num_shards}L AS shards",
        "source - source % sources AS source",
        "sources",
    )
    return exploded.groupBy(*map(expr, node_keys)).agg(
        F.sum("blocks").alias("blocks"),
        expr("cast(NULL AS long) AS early"),
        expr("sum(if(source % sources < sources DIV 2, blocks, 0)) AS low"),
        expr("0L AS first_slot"),
    )


def _split_node() -> Column:
    """Build a node's children from ``corner``, the sampled count of blocks both early and low."""
    children = [
        (
            "shards > 1",
            "shard, shards DIV 2, source, sources, early, NULL, corner, first_slot",
        ),
        (
            "shards > 1",
            "shard + shards DIV 2, shards DIV 2, source, sources, "
            "blocks - early, NULL, low - corner, first_slot + early",
        ),
        (
            "sources > 1",
            "shard, shards, source, sources DIV 2, low, corner, NULL, NULL",
        ),
        (
            "sources > 1",
            "shard, shards, source + sources DIV 2, sources DIV 2, "
            "blocks - low, early - corner, NULL, NULL",
        ),
    ]
    node_type = f"struct<{', '.join(f'{name}: long' for name in (*_NODE_COLUMNS, *_COUNT_COLUMNS))}>"
    return array_from_exprs(
        f"if({condition}, cast(({child}) AS {node_type}), NULL)"
        for condition, child in children
    )
