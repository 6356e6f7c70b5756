"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word
count. The source's target is converted to an exact block quota, which the tree allocates to shards
as slot ranges. A permutation of the source's blocks maps each slot to a block, so blocks are
sampled without replacement within an epoch. Each shard then shuffles its own blocks. The result
resembles a global shuffle, but needs no global sort and never collects a source into a single
task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.columns import document_id, prevent_inlining, whole_text, word_count
from halfstar.llm.hypergeometric import allocate_shard_quotas, permuted, uniform
from halfstar.llm.offsets import with_offsets
from halfstar.llm.resting import RowStore
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import add_row_index
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import MaterializedTable, staged


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings.

    The target size is ``share`` times the corpus word count, and each source is used at most
    ``max_epochs`` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"Out of range: {self}")


@dataclass(frozen=True)
class Mixture:
    """A data mixture represented as word spans of the input documents.

    ``spans`` has ``shard``, ``position`` within the shard, ``doc_id``, ``source``, ``epoch``,
    ``first_word`` and the number of ``words``. ``rows`` has each input row's ``size`` and the
    statistics of its source.
    """

    rows: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's id, size, source size, source target and sampled words (``taken``).

        ``places`` lists the row's spans in mixture order.
        """
        sorted_spans = sort_array(
            collect_list(struct("shard", "position", "first_word", "words"))
        )
        usage_df = self.spans.groupBy("row").agg(
            F.sum("words").alias("taken"), sorted_spans.alias("places")
        )
        return self.rows.join(usage_df, "row", "left").selectExpr(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            ),
            "coalesce(places, array()) AS places",
        )


def build_mixture(
    documents: DataFrame, weights: DataFrame, settings: MixConfig = MixConfig()
) -> Mixture:
    """Mix documents by ``source``, given a DataFrame of ``source`` and ``weight``.

    Each source contributes its target rounded to the nearest word, and the number of times its
    words are used differs by at most one. The result depends on the rows and the seed, but not on
    the input partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for the same source are summed. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Duplicate rows and rows without an id count as
    separate documents. Empty input produces an empty mixture, and extra columns are ignored.
    """
    row_id = monotonically_increasing_id().alias("row")
    return _build_mixture(
        documents.select(row_id, "doc_id", "text", "source"), weights, settings
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, settings: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixture as full input rows, grouped by shard and ordered within each shard.

    A document that :func:`build_mixture` samples only partially is either included in full or
    dropped, with an inclusion probability close to its sampled fraction. Each source then deviates
    from its target by at most half a document. The text is shuffled only once, into its shard.
    """
    row_store = RowStore.of(documents)
    spans = _build_mixture(
        row_store.select("doc_id", "text", "source"), weights, settings
    ).spans
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    return (
        row_store.joined(_round_to_whole_documents(spans, settings.seed))
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "position")
        .select("payload.*")
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in sorted order, nulls last."""
    sources_df = documents.select(col("source").cast("string")).distinct()
    ranked_df = add_row_index(
        sources_df, [col("source").asc_nulls_last()], "rank"
    ).frame
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _build_mixture(
    documents: DataFrame, weights: DataFrame, settings: MixConfig
) -> Mixture:
    size = word_count(whole_text()).alias("size")
    source = col("source").cast("string")
    doc_sizes_df = staged(
        documents.select("row", document_id(), source, size, _document_key())
    ).frame
    quotas = _compute_source_quotas(doc_sizes_df, weights, settings)
    rows = lookup(
        doc_sizes_df.withColumn("owner", _source_key()),
        quotas,
        "owner",
        counts="n_documents",
    )

    # Force a sort-merge join. The tree is expanded from a single row, so Spark would underestimate
    # the number of blocks and broadcast them.
    blocks_df = _sample_blocks(quotas, settings).hint("merge")
    joined_df = (
        _assign_documents_to_blocks(rows, settings)
        .join(blocks_df, ["owner", "block"])
        .where("offset < stop")
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(settings.seed), "owner", "slot"), "owner", "slot", "offset"
    )
    spans = joined_df.withColumn(
        "position", row_number().over(shuffle_window) - 1
    ).selectExpr(
        *("shard", "position", "doc_id", "source", "epoch"),
        "greatest(begin - offset, 0) AS first_word",
        "least(stop, offset + size) - greatest(begin, offset) AS words",
        *("size", "owner", "offset", "row"),
    )
    return Mixture(rows, spans)


def _document_key() -> Column:
    """Return a key that distinguishes documents even when their ids are null or duplicated."""
    digest = xxhash64(_source_key(), whole_text())
    return concat_ws(":", document_id(), digest).alias("identity")


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_source_quotas(
    doc_sizes_df: DataFrame, weights: DataFrame, settings: MixConfig
) -> MaterializedTable:
    """Compute each source's target and the corresponding integer word and block quotas."""
    source_key = _source_key().alias("owner")
    source_sizes_df = doc_sizes_df.groupBy(source_key).agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    source_weights_df = weights.groupBy(source_key).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = staged(
        source_sizes_df.join(source_weights_df, "owner", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * settings.max_epochs,
            }
        ),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources, settings.share)
    )
    block_size = settings.block_words
    epoch_size = "greatest(source_size, 1)"
    remainder_blocks = f"(quota % {epoch_size} + {block_size - 1}) DIV {block_size}"
    quotas_df = (
        sources.frame.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "per_epoch", expr(f"(source_size + {block_size - 1}) DIV {block_size}")
        )
        .withColumn(
            "blocks", expr(f"quota DIV {epoch_size} * per_epoch + {remainder_blocks}")
        )
    )
    return staged(quotas_df.drop("weight", "cap"), blocks=F.sum("blocks"))


def _solve_words_per_weight(sources: MaterializedTable, share: float) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The excess from capped sources is redistributed until no additional source exceeds its cap.
    """
    if not sources.stats["weight"]:
        return 0.0
    word_budget = share * sources.stats["words"]
    level = word_budget / sources.stats["weight"]
    while True:
        is_capped = col("cap") < col("weight") * level
        capped_words, uncapped_weight = sources.frame.agg(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (word_budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return level
        level = next_level


def _assign_documents_to_blocks(rows: DataFrame, settings: MixConfig) -> DataFrame:
    """Add each document's word ``offset`` within its source and emit one row per block it spans."""
    sort_key = xxhash64(lit(settings.seed), "identity")
    offsets_df = with_offsets(
        rows.where("size > 0 AND quota > 0"),
        "offset",
        group="owner",
        bucket=pmod(sort_key, ceil(sqrt("n_documents"))),
        order=[sort_key, "identity", "row"],
        amount=col("size"),
    )
    block_size = settings.block_words
    blocks = expr(
        f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
    )
    return offsets_df.withColumn("block", explode(blocks))


def _sample_blocks(quotas: MaterializedTable, settings: MixConfig) -> DataFrame:
    """Return the sampled ``block`` and its word range (``begin``, ``stop``) for each shard slot.

    A first permutation maps each slot to a draw index (``turn``), which spreads epochs across all
    shards. Within an epoch, draws follow a permutation of the full blocks, with the partial last
    block at the end. The final draw is truncated to the remaining word quota.
    """
    block_size = settings.block_words
    seed = lit(settings.seed)
    sources = add_row_index(
        quotas.frame.withColumnRenamed("blocks", "turns"), ["owner"], "source"
    )
    num_shards = math.ceil((quotas.stats["blocks"] or 1) / settings.blocks_per_shard)
    source_quotas_df = sources.frame.selectExpr("source", "turns AS blocks")
    shard_quotas_df = allocate_shard_quotas(
        source_quotas_df, sources.rows, num_shards, settings.seed
    )
    # Repartition before the explode, since a few rows expand into many slots.
    repartitioned_df = shard_quotas_df.repartition(
        get_shuffle_partitions(shard_quotas_df.sparkSession), "shard", "source"
    )

    draw_idx = permuted(col("slot"), col("turns"), xxhash64(seed, lit("turn"), "owner"))
    rank = col("rank")
    num_full_blocks = expr(f"source_size DIV {block_size}")
    block = permuted(rank, num_full_blocks, xxhash64(seed, lit("block"), "owner"))
    return (
        lookup(repartitioned_df, sources, "source", counts="turns")
        .withColumn(
            "slot", expr("explode(sequence(first_slot, first_slot + blocks - 1))")
        )
        .withColumn("turn", draw_idx)
        .selectExpr("*", "turn DIV per_epoch AS epoch", "turn % per_epoch AS rank")
        .withColumn(
            "block",
            prevent_inlining(when(rank < num_full_blocks, block).otherwise(rank)),
        )
        .selectExpr(
            *(
                "shard",
                "owner",
                "slot",
                "epoch",
                "block",
                f"block * {block_size} AS begin",
            ),
            f"begin + least({block_size}, quota - epoch * source_size - rank * {block_size}) AS stop",
        )
    )


def _round_to_whole_documents(spans: DataFrame, seed: int) -> DataFrame:
    """Return ``row``, ``shard`` and ``position`` of each retained copy, at its first sampled word.

    Partially sampled copies are selected by Pareto sampling (Rosén, 1997): they are ranked by the
    odds of a uniform random number divided by the odds of their sampled fraction, then accepted in
    order until the source's budget of partially sampled words is exhausted.
    """
    first_position = min_by(struct("shard", "position"), "first_word").alias("place")
    by_copy = spans.groupBy("row", "owner", "offset", "size", "epoch")
    copies_df = staged(by_copy.agg(F.sum("words").alias("words"), first_position)).frame
    partial_df = copies_df.where("words < size")
    budgets = staged(
        partial_df.groupBy("owner").agg(
            F.sum("words").alias("owed"), count("*").alias("n")
        )
    )
    rand = uniform(lit(seed), "owner", "offset")
    drop_weight = rand * expr("size - words")
    keep_weight = (1 - rand) * col("words")
    ranked_df = with_offsets(
        lookup(partial_df, budgets, "owner", counts="n").withColumn(
            "wait", drop_weight / (drop_weight + keep_weight)
        ),
        "before",
        group="owner",
        bucket=expr("floor(wait * sqrt(n))"),
        order=["wait", "offset"],
        amount=col("size"),
    )
    rounded_up_df = ranked_df.where("2 * before + size <= 2 * owed").select(
        *copies_df.columns
    )
    return copies_df.where("words = size").union(rounded_up_df).select("row", "place.*")
