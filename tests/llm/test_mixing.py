"""Tests for source mixing: exact targets, disjoint blocks and globally shuffled shards."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.llm import mixing
from halfstar.llm.hypergeometric import (
    allocate_shard_quotas,
    sample_hypergeometric,
    permuted,
)
from halfstar.sources.literals import create_literal_df
from tests.llm import plain_mixing
from tests.llm.helpers import documents, sort_rows, prose, count_shuffles_with_column

SCHEMA = "doc_id long, text string, source string"
SETTINGS = mixing.MixConfig(block_words=50, blocks_per_shard=40)
ROWS = [
    *((i, prose(i, 20 + i % 90), "hot") for i in range(200)),
    *((300 + i, prose(i, 60), "") for i in range(8)),
    *((400 + i, prose(i, 70), "é") for i in range(90)),
    *((500 + i, prose(i, 40), None) for i in range(60)),
    *((600, None, "Z"), (601, " \n", "Z"), (602, prose(1, 9_000), "hot")),
    *[(700, "said twice", "é"), (None, "has no id", "é")] * 2,
]
SOURCE_WEIGHTS = {"": 5, "Z": 2, "hot": 1, "é": 5, None: 2}


def expected_targets():
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in SOURCE_WEIGHTS.items()
            if source not in capped
        }
        remaining = sizes.total() - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def mixed(corpus):
    return mixing.build_mixture(
        corpus, mixing.cyclic_weights(corpus, (5, 2, 1)), SETTINGS
    )


def test_source_word_counts_match_capped_targets(mixed):
    rows = mixed.usage().collect()
    sampled_words = Counter()
    assert sort_rows((row.doc_id,) for row in rows) == sort_rows(
        row[:1] for row in ROWS
    )
    for row in rows:
        sampled_words[row.source] += row.taken
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
    assert {row.source: row.target for row in rows} == pytest.approx(expected_targets())
    assert sampled_words == {
        source: round(target) for source, target in expected_targets().items()
    }
    assert sampled_words[""] == 3 * 8 * 60


def test_shards_are_balanced_and_mixed_without_duplicates_per_epoch(mixed):
    shards = defaultdict(list)
    sample_counts = Counter()
    for span in mixed.spans.collect():
        shards[span.shard].append(span)
        sample_counts.update(
            (span.row, span.epoch, span.first_word + n) for n in range(span.words)
        )
    assert set(sample_counts.values()) == {1}
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 10
    sizes = [sum(span.words for span in spans) for spans in shards.values()]
    assert max(sizes) <= 40 * 50 and max(sizes) - min(sizes) <= 3 * 50
    for spans in shards.values():
        assert sorted(span.position for span in spans) == list(range(len(spans)))
        assert len({span.source for span in spans}) > 1


@pytest.mark.usefixtures("no_broadcasts")
def test_mixture_is_independent_of_partitioning(spark, mixed):
    weights_df = create_literal_df(
        spark, SOURCE_WEIGHTS.items(), "source string, weight int"
    )
    rerun = mixing.build_mixture(
        documents(spark, ROWS[::-1], SCHEMA, partitions=7), weights_df, SETTINGS
    )
    first, second = (
        sort_rows(result.spans.drop("row").collect()) for result in (mixed, rerun)
    )
    assert first == second


def test_span_placements_match_reference(mixed):
    spans_df = mixed.spans.select(
        "shard", "position", "doc_id", "epoch", "first_word", "words"
    )
    assert sorted(map(tuple, spans_df.collect())) == plain_mixing.spans(
        ROWS, expected_targets(), SETTINGS
    )


def test_block_permutation_determines_sampled_words(corpus, mixed, monkeypatch):
    monkeypatch.setattr(mixing, "permuted", lambda index, size, key: index)
    unpermuted = mixing.build_mixture(
        corpus, mixing.cyclic_weights(corpus, (5, 2, 1)), SETTINGS
    )
    sampled, baseline = (
        dict(m.usage().select("doc_id", "taken").collect()) for m in (mixed, unpermuted)
    )
    assert sum(sampled[doc_id] != baseline[doc_id] for doc_id in sampled) > 80


def test_document_mixing_stays_within_half_a_document_of_target(corpus):
    weights_df = mixing.cyclic_weights(corpus, (5, 2, 1))
    sampled_words = Counter()
    mixed_df = mixing.mix_documents(corpus, weights_df, SETTINGS)
    assert (
        mixed_df.dtypes == corpus.dtypes
        and count_shuffles_with_column("payload", mixed_df) == 1
    )
    for row in mixed_df.select("doc_id", "text", "source").collect():
        assert tuple(row) in ROWS
        sampled_words[row.source] += len(row.text.split())
    for source, target in expected_targets().items():
        assert abs(sampled_words[source] - target) <= (4_501 if source == "hot" else 36)


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    rows = [
        (1, "a b", "wanted"),
        (2, prose(1, 50), "unlisted"),
        (3, "c", "zero"),
        (4, "d", "null"),
    ]
    weights = [("wanted", 1.0), ("zero", 0.0), ("null", None), ("absent", 9.0)]
    weights_df = create_literal_df(spark, weights, "source string, weight double")
    result = mixing.build_mixture(documents(spark, rows, SCHEMA), weights_df)
    assert dict(result.usage().select("doc_id", "taken").collect()) == {
        1: 6,
        2: 0,
        3: 0,
        4: 0,
    }


def test_long_document_is_distributed_across_all_shards(spark):
    rows = [(1, prose(1, 400_000), "book"), (2, prose(2, 100_000), "other")]
    corpus = documents(spark, rows, SCHEMA)
    config = mixing.MixConfig(blocks_per_shard=50)
    usage_df = (
        mixing.build_mixture(corpus, mixing.cyclic_weights(corpus, [1]), config)
        .usage()
        .sort("doc_id")
    )
    sampled_words, placements = usage_df.select("taken", "places").first()
    assert sampled_words == 250_000 and {
        placement.shard for placement in placements
    } == set(range(10))
    assert max(placement.first_word for placement in placements) > 390_000


def test_long_tail_sources_are_allocated_exactly(spark):
    corpus = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'a b c d e' AS text",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
    )
    weights_df = corpus.groupBy("source").agg(F.count("*").alias("weight"))
    mix = mixing.build_mixture(
        corpus, weights_df, mixing.MixConfig(block_words=3, blocks_per_shard=1_000)
    )
    spans = mix.spans.select("shard", "doc_id", "source", "words").toArrow().to_pandas()

    assert spans.groupby("doc_id")["words"].sum().to_dict() == dict.fromkeys(
        range(60_000), 5
    )
    tail = spans.query("source != 'hot'")
    assert tail.groupby("shard").size().between(620, 780).sum() == 114
    # Each small source has two blocks, which should share a shard at the rate expected by chance.
    same_shard_rate = (tail.groupby("source")["shard"].nunique() == 1).mean()
    assert same_shard_rate == pytest.approx(1 / 114, rel=0.2)


def test_block_permutation_is_bijective_and_pseudorandom(spark):
    indices_df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS place "
        "FROM VALUES (1L), (2L), (3L), (1000L), (1024L), (4099L) AS sizes(size)"
    )
    permuted_index = permuted(col("place"), col("size"), lit(7)).alias("image")
    permutations = (
        indices_df.select("*", permuted_index)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    for size, rows in permutations.groupby("size"):
        assert sorted(rows["image"]) == list(range(size))
        # A uniform permutation has about 63% distinct steps, and an arithmetic one has only one.
        assert size < 1_000 or len(set(np.diff(rows["image"]) % size)) > 0.58 * size


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 16), (900, 400, 300)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = (lit(value).cast("long") for value in (population, marked, draws))
    samples_df = spark.range(10_000).select(
        sample_hypergeometric(*params, col("id")).alias("outcome")
    )
    empirical_pmf = (
        np.bincount(samples_df.toArrow()["outcome"], minlength=draws + 1) / 10_000
    )
    unmarked = population - marked
    combinations = [
        math.comb(marked, k) * math.comb(unmarked, draws - k) for k in range(draws + 1)
    ]
    exact_pmf = [count / math.comb(population, draws) for count in combinations]
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 0.02


def test_shard_allocation_covers_quotas_with_uniform_shuffle_variance(spark):
    quotas = [30_000, 15_000, 4_999, 2, 0]
    shards = 500
    quotas_df = create_literal_df(spark, enumerate(quotas), "source long, blocks long")
    allocations = (
        allocate_shard_quotas(quotas_df, 5, shards, seed=1)
        .toArrow()
        .to_pandas()
        .sort_values("first_slot")
    )
    assert set(allocations.groupby("shard")["blocks"].sum()) == {100, 101}
    for source, ranges in allocations.groupby("source"):
        assert [*ranges["first_slot"], quotas[source]] == [
            0,
            *ranges["blocks"].cumsum(),
        ]
    assert allocations.query("source == 0")["blocks"].var() == pytest.approx(
        100 * 0.6 * 0.4, rel=0.2
    )


@pytest.mark.parametrize(
    ("sources", "shards"), [(1, 1), (20, 37), (257, 12), (100_000, 3)]
)
def test_shard_allocation_matches_reference_for_any_source_count(
    spark, sources, shards
):
    quotas = [(source + 1) % 3 * (1 + 500 // sources) for source in range(sources)]
    quotas_df = create_literal_df(spark, enumerate(quotas), "source long, blocks long")
    allocations = allocate_shard_quotas(quotas_df, sources, shards, seed=5).toArrow()
    actual = sorted(zip(*allocations.to_pydict().values()))
    assert actual == list(
        plain_mixing.allocate_blocks_to_shards(quotas, shards, seed=5)
    )
