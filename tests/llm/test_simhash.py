"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm import simhash
from halfstar.llm.components import connected_components
from halfstar.sources.literals import create_literal_df
from halfstar.sources.scratch import staged
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, sort_rows, prose


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest() for i in starts
    ]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def components(fingerprints):
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        while frontier:
            roots[node := frontier.pop()] = root
            for other, value in fingerprints.items():
                if (
                    other not in roots
                    and ((value ^ fingerprints[node]) % 2**64).bit_count() <= 4
                ):
                    roots[other] = root
                    frontier.append(other)
    return roots


def test_edge_case_fingerprints_and_components_match_reference(spark):
    long_text = prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  B c\nd E",
        "x " * 9,
        long_text,
        long_text + " end",
        prose(2, 300),
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in components(fingerprints).items()
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, "one")]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        [*expected, (8, fingerprints[8], 7), (None, fingerprints[3], None)]
    )


def test_components_match_reference_for_chains_and_skewed_buckets(spark):
    rng = random.Random(3)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre, values = rng.getrandbits(64), [rng.getrandbits(64)]
    for step in range(200):
        values.append(flip_random_bits(values[-1], 5 if step % 40 == 39 else 4))
    values += [flip_random_bits(centre, rng.randrange(7)) for _ in range(600)] + [
        centre
    ] * 400
    rng.shuffle(values)
    fingerprints = {
        doc_id: to_signed_int64(value) for doc_id, value in enumerate(values)
    }
    df = create_literal_df(spark, fingerprints.items(), "doc_id long, fingerprint long")
    result_df = simhash.link_fingerprints(df, simhash.SimHashConfig(tile_size=16))
    assert dict(result_df.select("doc_id", "component_id").collect()) == components(
        fingerprints
    )


def test_skewed_block_is_split_to_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    free_bits = [
        bit
        for bit in range(64)
        if not simhash.build_block_masks(1_000, 4)[0] >> bit & 1
    ]
    values = [sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(800)]
    # Four adjacent free bits span four blocks, so these pairs match only on the shared block.
    for value in values[:200]:
        start = rng.randrange(len(free_bits) - 5)
        values.append(
            value
            ^ sum(1 << bit for bit in free_bits[start : start + rng.choice([4, 5])])
        )
    fingerprints = {
        doc_id: to_signed_int64(value) for doc_id, value in enumerate(values)
    }
    df = create_literal_df(spark, fingerprints.items(), "doc_id long, fingerprint long")
    config = simhash.SimHashConfig(tile_size=2)

    result_df = simhash.link_fingerprints(df, config)
    assert dict(result_df.select("doc_id", "component_id").collect()) == components(
        fingerprints
    )

    staged_nodes = staged(df.withColumnRenamed("doc_id", "node"))
    count_after_split = simhash._cells(staged_nodes, config).count()
    monkeypatch.setattr(simhash, "MAX_TILES", len(fingerprints))
    assert 20 * count_after_split < simhash._cells(staged_nodes, config).count()


@pytest.mark.usefixtures("no_broadcasts")
def test_components_match_reference_for_dense_cluster_requiring_multiple_splits(spark):
    rng = random.Random(6)
    values = (sum(1 << bit for bit in rng.sample(range(64), 6)) for _ in range(700))
    fingerprints = {
        doc_id: to_signed_int64(~value) for doc_id, value in enumerate(values)
    }
    df = create_literal_df(spark, fingerprints.items(), "doc_id long, fingerprint long")
    result_df = simhash.link_fingerprints(df, simhash.SimHashConfig(tile_size=1))
    assert dict(result_df.select("doc_id", "component_id").collect()) == components(
        fingerprints
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([10, 10**7, 10**9, 10**12])
)
def test_close_fingerprints_share_a_block_at_every_corpus_size(
    differing_bits, corpus_size
):
    difference = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & difference == 0 for mask in simhash.build_block_masks(corpus_size, 4)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_connected_components_on_path_and_star_with_max_id_hub(spark):
    edges = [
        *((n + 1, n) for n in range(20)),
        *((9_999, n) for n in range(100, 900)),
        (50, 50),
    ]
    roots = connected_components(create_literal_df(spark, edges * 2, "a long, b long"))
    expected = dict.fromkeys(range(21), 0) | dict.fromkeys(
        [*range(100, 900), 9_999], 100
    )
    assert dict(roots.frame.collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text, other_text = prose(4, 2_000), prose(5, 50)
    rows = [
        (2, text),
        (1, text + " more"),
        (3, other_text),
        (3, other_text),
        (None, other_text),
    ]
    df = documents(spark, [*rows, (4, None), (5, "")])
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert sort_rows(deduped_df.select("doc_id").collect()) == [
        (1,),
        (3,),
        (4,),
        (None,),
    ]
