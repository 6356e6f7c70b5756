"""Tests for substring deduplication against a brute-force reference that stores every n-gram."""

import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import batches, hash_buckets, substrings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_physical_plan,
    prose,
)


def brute_force_dedup(rows, window):
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        cleaned.append(
            (doc_id, len(words), len(removed), sorted(removed), deduped_text.decode())
        )
    return sort_rows(cleaned)


def collect_cleaned_rows(df):
    return sort_rows(
        (*row[:3], [n for span in row.removed for n in range(*span)], row.text)
        for row in df.collect()
    )


def test_removes_repeated_substrings_of_at_least_twenty_words(spark):
    shared_words = prose(1, 60).split()
    long_text = prose(2, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(shared_words)),
        (51, prose(3, 30) + "\n" + "\t".join(shared_words[:19])),
        (52, "  ".join(shared_words[40:]) + " " + prose(4, 30)),
        (-5, prose(5, 9) + " " + " ".join(shared_words[10:35])),
        (53, " ".join(shared_words).upper()),
        (54, "again " * 45),
        # These two would match only if a window crossed the document boundary.
        *((55, " ".join(shared_words[:10])), (56, " ".join(shared_words[10:20]))),
        *((60, long_text + " " + long_text[-500:]), (61, long_text[-300:])),
        *[(70, prose(6, 25))] * 3,
        *((None, prose(7, 25)), (2**62, prose(7, 25))),
    ]
    assert collect_cleaned_rows(
        substrings.remove_repeated_substrings(documents(spark, rows))
    ) == brute_force_dedup(rows, 20)


@pytest.mark.parametrize("window", [1, 11, 19])
def test_dedup_matches_reference_with_two_word_vocabulary_and_small_chunks(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 2_000)
    rng = random.Random(window)
    rows = [
        (i * 37 % 301, " ".join(rng.choices("ab", k=rng.randrange(80))))
        for i in range(300)
    ]
    result_df = substrings.remove_repeated_substrings(documents(spark, rows), window)
    assert collect_cleaned_rows(result_df) == brute_force_dedup(rows, window)


def test_distinguishes_words_with_colliding_hashes(spark):
    colliding_words = ["internationalism", "tifsbkhawewqmIfl"]
    assert len(set(batches.hash_words(pa.array(colliding_words)))) == 1
    rows = [
        (n, f"{prose(1, 19)} {word}")
        for n, word in enumerate([*colliding_words, colliding_words[1]])
    ]
    actual = collect_cleaned_rows(
        substrings.remove_repeated_substrings(documents(spark, rows))
    )
    assert actual == brute_force_dedup(rows, 20) and [row[2] for row in actual] == [
        0,
        0,
        20,
    ]


def test_constant_word_hash_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(
        batches, "hash_words", lambda words: np.zeros(len(words), np.uint64)
    )
    rows = [(n, prose(n, 40) + " " + prose(n % 7, 15 + n % 10)) for n in range(10, 90)]
    assert collect_cleaned_rows(
        substrings.remove_repeated_substrings(documents(spark, rows))
    ) == brute_force_dedup(rows, 20)


def test_indirect_bucket_routing_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(hash_buckets, "TEXT_BYTES_PER_BUCKET", 1_000)
    monkeypatch.setattr(hash_buckets, "MAX_DIRECT_BUCKETS", 1)
    rng = random.Random(0)
    rows = [
        (i * 37 % 301, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for i in range(300)
    ]
    rows += [
        *[(400, prose(1, 300))] * 5,
        (None, prose(2, 30)),
        (401, prose(2, 30)),
        (402, None),
    ]
    assert collect_cleaned_rows(
        substrings.remove_repeated_substrings(documents(spark, rows), 11)
    ) == brute_force_dedup(rows, 11)


@pytest.mark.parametrize("text_bytes", [10**9, 250 * 10**9, 10**12, 10**14])
def test_hashes_are_batched_into_few_rows_at_every_corpus_size(text_bytes):
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 700_000, np.uint64))
    layout = hash_buckets.BucketLayout.for_corpus(text_bytes, tasks=2_000)
    assert 20 * len(layout.ask(0, [hashes], None)) < len(hashes)


def test_window_doubling_stops_when_no_candidates_remain_and_never_shuffles_text(spark):
    rows = [(i, prose(i, 100)) for i in range(20)]
    result_df = substrings.remove_repeated_substrings(documents(spark, rows), window=80)
    plan = get_physical_plan(result_df)
    assert plan.count("bits:binary") == 2
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert collect_cleaned_rows(result_df) == brute_force_dedup(rows, 80)


def test_unbounded_window_doubling_finds_largest_repeated_window(spark):
    words = prose(1, 45).split()
    rows = [(n, " ".join(words[:n])) for n in (9, 19, 44, 45)] + [(0, None)]
    result_df = substrings.find_longest_repeats(documents(spark, rows), shortest=10)
    assert dict(result_df.collect()) == {0: 0, 9: 0, 19: 10, 44: 40, 45: 40}
