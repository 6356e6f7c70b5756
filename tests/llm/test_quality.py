"""Tests for the quality classifier: scores against brute-force k-NN, and held-out accuracy."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import quality, recipe
from halfstar.llm.batches import hash_words
from halfstar.llm.terms import _BYTE_CLASSES, N_TERMS, build_term_matrix
from halfstar.sources.literals import create_literal_df
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, sort_rows, prose

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate synthetic low-quality text with junk symbols or repeated words."""
    words = prose(seed, 60).split()
    return " ".join(
        [word + "$$$" for word in words] if seed % 2 else sorted(words[:3] * 20)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, make_corrupted_text(i) if i % 3 == 0 else prose(i, 80)) for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    rows += [
        (None, make_corrupted_text(1)),
        (91, make_corrupted_text(2)),
        (92, make_corrupted_text(3)),
        (93, None),
        *rows[:5],
    ]
    labels += [(None, 1), (91, None), (92, 7), (93, 0), (404, 0), *labels[:5]]
    return quality.fit(
        documents(spark, rows), create_literal_df(spark, labels, LABEL_SCHEMA)
    )


def plain_terms(text):
    """Compute the term vector for one text as an unvectorized reference."""
    data = text.encode()
    words = text.encode().lower().split()
    classes = [
        next((n for n, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars), 0)
        for b in data
    ]

    def bucket_repeat_distances(items):
        last_seen = {}
        for position, item in enumerate(items):
            yield min((position - last_seen.get(item, position)).bit_length(), 9)
            last_seen[item] = position

    feature_groups = [
        (256, (int(hash_words(pa.array([word]))[0]) % 256 for word in words)),
        (
            512,
            (64 * a + 8 * b + c for a, b, c in zip(classes, classes[1:], classes[2:])),
        ),
        (10, bucket_repeat_distances(words)),
        (10, bucket_repeat_distances(zip(words, words[1:], words[2:]))),
    ]
    histograms = [(width, Counter(items)) for width, items in feature_groups]
    frequencies = [
        counts[n] / (counts.total() or 1)
        for width, counts in histograms
        for n in range(width)
    ]
    long_word_ratio = sum(len(word) for word in words if len(word) > 64) / (
        len(b"".join(words)) or 1
    )
    return np.sqrt([*frequencies, long_word_ratio])


def test_term_matrix_matches_reference():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        make_corrupted_text(1),
        make_corrupted_text(2),
        prose(3, 2_000, 300),
        "a " + "x" * 96,
    ]
    np.testing.assert_allclose(
        build_term_matrix(pa.array(texts)), list(map(plain_terms, texts))
    )


def test_training_vectors_match_reference_svd(classifier):
    texts = [
        *(make_corrupted_text(i) if i % 3 == 0 else prose(i, 80) for i in range(90)),
        "",
    ]
    terms = np.array(list(map(plain_terms, texts)))
    tfidf = (terms * (1 + np.log(92 / (1 + (terms > 0).sum(axis=0)))))[:-1]
    u, singular_values, _ = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )
    latent = (u * singular_values)[:, :48]
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    fitted = classifier.vectors[:-1]
    np.testing.assert_allclose(fitted @ fitted.T, latent @ latent.T, atol=1e-5)


def test_each_labelled_document_yields_one_training_example(classifier):
    assert sorted(classifier.labels) == [0] * 31 + [1] * 60


def test_scores_match_weighted_vote_of_exact_neighbours(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(200, 150_000),
        prose(201, 50),
        make_corrupted_text(202),
        make_corrupted_text(203),
    ]
    texts.append(prose(204, 30) + " " + make_corrupted_text(205)[:150])
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    actual = classifier.scores(documents(spark, rows)).collect()
    assert sort_rows(row[:1] for row in actual) == sort_rows(row[:1] for row in rows)
    for doc_id, score in actual:
        terms = (
            build_term_matrix(pa.array([dict(rows)[doc_id] or ""]))[0]
            * classifier.rarity
        )
        latent = terms @ classifier.projection
        cosines = classifier.vectors @ latent / (np.linalg.norm(latent) or 1)
        is_neighbour = cosines >= np.sort(cosines)[-15] - 1e-9
        weights = np.exp(cosines[is_neighbour] / 0.05)
        examples = classifier.vectors @ classifier.projection.T
        confidence = (
            min((examples @ terms).max() / (np.linalg.norm(terms) or 1) / 0.3, 1) ** 2
        )
        vote = np.average(classifier.labels[is_neighbour], weights=weights)
        assert score == pytest.approx(confidence * vote)


def test_rejects_out_of_distribution_texts(spark, medium_dir):
    outliers = ["", " \n", "a" * 5_000, "0123456789" * 300, '{"a": [1, null]}']
    assert (
        recipe.quality_classifier(spark, medium_dir).vote(pa.array(outliers)).max()
        < 0.5
    )


def test_accepts_prose_with_lengths_unseen_in_training(classifier):
    assert classifier.vote(pa.array([prose(n, n) for n in range(20, 400)])).min() > 0.7


def test_filter_rejects_long_text_with_corrupted_suffix_and_preserves_schema(
    spark, classifier
):
    partly_corrupted = (
        prose(1, 2_000)
        + " "
        + " ".join(make_corrupted_text(2 * n + 1) for n in range(500))
    )
    rows = [
        (1, prose(1, 2_000)),
        (2, partly_corrupted),
        (None, prose(3, 90)),
        (4, make_corrupted_text(400)),
    ]
    df = documents(spark, rows)
    accepted_df = classifier.accepted(df)
    assert accepted_df.dtypes == df.dtypes
    assert {row.doc_id for row in accepted_df.collect()} == {1, None}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(i, prose(i, 30)) for i in range(200)]
    labels_df = create_literal_df(
        spark, [(i, i % 2) for i in range(1_000)], LABEL_SCHEMA
    )
    config = quality.QualityConfig(max_examples=25)
    first, second = (
        quality.fit(documents(spark, rows, partitions=n), labels_df, settings=config)
        for n in (2, 5)
    )
    assert len(first.labels) == 25
    np.testing.assert_array_equal(first.vectors, second.vectors)


def test_accepts_all_documents_when_training_set_is_empty(spark):
    df = documents(spark, [(1, make_corrupted_text(1)), (2, None)])
    untrained = quality.fit(df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert dict(untrained.scores(df).collect()) == {1: 1.0, 2: 1.0}


def test_fit_does_not_copy_full_training_matrix(spark):
    n = quality.QualityConfig().max_examples
    df = spark.range(n).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text", "1 AS quality"
    )
    tracemalloc.start()
    try:
        fitted = quality.fit(df, df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    matrix_bytes = n * N_TERMS * 4
    assert len(fitted.labels) == n and peak_bytes < 2 * matrix_bytes
