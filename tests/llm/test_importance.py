"""Test importance resampling against a pure Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from halfstar.llm import importance
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, sort_rows, prose

TARGET_TEXTS = [*(prose(n, 60, vocabulary=40) for n in range(30)), None, ""]
ROWS = [
    *(
        (n, prose(n, 10 + n % 50, vocabulary=40 if n % 10 == 0 else 3_000))
        for n in range(600)
    ),
    *enumerate(EDGE_CASE_TEXTS, -10),
    (700, "".join(map(chr, range(0x200))) * 8),
    (701, prose(1, 300_000).title().replace(" ", "_", 1_000)),
    *[(702, TARGET_TEXTS[0]), (None, TARGET_TEXTS[1])] * 3,
]


def reference_resample(rows, target, settings=importance.ResamplingConfig()):
    def tokenize(text):
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngram_sizes = range(1, settings.longest_run + 1)
        ngrams = (
            tokens[i : i + n] for n in ngram_sizes for i in range(len(tokens) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % settings.buckets for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        weight = sum(doc_log_ratios) // len(doc_log_ratios) if doc_log_ratios else 0
        digest = hashlib.sha256(
            f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        )
        uniform = (int(digest.hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(doc_log_ratios), weight, score, None, len(tokenize(text))]
        )
    eligible = [row for row in scored if row[5] >= settings.min_words]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row[4] = rank
    return sort_rows(scored)


def run_resample(
    spark, rows, target, settings=importance.ResamplingConfig(), partitions=3
):
    corpus_df = documents(spark, rows, partitions=partitions)
    return importance.resample(
        corpus_df, documents(spark, enumerate(target)), settings
    ).collect()


@pytest.mark.parametrize(
    ("settings", "partitions"),
    [
        (importance.ResamplingConfig(), 3),
        (
            importance.ResamplingConfig(
                longest_run=3, buckets=257, min_words=0, percent=100, seed=1
            ),
            11,
        ),
    ],
)
def test_weights_scores_and_ranks_match_reference(spark, settings, partitions):
    actual = run_resample(spark, ROWS, TARGET_TEXTS, settings, partitions)
    assert sort_rows(actual) == reference_resample(ROWS, TARGET_TEXTS, settings)


def test_oversamples_documents_similar_to_target(spark):
    sampled_ids = [
        row.doc_id for row in run_resample(spark, ROWS[:600], TARGET_TEXTS) if row.rank
    ]
    assert len(sampled_ids) == 48 and sum(
        doc_id % 10 == 0 for doc_id in sampled_ids
    ) > 0.3 * len(sampled_ids)


def test_breaks_score_ties_by_smallest_id(spark):
    rows = [(n, "same") for n in range(3_000)]
    settings = importance.ResamplingConfig(min_words=1, percent=50)
    actual = run_resample(spark, rows, TARGET_TEXTS, settings)
    assert len({row.score for row in actual if row.rank}) < 1_400
    assert sort_rows(actual) == reference_resample(rows, TARGET_TEXTS, settings)


@pytest.mark.parametrize(
    ("rows", "target"), [([], TARGET_TEXTS), (ROWS[:60], []), (ROWS[:5], TARGET_TEXTS)]
)
def test_handles_empty_corpus_target_or_sample(spark, rows, target):
    assert sort_rows(run_resample(spark, rows, target)) == reference_resample(
        rows, target
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_select_documents_returns_sampled_rows_with_all_columns(spark):
    sampled_ids = {row[0] for row in reference_resample(ROWS, TARGET_TEXTS) if row[4]}
    corpus_df = documents(spark, ROWS).selectExpr("*", "1 AS payload", "2 AS listed")
    selected_df = importance.select_documents(
        corpus_df, documents(spark, enumerate(TARGET_TEXTS))
    )
    assert selected_df.columns == corpus_df.columns
    assert sort_rows(selected_df.collect()) == sort_rows(
        r for r in corpus_df.collect() if r.doc_id in sampled_ids
    )
