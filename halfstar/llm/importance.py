"""Select documents similar to a target dataset by importance resampling (Xie et al., 2023).

Texts are represented as bags of hashed word n-grams. Each bucket gets the log ratio of its target
frequency to its corpus frequency, and a document's weight is the mean log ratio of its features.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement. Log
ratios, weights and scores are integer thousandths, so results do not depend on summation order.

Texts are never decoded or shuffled; only bucket counts and a few numbers per document are shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from halfstar.llm import batches, selection
from halfstar.llm.columns import texts, whole_text
from halfstar.operators.ranking import add_row_index
from halfstar.session import map_concurrently
from halfstar.sources.scratch import staged

LOG_RATIO_SCALE = 1000
# Capped because each bucket's count is collected to the driver and its log ratio is broadcast.
MAX_BUCKETS = 1 << 22

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling options.

    Features are n-grams of 1 to ``longest_run`` words, hashed into ``buckets`` buckets. ``percent``
    is the percentage to sample from the documents with at least ``min_words`` words.
    """

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        in_range = 1 <= self.buckets <= MAX_BUCKETS and 0 <= self.percent <= 100
        if self.longest_run < 1 or not in_range:
            raise ValueError(f"Out of range: {self}")


def resample(
    documents: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Weight documents by similarity to the ``text`` column of ``target`` and sample by weight.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each row.
    The rank is 1-based, and null for rows that are not sampled. Ties are broken by ascending id.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. An empty
    target is treated as uniform over the buckets. Duplicate rows are counted separately and get
    equal scores but distinct ranks. A null id seeds the noise as an empty string and sorts last in
    ties. An empty corpus returns no rows. Other columns are ignored, regardless of their names.
    """
    corpus_counts, target_counts = map_concurrently(
        documents.sparkSession,
        lambda df: count_bucket_features(df, config),
        (documents, target),
    )
    return draw(
        compute_importance_weights(
            documents, compute_log_ratios(corpus_counts, target_counts), config
        ),
        config,
    )


def select_documents(
    documents: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by :func:`resample`, preserving all columns regardless of name.

    Rows with the same id, including a null id, are all kept if any of them is sampled.
    """
    sampled = resample(documents, target, config).where("rank IS NOT NULL")
    return selection.only(documents, sampled.select("doc_id"))


def count_bucket_features(
    df: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts: Counter[int] = Counter()
        for batch in batches.split_by_bytes(record_batches):
            hash_counts: Counter[int] = Counter()
            for words in _tokenize_batch(batch):
                hash_counts.update(_hash_ngrams(words, config.longest_run))
            for ngram_hash, n in hash_counts.items():
                bucket_counts[ngram_hash % config.buckets] += n
        if bucket_counts:
            yield pa.record_batch(
                {"bucket": list(bucket_counts), "n": list(bucket_counts.values())}
            )

    partial_counts = df.select(whole_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(config.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled log ratio of target frequency to corpus frequency.

    Add-one smoothing is applied to both distributions.
    """
    corpus = corpus_counts + 1
    target = target_counts + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.array(
        [math.floor(LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    documents: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean log ratio."""
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_stats(words: list[bytes]) -> tuple[int, int, int]:
        features = (
            np.array(_hash_ngrams(words, config.longest_run), np.int64) % config.buckets
        )
        return (
            len(words),
            len(features),
            int(broadcast_ratios.value[features].sum()) // max(len(features), 1),
        )

    def compute_partition_weights(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_by_bytes(record_batches):
            columns = zip(
                ("n_words", "n_features", "weight"),
                zip(*map(compute_stats, _tokenize_batch(batch))),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **dict(columns)})

    schema = "doc_id long, n_words long, n_features long, weight long"
    return texts(documents).mapInArrow(compute_partition_weights, schema)


def draw(
    weights: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Add seeded Gumbel noise to the weights and rank the top scores.

    ``weights`` is the output of :func:`compute_importance_weights`. Ranks are computed per range
    partition to avoid moving all sampled rows to a single task.
    """
    digest = sha2(concat(lit(f"{config.seed}:"), whole_text("doc_id")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    score = col("weight") + floor(-LOG_RATIO_SCALE * ln(-ln(uniform)))
    has_min_words = col("n_words") >= config.min_words
    scored = staged(
        weights.withColumns({"score": score, "row": monotonically_increasing_id()})
    )

    order = [desc("score"), asc_nulls_last("doc_id"), asc("row")]
    indexed = add_row_index(scored.frame.where(has_min_words), order, "place")
    combined = indexed.frame.unionByName(
        scored.frame.where(~has_min_words), allowMissingColumns=True
    )
    rank = when(col("place") < indexed.rows * config.percent // 100, col("place") + 1)
    return combined.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    encoded = batch["text"].cast(pa.binary()).to_pylist()
    return (text.translate(_WORD_TRANSLATION_TABLE).split() for text in encoded)


def _hash_ngrams(words: list[bytes], max_ngram_size: int) -> list[int]:
    """Return the CRC-32 of every n-gram, computed incrementally from that of its prefix."""
    all_hashes = ngram_hashes = list(map(zlib.crc32, words))
    for offset in range(1, max_ngram_size):
        ngram_hashes = list(
            map(zlib.crc32, words[offset:], map(zlib.crc32, repeat(b" "), ngram_hashes))
        )
        all_hashes += ngram_hashes
    return all_hashes
