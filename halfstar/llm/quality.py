"""A weighted k-nearest-neighbours classifier for document quality.

Latent semantic analysis (LSA) embeds a bounded sample of labelled texts as low-dimensional vectors.
These are broadcast, and each document is compared with all of them by exact search in blocks.

An out-of-distribution text still has nearest neighbours, so its score is scaled down unless the
latent space captures enough of the text for the comparison to be meaningful.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from halfstar.functions.arrays import to_list_array, to_matrix
from halfstar.llm import batches
from halfstar.llm.columns import document_id, texts, whole_text
from halfstar.llm.terms import N_TERMS, build_term_matrix

THRESHOLD = 0.7
DOCUMENTS_PER_BLOCK = 64
EXAMPLES_PER_BLOCK = 256
# Similarities within this tolerance are ties, so rounding error cannot affect neighbour selection.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityConfig:
    """Hyperparameters for the quality classifier.

    ``max_examples`` caps the labelled sample, which bounds the fit cost and the broadcast size.

    A neighbour's weight decays by a factor of e per ``temperature`` drop in cosine similarity. A
    text is penalised if its term vector's similarity to the nearest example is below ``familiar``.
    """

    max_examples: int = 8192
    dimensions: int = 48
    neighbours: int = 15
    temperature: float = 0.05
    familiar: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: IDF weights, LSA projection, and the examples' unit vectors and labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    temperature: float
    familiar: float

    def scores(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the weighted vote for label 1, from 0 to 1.

        The score depends only on the full text, so duplicate rows and rows with a null id are
        scored normally. All examples tied with the k-th neighbour are included. Null or empty text
        matches no example and scores 0. A classifier with no examples scores every text 1. Empty
        input returns no rows, and other columns are ignored regardless of their names.
        """
        return documents_df.select(
            document_id(), self._score(documents_df.sparkSession).alias("score")
        )

    def accepted(
        self, documents_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents_df.where(self._score(documents_df.sparkSession) >= threshold)

    def vote(self, text_array: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        if not len(self.labels):
            return np.ones(len(text_array))
        embeddings = (
            _normalize_rows(build_term_matrix(text_array) * self.rarity)
            @ self.projection
        )
        split_indices = range(DOCUMENTS_PER_BLOCK, len(embeddings), DOCUMENTS_PER_BLOCK)
        return np.concatenate(
            [self._vote_block(block) for block in np.split(embeddings, split_indices)]
        )

    def _vote_block(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = _normalize_rows(embeddings) @ self.vectors.T
        top_k = np.partition(
            similarities, -min(self.neighbours, len(self.labels)), axis=1
        )
        top_k = top_k[:, -self.neighbours :]
        rows, neighbours = np.nonzero(similarities >= top_k[:, :1] - _EPSILON)
        weights = np.exp(
            (similarities[rows, neighbours] - top_k.max(axis=1)[rows])
            / self.temperature
        )
        votes = np.bincount(rows, weights * self.labels[neighbours]) / np.bincount(
            rows, weights
        )
        term_similarity = top_k.max(axis=1) * np.linalg.norm(embeddings, axis=1)
        return votes * np.clip(term_similarity / self.familiar, 0, 1) ** 2

    def _score(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(astuple(self))

        def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = QualityClassifier(*broadcast_model.value)
            for text_array in text_arrays:
                sub_batches = batches.split_by_bytes(
                    [pa.record_batch({"text": text_array})], row_bytes=N_TERMS
                )
                yield pa.array(
                    np.concatenate(
                        [classifier.vote(batch["text"]) for batch in sub_batches]
                    )
                )

        return arrow_udf(score, "double")(whole_text())


def fit(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label: str = "quality",
    settings: QualityConfig = QualityConfig(),
) -> QualityClassifier:
    """Fit a classifier on a seeded sample of documents labelled 0 or 1, joined on ``doc_id``.

    Other labels, including null, and rows with a null id are ignored. Duplicate texts are merged
    into one example with their mean label, so that they cannot dominate the vote.
    """
    grouped_labels = labels_df.where(col(label).isin(0, 1)).groupBy(document_id())
    matched_df = grouped_labels.agg(avg(label).alias("label")).join(
        texts(documents_df), "doc_id", "left_semi"
    )
    sort_keys = xxhash64(lit(settings.seed), "doc_id"), "doc_id"
    sample_df = matched_df.orderBy(*sort_keys).limit(settings.max_examples)
    examples_df = texts(documents_df).join(broadcast(sample_df), "doc_id")
    deduplicated_df = (
        examples_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"), F.min("doc_id").alias("doc_id"))
    )
    features_df = deduplicated_df.mapInArrow(
        _featurize_batches, "doc_id long, label double, terms array<float>"
    )
    table = features_df.toArrow()
    id_order = np.argsort(table["doc_id"].to_numpy())
    row_views = [
        row for chunk in table["terms"].chunks for row in to_matrix(chunk, N_TERMS)
    ]
    term_vectors = [row_views[index] for index in id_order]
    idf, projection = _fit_lsa(term_vectors, settings.dimensions)
    embeddings = (
        block @ (idf[:, None] * projection)
        for block in _iter_example_blocks(term_vectors)
    )
    vectors = _normalize_rows(np.vstack([projection[:0], *embeddings]))
    knn_params = settings.neighbours, settings.temperature, settings.familiar
    return QualityClassifier(
        idf, projection, vectors, table["label"].to_numpy()[id_order], *knn_params
    )


def _featurize_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_by_bytes(rows, row_bytes=N_TERMS):
        term_vectors = to_list_array(
            build_term_matrix(batch["text"]).astype(np.float32)
        )
        yield batch.select(["doc_id", "label"]).append_column("terms", term_vectors)


def _iter_example_blocks(term_vectors: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the examples in float64 blocks, to avoid copying the whole sample at once."""
    for start in range(0, len(term_vectors), EXAMPLES_PER_BLOCK):
        yield np.array(term_vectors[start : start + EXAMPLES_PER_BLOCK], np.float64)


def _fit_lsa(
    term_vectors: Sequence[np.ndarray], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDF weights and the top right singular vectors of the weighted term matrix."""
    doc_freqs = (
        np.count_nonzero(block, axis=0) for block in _iter_example_blocks(term_vectors)
    )
    idf = 1 + np.log((1 + len(term_vectors)) / (1 + sum(doc_freqs, np.zeros(N_TERMS))))
    gram_matrix = np.zeros((N_TERMS, N_TERMS))
    for block in _iter_example_blocks(term_vectors):
        weighted = _normalize_rows(block * idf)
        gram_matrix += weighted.T @ weighted
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = np.flatnonzero(eigenvalues > _EPSILON)[-dimensions:]
    return idf, eigenvectors[:, top_indices]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > _EPSILON, norms, np.inf)
