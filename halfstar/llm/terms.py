"""Term features for the text quality classifier.

Three feature families capture the words, their character shapes and their repeat distances. All
terms are hashed or enumerated, so there is no vocabulary to fit, and none is language-specific.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm import batches

# Unlisted bytes, including all non-ASCII bytes, fall into the first class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\v\f",
    "\r\n",
    ".,",
    "!?;:'\"-()",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
N_WORD_TERMS = 256
N_SHAPE_TERMS = len(_BYTE_CLASSES) ** 3
N_GAP_TERMS = 10
# One extra term measures the fraction of bytes in whitespace-free runs longer than this.
MAX_WORD_LENGTH = 64
N_TERMS = N_WORD_TERMS + N_SHAPE_TERMS + 2 * N_GAP_TERMS + 1


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row per untruncated text: square-root term frequencies, normalized per family."""
    words, row_indices = batches.split_words(pc.ascii_lower(texts))
    hashes = batches.hash_words(words)
    trigrams = batches.hash_pairs(
        batches.hash_pairs(hashes[:-2], hashes[1:-1]), hashes[2:]
    )
    same_row = row_indices[:-2] == row_indices[2:]
    families = [
        (row_indices, (hashes % N_WORD_TERMS).astype(np.int32), N_WORD_TERMS),
        (*_extract_shape_trigrams(texts), N_SHAPE_TERMS),
        (row_indices, _bucket_repeat_distances(hashes, row_indices), N_GAP_TERMS),
        (
            row_indices[2:][same_row],
            _bucket_repeat_distances(trigrams[same_row], row_indices[2:][same_row]),
            N_GAP_TERMS,
        ),
    ]
    word_lengths = pc.binary_length(words).to_numpy()
    long_word_bytes = np.bincount(
        row_indices, word_lengths * (word_lengths > MAX_WORD_LENGTH), len(texts)
    )
    long_word_ratio = long_word_bytes / np.maximum(
        np.bincount(row_indices, word_lengths, len(texts)), 1
    )
    frequencies = [
        _sqrt_term_frequencies(*family, n_rows=len(texts)) for family in families
    ]
    return np.column_stack([*frequencies, np.sqrt(long_word_ratio)])


def _sqrt_term_frequencies(
    row_indices: np.ndarray, terms: np.ndarray, width: int, n_rows: int
) -> np.ndarray:
    counts = np.bincount(row_indices * width + terms, minlength=n_rows * width).reshape(
        n_rows, width
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_shape_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of every byte-class trigram."""
    byte_to_class = np.zeros(256, np.int16)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = batches.flatten_bytes(texts)
    classes = byte_to_class[data]
    base = len(_BYTE_CLASSES)
    shapes = (classes[:-2] * base + classes[1:-1]) * base + classes[2:]
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    same_row = row_indices[:-2] == row_indices[2:]
    return row_indices[2:][same_row], shapes[same_row]


def _bucket_repeat_distances(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the capped bit length of each item's distance to its previous occurrence.

    The first occurrence of an item in its text gets 0.
    """
    keys = batches.hash_pairs(hashes, row_indices.astype(np.uint64))
    order = batches.argsort_by_hash_prefix(keys)
    is_repeat = np.diff(keys[order]) == 0
    buckets = np.zeros(len(hashes), np.int32)
    buckets[order[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(order)[is_repeat])[1], N_GAP_TERMS - 1
    )
    return buckets
