"""Substring deduplication by level-wise window doubling.

A window of words can be repeated only if both of its halves are. All short windows are therefore
counted first, only the repeated ones are extended to twice their length, and so on until no
candidates remain.

The texts are materialized once, in chunks of a few megabytes, and are never shuffled. At each level
a chunk sends the hashes of its distinct candidates to their hash buckets, and receives one
duplicate flag per hash. This limits skew: a passage that makes up a third of the corpus adds only
one entry per chunk to its bucket. The responses are materialized, and each chunk rebuilds its
candidates from them.

Fast hashes are only used to prune candidates, so collisions cost time but never remove a word. The
final level compares the few remaining candidates by a cryptographic digest of their bytes.
"""

from __future__ import annotations

import hashlib
import itertools
import secrets
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from halfstar.llm import batches
from halfstar.llm.columns import texts
from halfstar.llm.hash_buckets import (
    QUESTIONS,
    BucketLayout,
    WindowLevel,
    resolve_queries,
    decode_duplicate_flags,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import write_bucketed, staged

WINDOW = 20
SHORTEST = 5
CHUNK_BYTES = 4 << 20

_CLEANED = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)
_LAST_ID = np.iinfo(np.int64).max


def remove_repeated_substrings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at an earlier position in the same document;
    windows are compared on the original input. Returns, for each row, ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` spans (zero-based word offsets, end exclusive) and ``text``, the
    remaining words joined by single spaces.

    Doubling stops at ``window`` words at most, since longer repeats cover no additional words. At
    that length windows are compared by at least 96 bits of BLAKE2. The salt is random for each run,
    which prevents crafted collisions.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with
    a null id are ordered last. The order of rows that share an id depends on their partitioning, so
    exactly one of a set of duplicate rows keeps its words. Empty input returns no rows, and extra
    columns are ignored regardless of their names.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    lengths = [window]
    while _half_window_length(lengths[0]) >= SHORTEST:
        lengths.insert(0, _half_window_length(lengths[0]))
    search = _RepeatSearch(documents)
    search.climb(
        [
            *map(WindowLevel, lengths[:-1]),
            WindowLevel(window, salt=secrets.token_bytes(16)),
        ]
    )
    return search.per_chunk(
        partial(_remove_repeats_from_chunk, window=window), _CLEANED
    )


def find_longest_repeats(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Estimate each document's longest repeat by doubling, to help choose a window size.

    Returns ``doc_id`` and ``repeat_words`` for each row: the largest of ``shortest``, twice that
    and so on at which one of its windows occurs anywhere else, or 0. This estimate uses only short
    hashes, so about one in a few thousand candidates is a false positive.
    """
    search = _RepeatSearch(documents)
    search.climb(WindowLevel(shortest << doublings) for doublings in itertools.count())
    return search.per_chunk(
        lambda chunk: pa.table({"doc_id": chunk.ids, "repeat_words": chunk.longest}),
        "doc_id long, repeat_words long",
    )


def _half_window_length(length: int) -> int:
    """Return the length of each half of a window. For odd lengths the halves overlap by a word."""
    return (length + 1) // 2


class _RepeatSearch:
    """Search state: the materialized corpus chunks and the bucket responses for each level."""

    def __init__(self, documents: DataFrame) -> None:
        chunked_df = texts(documents).mapInArrow(
            _assign_chunk_ids, "doc_id long, text string, chunk long"
        )
        chunk_table = write_bucketed(chunked_df, "chunk")
        self.chunks = chunk_table.frame
        self.buckets = BucketLayout.for_corpus(
            chunk_table.size, get_shuffle_partitions(documents.sparkSession)
        )
        self.answers: dict[WindowLevel, DataFrame] = {}

    def climb(self, levels: Iterable[WindowLevel]) -> None:
        """Count the candidates of each level in order, stopping at the first level with none."""
        for level in levels:
            build_queries = partial(_Chunk.questions, level=level, buckets=self.buckets)
            responses = staged(
                resolve_queries(
                    self.per_chunk(build_queries, QUESTIONS), self.buckets, level
                )
            )
            self.answers[level] = responses.frame
            if not responses.rows:
                return

    def per_chunk(self, func: Callable[[_Chunk], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every chunk after restoring its state from the stored responses."""
        levels = tuple(self.answers)

        def restore_and_apply(rows: pa.Table, responses: pa.Table) -> pa.Table:
            chunk = _Chunk(rows)
            for level in levels:
                chunk.advance(
                    level, responses.filter(pc.equal(responses["length"], level.length))
                )
            return func(chunk)

        grouped_chunks = self.chunks.groupBy("chunk")
        if not levels:
            return grouped_chunks.applyInArrow(lambda rows: func(_Chunk(rows)), schema)
        grouped_responses = reduce(DataFrame.union, self.answers.values()).groupBy(
            "chunk"
        )
        return grouped_chunks.cogroup(grouped_responses).applyInArrow(
            restore_and_apply, schema
        )


def _assign_chunk_ids(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        batches.split_by_bytes(rows, CHUNK_BYTES), first_chunk_id
    ):
        yield batch.append_column("chunk", pa.array(np.full(len(batch), chunk_id)))


@dataclass(frozen=True)
class _Candidates:
    """A chunk's candidate windows, with ``starts`` in bucket order and equal hashes adjacent.

    Only the first candidate in each run of equal hashes is sent. If a different hash sorts between
    equal ones, they form two runs and their bucket receives both.
    """

    starts: np.ndarray
    runs: np.ndarray
    hashes: list[np.ndarray]


class _Chunk:
    """The concatenated words of a chunk's documents, and a mask of the remaining candidates."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.ids = rows["doc_id"].combine_chunks()
        self.words, self.rows = batches.split_words(rows["text"].combine_chunks())
        self.sizes = np.bincount(self.rows, minlength=len(rows))
        self.words_left = np.cumsum(self.sizes)[self.rows] - np.arange(len(self.rows))
        self.survives = np.ones(len(self.rows), bool)
        self.length = 1
        self.longest = np.zeros(len(rows), np.int64)
        self._hashes = {1: batches.hash_words(self.words)}

    def hashes(self, length: int) -> np.ndarray:
        """Return a fast 64-bit hash of the window at each word, combining its halves' hashes."""
        if length not in self._hashes:
            left = self.hashes(_half_window_length(length))
            self._hashes[length] = batches.hash_pairs(
                left, np.roll(left, _half_window_length(length) - length)
            )
        return self._hashes[length]

    def digests(self, starts: np.ndarray, level: WindowLevel) -> list[np.ndarray]:
        """Return the salted 128-bit digest of each window's space-joined words, as two halves."""
        data, offsets = batches.flatten_bytes(
            pc.binary_join_element_wise(self.words, "", " ")
        )
        text = data.tobytes()
        salted_hasher = hashlib.blake2b(digest_size=16, salt=level.salt)
        digests = bytearray()
        for begin, end in zip(
            offsets[starts].data, offsets[starts + level.length].data
        ):
            hasher = salted_hasher.copy()
            hasher.update(text[begin:end])
            digests += hasher.digest()
        return list(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)

    def candidates(self, level: WindowLevel) -> _Candidates:
        """Return this level's windows that fit in one document and whose halves are both repeated."""
        second_half_repeated = np.roll(self.survives, self.length - level.length)
        starts = np.flatnonzero(
            self.survives & second_half_repeated & (self.words_left >= level.length)
        )
        if level.decisive:
            keys = self.digests(starts, level)
        else:
            keys = [self.hashes(level.length)[starts]]
        order = batches.argsort_by_hash_prefix(keys[0])
        hashes = [key[order] for key in keys]
        return _Candidates(starts[order], batches.find_run_boundaries(*hashes), hashes)

    def questions(self, level: WindowLevel, buckets: BucketLayout) -> pa.Table:
        """Build bucket queries from the distinct candidate hashes, with doc ids if order matters."""
        candidates = self.candidates(level)
        run_starts = candidates.runs[:-1]
        ids = self.ids.fill_null(_LAST_ID).to_numpy()
        doc_ids = (
            ids[self.rows[candidates.starts[run_starts]]] if level.decisive else None
        )
        return buckets.ask(
            self.number, [hashes[run_starts] for hashes in candidates.hashes], doc_ids
        )

    def advance(self, level: WindowLevel, responses: pa.Table) -> None:
        """Keep the candidates that are repeated in this chunk or, per the responses, in another."""
        candidates = self.candidates(level)
        seen_elsewhere = decode_duplicate_flags(responses)
        is_repeated = np.ones(len(candidates.starts), bool)
        seen_in_chunk = np.diff(candidates.runs) > 1
        is_repeated[candidates.runs[:-1]] = (
            seen_elsewhere if level.decisive else seen_elsewhere | seen_in_chunk
        )
        repeated_starts = candidates.starts[is_repeated]
        self.survives, self.length = np.zeros(len(self.rows), bool), level.length
        self.survives[repeated_starts] = True
        self.longest[self.rows[repeated_starts]] = level.length


def _remove_repeats_from_chunk(chunk: _Chunk, window: int) -> pa.Table:
    """Return the chunk's documents with every word covered by a repeated window removed."""
    n_rows = len(chunk.ids)
    positions = np.arange(len(chunk.rows))
    latest_start = np.maximum.accumulate(np.where(chunk.survives, positions, -window))
    covered = positions - latest_start < window

    word_offsets = chunk.sizes[chunk.rows] - chunk.words_left
    is_span_start = covered & ((word_offsets == 0) | ~np.roll(covered, 1))
    is_span_end = covered & ((chunk.words_left == 1) | ~np.roll(covered, -1))
    spans = pa.StructArray.from_arrays(
        [word_offsets[is_span_start], word_offsets[is_span_end] + 1], ["start", "end"]
    )
    retained_words = batches.build_list_array(
        chunk.words.filter(pa.array(~covered)), chunk.rows[~covered], n_rows
    )
    return pa.table(
        {
            "doc_id": chunk.ids,
            "n_words": chunk.sizes,
            "n_removed": np.bincount(chunk.rows[covered], minlength=n_rows),
            "removed": batches.build_list_array(
                spans, chunk.rows[is_span_start], n_rows
            ),
            "text": pc.binary_join(retained_words, " "),
        }
    )
