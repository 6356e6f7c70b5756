"""Tokenize documents and split the token ids into pieces that each fit in one sequence."""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from halfstar.llm import batches
from halfstar.llm.columns import texts

WORD_CACHE_SIZE = 1 << 19
MAX_CACHED_WORD_LENGTH = 32

# Brackets, pipes, underscores and slashes are excluded because they appear in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>[]|_/")
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Encode each full text, append ``eos_id``, and split into pieces of up to ``window`` ids.

    ``tokenizer_path`` is a file for the ``tokenizers`` package; it is broadcast, so executors need
    no local copy. Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each
    piece, with ``ids`` packed as little-endian unsigned integers of ``id_bytes`` bytes. A null or
    empty text produces only the EOS id. Rows are encoded independently, regardless of their ids.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists with it.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["definition"])
        for batch in batches.split_by_bytes(record_batches):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            if int(ids_with_eos.max()).bit_length() > 8 * id_bytes:
                raise ValueError(
                    f"The id {ids_with_eos.max()} does not fit into {id_bytes} bytes."
                )
            yield _split_into_pieces(
                batch["doc_id"],
                ids_with_eos.astype(f"<u{id_bytes}"),
                np.diff(offsets) + 1,
                window,
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts(documents).mapInArrow(encode_batches, schema)


def token_checksum(ids: Column, id_bytes: int) -> Column:
    """Return the CRC-32 of the ids as little-endian 32-bit integers, regardless of ``id_bytes``."""

    def digest(column: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(column)
        pieces = (
            data[start:end].view(f"<u{id_bytes}") for start, end in pairwise(offsets)
        )
        return pa.array(
            [zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64()
        )

    return arrow_udf(digest, "long")(ids)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // window)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(row_indices))
        - (np.cumsum(piece_counts) - piece_counts)[row_indices]
    ) * window
    lengths = np.minimum(doc_lengths[row_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": batches.build_binary_array(ids, np.r_[0, np.cumsum(lengths)]),
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches per-word encodings when doing so cannot change the ids.

    A byte-level tokenizer pre-tokenizes text with a fixed regex, and no token crosses those
    boundaries. Some boundaries can be detected from a few bytes alone, so the text can safely be
    split there. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = _supports_presplitting(json.loads(definition))
        self.known: dict[str, bytes] = {}
        if self.by_word:
            pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {
                ord(letter): pre_tokenize(letter)[0][0]
                for letter in " " + _LATIN_LETTERS
            }

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        if self.by_word:
            data, text_offsets = batches.flatten_bytes(column)
            is_split = np.append(_find_safe_splits(data), True)
            # Lookahead from a text's last byte reads into the next text, so discard that split.
            is_split[text_offsets - 1] = False
            is_split[text_offsets] = True
            split_offsets = np.flatnonzero(is_split)
            parts = self._encode_words(batches.build_binary_array(data, split_offsets))
            first_part_indices = np.searchsorted(split_offsets, text_offsets)
        else:
            parts = pa.array(
                [_serialize_ids(self._ids(text)) for text in column.to_pylist()]
            )
            first_part_indices = np.arange(len(column) + 1)
        packed, part_offsets = batches.flatten_bytes(parts)
        ids = packed.view(np.uintc)
        return ids, part_offsets[first_part_indices] // ids.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dictionary_array = words.dictionary_encode()
        distinct_words = dictionary_array.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = [self.known.get(word) or self._learn(word) for word in distinct_words]
        return pa.array(encoded, pa.large_binary()).take(dictionary_array.indices)

    def _learn(self, word: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            # The pre-tokenizer would not split this word further, so apply the merges directly.
            ids = [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        else:
            ids = self._ids(word)
        packed = _serialize_ids(ids)
        if len(self.known) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self.known[word] = packed
        return packed

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _serialize_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits in any context.

    These are a space before a letter, punctuation after a letter, a space or newline after a
    visible character, and a letter after such a newline.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    splits = np.zeros(len(data), bool)
    splits[:-1] = is_space[:-1] & is_letter[1:]
    splits[1:] |= is_visible[:-1] & (is_space | is_newline)[1:]
    splits[2:] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    word_ends = np.flatnonzero(is_letter[:-1] & (is_visible & ~is_letter)[1:]) + 1
    splits[word_ends] = np.isin(data[word_ends], list(_PUNCTUATION.encode()))
    return splits


def _supports_presplitting(definition: dict) -> bool:
    """Check that a tokenizer splits only by the byte-level regex, even around special tokens."""

    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        may_be_split = re.search(
            rf"^[A-Za-z]|[\s{re.escape(_PUNCTUATION)}]", token["content"]
        )
        return not (needs_context or may_be_split)

    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        required_config.items() <= (definition["pre_tokenizer"] or {}).items()
        and definition["normalizer"] is None
        and all(map(is_split_safe, definition["added_tokens"]))
    )
