"""Tests that tokenization and sequence packing preserve the tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from halfstar.llm import jobs, pack_plan, packing, recipe, tokenizing
from halfstar.sources.literals import create_literal_df
from tests.helpers import assert_tables_equal
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *" \n\t\r.,'!aZ9sé×µª \u0085\u3000😀中",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoder(request):
    return tokenizing._CachingEncoder(
        Path(tokenizing.resolve_tokenizer_path(request.param)).read_text("utf-8")
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_every_token_is_packed_exactly_once(spark, id_bytes):
    window = 128
    path = tokenizing.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + i, prose(i, i % 70)) for i in range(400)),
        *((20, prose(1, 30_000)), (21, " the" * (window - 1))),
        *[(30, "said twice"), (None, "has no id")] * 2,
    ]
    pieces_df = tokenizing.tokenize_documents(
        documents(spark, rows), path, 1, window, id_bytes
    )
    sequences = packing.sequences(
        packing.pack(pieces_df, window), window, pad_id=7
    ).collect()

    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, f"<u{id_bytes}")
        *parts, padding = np.split(token_ids, np.cumsum(sequence.lengths))
        for doc_id, start, part in zip(sequence.doc_ids, sequence.starts, parts):
            actual.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(part.tolist(), start)
            )
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else window
        )
        assert set(padding) <= {7}
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, *indexed_token) for indexed_token in enumerate(token_ids)
        )
    assert actual == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * window * len(
        sequences
    )


def test_tokenize_raises_when_token_ids_overflow_id_bytes(spark):
    with pytest.raises(PythonException, match="does not fit"):
        recipe.tokenize_corpus(
            documents(spark, [(1, "the word")]), id_bytes=1
        ).collect()


def test_pack_preserves_extra_columns_with_conflicting_names(spark):
    schema = (
        "doc_id long, start long, length int, rank string, piece string, offset string"
    )
    packed_df = packing.pack(
        create_literal_df(spark, [(1, 0, 4, "r", "p", "o")] * 2, schema), window=8
    )
    assert sorted(packed_df.collect()) == [
        (1, 0, 4, "r", "p", 0, 0),
        (1, 0, 4, "r", "p", 0, 4),
    ]


def test_pack_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_literal_df(spark, rows, "doc_id long, start long, length int"),
            window=8,
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_assigns_each_token_once_without_gaps(counts):
    piece_positions = defaultdict(list)
    sequence_positions = defaultdict(list)
    for slots in pack_plan.plan_packing(np.array([0, *counts])):
        for n in range(slots.count):
            sequence_index, slot_index = divmod(n, slots.per_sequence)
            piece_positions[slots.length, slots.first_rank + n] += range(
                slots.skip, slots.skip + slots.take
            )
            offset = slots.first_offset + slot_index * slots.take
            sequence_positions[slots.first_sequence + sequence_index] += range(
                offset, offset + slots.take
            )
    pieces = (
        (length, rank)
        for length, count in enumerate(counts, 1)
        for rank in range(count)
    )
    assert piece_positions == {
        (length, rank): list(range(length)) for length, rank in pieces
    }
    assert sorted(sequence_positions) == list(range(len(sequence_positions)))
    for positions in sequence_positions.values():
        assert sorted(positions) == list(range(len(positions))) and len(
            positions
        ) <= len(counts)


@pytest.mark.parametrize("seed", range(3))
def test_repeat_counts_solve_non_negative_least_squares(seed):
    histogram = np.r_[0, np.random.default_rng(seed).integers(1, 1_000, 32)]
    exact_fits = pack_plan.find_exact_fits(histogram)
    triples = {
        c[::-1] for c in combinations_with_replacement(range(33), 3) if sum(c) == 32
    }
    assert sorted(map(tuple, np.vstack(exact_fits).tolist())) == sorted(triples)

    active_fits, repeat_counts = pack_plan.solve_repeat_counts(
        histogram, exact_fits, tolerance=1e-6
    )
    residual = pack_plan.length_weights(32) * (
        histogram - pack_plan.usage(active_fits, repeat_counts, 33)
    )
    assert repeat_counts.min() > 0
    assert residual[np.vstack(exact_fits)].sum(axis=1).max() < 0.01
    assert np.abs(residual[active_fits].sum(axis=1)).max() < 0.01


def test_least_squares_finds_optimal_packing_missed_by_greedy_allocator():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [36, 34, 30] * 300 + [27, 35, 38] * 300, None, 101
    )
    greedy = pack_plan._SlotAllocator(histogram)
    greedy.pack_residuals()
    plan = pack_plan.plan_packing(histogram)
    assert max(slots.end for slots in plan) == 1_200
    assert not any(slots.skip for slots in plan) and any(
        slots.skip for slots in greedy.slots
    )


@pytest.mark.parametrize(
    "lengths", [(700, 800), (1_050, 1_400), (1_025, 1_025), (2_020, 2_047)]
)
@pytest.mark.parametrize("pieces", [3_000, 10**11])
def test_padding_is_under_one_percent_for_adversarial_lengths(lengths, pieces):
    in_range = np.arange(2_049) == np.arange(2_049).clip(*lengths)
    histogram = np.random.default_rng(0).multinomial(pieces, in_range / in_range.sum())
    plan = pack_plan.plan_packing(histogram)
    assert sum(slots.count * slots.take for slots in plan) == histogram @ np.arange(
        2_049
    )
    assert histogram @ np.arange(2_049) > 0.99 * 2_048 * max(
        slots.end for slots in plan
    )
    assert len(plan) < 20_000


def test_sequence_shuffle_is_deterministic_and_does_not_cluster_duplicates(spark):
    rng = np.random.default_rng(0)
    lengths = np.where(rng.random(1_000) < 0.4, 64, rng.integers(1, 64, 1_000)).tolist()
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)] * 2
    pieces_df = create_literal_df(spark, rows, "doc_id long, start long, length long")
    packed, repacked = (
        packing.pack(pieces_df.repartition(n), window=64).toArrow() for n in (2, 5)
    )
    assert_tables_equal(repacked, packed)

    first_pieces = packed.to_pandas().query("start == 0")
    distances = (
        first_pieces.groupby("doc_id")["sequence_id"].agg(np.ptp)
        / first_pieces["sequence_id"].max()
    )
    assert (distances < 0.002).sum() <= 12 and distances.mean() == pytest.approx(
        1 / 3, abs=0.03
    )
    assert abs(first_pieces["sequence_id"].corr(first_pieces["length"])) < 0.1


def test_report_extracts_split_pieces_from_padded_sequences(spark, tmp_path):
    rows = [(n, prose(n, 20) + " the" * 1_100) for n in range(12)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(
        tokenizing.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    )
    tokens_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in rows
    }
    pieces = jobs.sequence_packing(spark, str(tmp_path)).collect()
    token_counts = Counter()
    assert any(piece.start % packing.WINDOW for piece in pieces)
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_tokens, "<u4"))
        token_counts[piece.sequence_id] += piece.length
    assert token_counts.total() == sum(map(len, tokens_by_doc.values()))
    padded_lengths = {
        key: n if n.bit_count() == 1 else packing.WINDOW
        for key, n in token_counts.items()
    }
    assert {
        piece.sequence_id: piece.padded_length for piece in pieces
    } == padded_lengths
