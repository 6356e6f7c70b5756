"""End-to-end and per-stage edge-case tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import recipe, tokenizing
from halfstar.session import map_concurrently
from halfstar.sources import versions
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    count_shuffles_with_column,
    read_table_rows,
)

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
NULL, EMPTY, BLANK, VERY_LONG, REPEATED, TIED = range(6)


@pytest.fixture(scope="module")
def odd_rows(small_dir):
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    doc_rows = read_table_rows(small_dir, "documents", "doc_id", "text", "lang")
    clean_texts = sorted(
        {text for n, text, lang in doc_rows if labels.get(n) and lang == "en"}, key=len
    )
    rng = np.random.default_rng(0)
    long_text = " ".join(
        rng.choice(np.array(sorted(" ".join(clean_texts).split(" ")), object), 200_000)
    )
    rows = [
        (NULL, None),
        (EMPTY, ""),
        (BLANK, " \n"),
        (VERY_LONG, long_text),
        (TIED, clean_texts[-1]),
    ]
    return [
        (*row, None)
        for row in [*rows, *[(REPEATED, clean_texts[-1]), (None, clean_texts[-5])] * 2]
    ]


@pytest.fixture(scope="module")
def outputs(spark, small_dir, odd_rows):
    docs_df = documents(spark, odd_rows, "doc_id long, text string, source string")
    stage_dfs = map_concurrently(
        spark, lambda stage: stage(spark, docs_df, small_dir), STAGES.values()
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return dict(zip(STAGES, stage_dfs))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [VERY_LONG, TIED, REPEATED, REPEATED, None, None]),
        ("exact_dedup", [BLANK, VERY_LONG, REPEATED, None]),
        ("simhash_near_dedup", [NULL, VERY_LONG, REPEATED, None, None]),
        ("source_mixing", [VERY_LONG, TIED, REPEATED, REPEATED, None, None]),
    ],
)
def test_stage_retains_expected_edge_case_rows(outputs, odd_rows, stage, kept):
    rows_by_id = {row[0]: row for row in odd_rows}
    actual = outputs[stage].select("doc_id", "text", "source").collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept)
    assert all(row == rows_by_id[row.doc_id] for row in actual)


def test_packing_preserves_token_counts_for_edge_case_rows(outputs, odd_rows):
    tokenizer = Tokenizer.from_file(
        tokenizing.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    )
    actual, expected = Counter(), Counter()
    for doc_id, text, _ in odd_rows:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for sequence in outputs["packing"].collect():
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            actual[doc_id] += length
    assert actual == expected and actual[NULL] == 1


def test_mixing_and_packing_each_shuffle_their_payload_once(outputs):
    assert (
        count_shuffles_with_column("payload", outputs["source_mixing"].select("*")) == 1
    )
    assert (
        count_shuffles_with_column("(payload|ids|buf)", outputs["packing"].select("*"))
        == 1
    )


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    clean_doc = max(
        (row for row in rows if labels.get(row["doc_id"])),
        key=lambda row: row["n_chars"],
    )
    near_duplicate = clean_doc | {"doc_id": 901, "text": clean_doc["text"] + " end"}
    rows += [clean_doc, clean_doc | {"doc_id": 900}, near_duplicate]
    rows += [
        {"doc_id": 1_000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [{}]
    table = pa.Table.from_pylist(
        [dict.fromkeys(CONFLICTING_COLUMN_NAMES, "clash") | row for row in rows]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        versions.get_current_version(spark, f"{tmp_path}/out/{name}").read(name).frame
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(df.columns == table.column_names for df in stage_dfs)
    accepted, deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(
        bool(accepted[doc_id]) == bool(label) for doc_id, label in labels.items()
    )
    assert accepted[900] and not deduped[900] and set(deduped.values()) == {1}
    assert deduped[901] and not near_deduped[901] and near_deduped < deduped < accepted
    assert set(mixed) < set(near_deduped) and max(mixed.values()) in (2, 3)
    packed_doc_ids = (
        n
        for row in sequences
        for n, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert Counter(packed_doc_ids) == mixed
