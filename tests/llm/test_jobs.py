"""Tests for the corpus jobs and pipeline on generated and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar import cli
from halfstar.llm import jobs, jobs_sql, recipe, tokenizing
from halfstar.llm.mixing import MixConfig
from halfstar.session import map_concurrently
from tests.helpers import assert_tables_equal
from tests.llm import (
    plain_mixing,
    test_importance,
    test_licenses,
    test_neighbours,
    test_simhash,
)
from tests.llm.helpers import get_physical_plan, read_table_rows

JOBS = cli.discover_jobs([jobs])
TABLES = ("documents", "labels", "pages", "embeddings", "benchmark")


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    tables = map_concurrently(
        spark, lambda job: job(spark, medium_dir).toArrow(), JOBS.values()
    )
    return dict(zip(JOBS, tables))


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))


def rows_of(table, *columns):
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(jobs_sql, name.upper())]
)
def test_job_matches_reference_sql(results, medium_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_tables_equal(results[name], expected)


def test_license_scan_reports_all_base_phrase_matches(results, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    expected = []
    for doc_id, text in sorted(texts.items()):
        words = test_licenses.tokenize(text)
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (3, 4)
            for n in range(len(words))
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    assert [row[:6] for row in rows_of(results["license_scan"])] == expected


def test_source_mix_preserves_total_word_count(results, texts):
    rows = results["source_mix"].to_pandas()
    assert dict(zip(rows["doc_id"], rows["size"])) == {
        n: len(t.split()) for n, t in texts.items()
    }
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5
    assert sources["target"].sum() == pytest.approx(rows["size"].sum())


def test_source_mix_placements_match_reference(results, medium_dir):
    targets = dict(rows_of(results["source_mix"], "source", "target"))
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text", "source")
    placements = {doc_id: [] for doc_id, *_ in rows}
    for shard, position, doc_id, _, *span in sorted(
        plain_mixing.spans(rows, targets, MixConfig())
    ):
        placements[doc_id].append(":".join(map(str, (shard, position, *span))))
    expected = [
        (doc_id, ",".join(entries)) for doc_id, entries in sorted(placements.items())
    ]
    assert rows_of(results["source_mix"], "doc_id", "places") == expected


def test_importance_sample_matches_reference(results, texts, medium_dir):
    target = [text for (text,) in read_table_rows(medium_dir, "benchmark", "text")]
    expected = test_importance.reference_resample(list(texts.items()), target)
    assert rows_of(results["importance_sample"]) == sorted(expected)


def test_html_extraction_returns_article_text_for_every_page(results, medium_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(results["html_extraction"]) == sorted(expected)


def test_fingerprints_are_reported_in_hexadecimal(results, texts):
    fingerprints = {
        doc_id: test_simhash.fingerprint(text) for doc_id, text in texts.items()
    }
    roots = test_simhash.components(fingerprints)
    expected = [(n, f"{fingerprints[n] % 2**64:016x}", roots[n]) for n in sorted(texts)]
    assert rows_of(results["simhash_groups"]) == expected


def test_quality_classifier_predicts_both_classes_on_holdout(
    results, texts, medium_dir
):
    scored = results["quality_scores"].to_pandas().set_index("doc_id")
    assert scored["held_out"].to_dict() == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in texts
    }
    scored["label"] = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    positive_rates = scored.query("held_out").groupby("label")["predicted"].mean()
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.98


def test_sequence_packing_reports_checksum_for_every_chunk(results, texts):
    tokenizer = Tokenizer.from_file(
        tokenizing.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    )
    packed_counts = Counter()
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for n, t in texts.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in rows_of(
        results["sequence_packing"]
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }

    seq_lengths = Counter()
    for sequence_id, offset, length in rows_of(
        results["sequence_packing"], "sequence_id", "offset", "length"
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.99 * 2048 * len(seq_lengths)


def test_nearest_neighbour_search_has_high_recall(results, medium_dir):
    embeddings = sorted(
        read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in embeddings])
    exact = set(
        test_neighbours.brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    )
    actual = rows_of(results["nearest_neighbours"])
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.95 * len(
        exact
    )


def test_native_jobs_use_no_python_udfs(spark, small_dir):
    native_jobs = [
        jobs.license_scan,
        jobs.secret_scan,
        jobs.source_mix,
        jobs.exact_groups,
    ]
    for plan in map_concurrently(
        spark, lambda job: get_physical_plan(job(spark, small_dir)), native_jobs
    ):
        assert not re.search(r"\b\w*(EvalPython|InArrow|InPandas)", plan)


@pytest.mark.usefixtures("spark")
def test_cli_rerun_reuses_existing_ledger(small_dir, tmp_path):
    command = ["run", "secret_scan", f"--data={small_dir}", f"--output={tmp_path}"]
    for _ in range(2):
        cli.run_jobs("halfstar.llm", JOBS, command)
    assert len(list(tmp_path.glob("results/secret_scan/v*"))) == 2
    assert len(list(tmp_path.glob("secret_ledger/v*"))) == 1


def test_empty_input_returns_empty_results_with_same_column_types(
    spark, small_dir, results, tmp_path
):
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    all_jobs = [*JOBS.values(), corpus_pipeline.run]
    outputs = map_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).toArrow(), all_jobs
    )
    assert not any(map(len, outputs))
    for empty, populated in zip(outputs, results.values()):
        assert empty.schema.types == populated.schema.types
