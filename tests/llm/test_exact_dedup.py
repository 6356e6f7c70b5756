"""Test exact deduplication against a pure Python reference implementation."""

import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import length

from halfstar.llm import exact_dedup, recipe
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, sort_rows, prose

LONG_TEXT = prose(1, 200_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((20, "a b"), (21, "ab"), (22, "a \tb"), (19, "a\n\nb"), (23, "A b"), (24, "a b")),
    *((30, LONG_TEXT), (31, LONG_TEXT + "\n"), (32, LONG_TEXT + "x")),
    *(
        (40, "twice"),
        (40, "twice"),
        (None, "twice"),
        (None, "alone"),
        (41, "same id"),
        (41, "b a"),
    ),
    *((100 + i, "hot") for i in range(500)),
]


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for members in groups.values():
        yield sorted(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )


def colliding(content):
    return (length(content) % 3).cast("string").cast("binary")


@pytest.fixture(params=[exact_dedup.md5_bytes, colliding])
def equality(request, spark):
    return replace(recipe.whitespace_insensitive_criteria(), digest=request.param)


def test_groups_by_content_despite_hash_collisions(spark, equality):
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in expected_duplicate_groups()
        for doc_id, _ in group
    ]
    groups_df = exact_dedup.duplicate_groups(documents(spark, ROWS), equality)
    assert sort_rows(groups_df.collect()) == sort_rows(expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_drop_duplicates_keeps_one_full_row_per_group(spark, equality):
    input_df = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_duplicates(input_df, equality)
    assert deduped_df.dtypes == input_df.dtypes
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        g[0] for g in expected_duplicate_groups()
    )


def test_default_criteria_match_exact_text_and_keep_smallest_id(spark):
    input_df = documents(spark, [(3, "a b"), (2, "a b"), (1, "ab"), (5, None), (4, "")])
    groups_df = exact_dedup.duplicate_groups(input_df).select("doc_id", "keep_id")
    assert dict(groups_df.collect()) == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4}
