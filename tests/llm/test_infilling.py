"""Test fill-in-the-middle (FIM) against a string-slicing reference and for lossless round trips."""

import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException

from halfstar.llm import infilling
from halfstar.sources.literals import create_literal_df
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_physical_plan,
    prose,
)

TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "a",
    "line of code",
    "é",
    "😀",
    " ",
    "<",
    "P",
    "S>",
    "M",
    ">",
    " ",
]
SETTINGS = [
    infilling.InfillingConfig(),
    infilling.InfillingConfig(rate=60, spm_rate=20, unit="character", seed=1),
    infilling.InfillingConfig(
        sentinels=("<|prefix|>", "〈middle〉", "\x01"), spm_rate=100
    ),
]


def reference_infill(doc_id, text, settings=infilling.InfillingConfig()):
    text = text or ""
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "line" else list(text)
    )
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or hashes[2] % 100 >= settings.rate
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    parts = [
        "".join(part)
        for part in (
            units[:middle_start],
            units[middle_start:middle_end],
            units[middle_end:],
        )
    ]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(settings.sentinels, parts)
    )
    fim_format = "spm" if hashes[3] % 100 < settings.spm_rate else "psm"
    output = (suffix + prefix if fim_format == "spm" else prefix + suffix) + middle
    return doc_id, len(units), fim_format, len(parts[0]), len(parts[1]), output, text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)
    ]
    long_text = "\n".join(prose(line, 30) for line in range(12_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in <",
        "P> begins",
        "has <M> in it",
        long_text,
        *random_texts,
    ]
    return [*enumerate(texts, -5), *[(None, "no\nid\n"), (2**62, "said\ntwice")] * 2]


@pytest.mark.parametrize("settings", SETTINGS)
def test_transform_matches_reference_and_round_trips(spark, rows, settings):
    result_df = infilling.restore(
        infilling.transform(documents(spark, rows), settings), settings
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_infill(*row, settings) for row in rows
    )


def test_sentinels_do_not_match_across_document_boundaries(spark):
    input_df = create_literal_df(
        spark, enumerate(["a<", "P", "", ">b<S", ">"]), DOCUMENT_SCHEMA
    )
    result_df = infilling.transform(input_df.coalesce(1))
    assert [row.form == "plain" for row in result_df.collect()] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_restore_handles_empty_input_and_nulls(spark):
    assert infilling.restore(infilling.transform(documents(spark, []))).collect() == []
    nulls_df = create_literal_df(
        spark, [(None, None), ("<P>", None)], "text string, form string"
    )
    assert [row.original for row in infilling.restore(nulls_df).collect()] == [
        "",
        "<P>",
    ]


@pytest.mark.parametrize(
    "row",
    [
        ("<P>a<M>c", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("x<P><S><M>", "psm"),
        ("a", "other"),
    ],
)
def test_restore_rejects_malformed_output(spark, row):
    # The outputs are corrupted on purpose for this test.
    with pytest.raises(PythonException, match="ValueError"):
        infilling.restore(
            create_literal_df(spark, [row], "text string, form string")
        ).collect()


@pytest.mark.parametrize(
    "sentinels", [("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")]
)
def test_config_rejects_sentinels_that_can_overlap(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        infilling.InfillingConfig(sentinels=sentinels)
