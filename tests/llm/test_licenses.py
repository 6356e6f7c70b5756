"""Test license scanning against a brute-force reference: all rules, all detection pairs."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import licenses
from halfstar.llm.license_rules import RULES
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_physical_plan,
    prose,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "# Licensed under the Apache\n# License, Version 2.0": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU General Public License": ["gpl"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License": ["lgpl-2.1"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-SA": ["cc-by-sa"],
    "CC BY-NC-ND": ["cc-by-nc", "cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "The picture is in the public domain.": ["public-domain"],
    "It is not licensed under the GPL.": [],
    "Tous droits réservés. ALL RIGHTS RESERVED": ["all-rights-reserved"],
    "thunder the mit licenses, éapache license version 2, acc by nc": [],
    "Er kommt mit dem Apache.": [],
}


def tokenize(text):
    return re.findall(licenses.WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_matches(text):
    normalized = " " + " ".join(tokenize(text)) + " "
    hits = []
    for rule_index, rule in enumerate(RULES):
        signature = rule.signature.lower().replace("_", "[^ ]+")
        for match in re.finditer(f" (?:{signature})(?= )", normalized):
            start = normalized.count(" ", 0, match.start())
            hits.append((start, start + match[0].count(" "), rule_index, rule))

    def suppresses(other, hit):
        if other[3].tier.priority != hit[3].tier.priority:
            overlaps = other[0] < hit[1] and hit[0] < other[1]
            return overlaps and other[3].tier.priority > hit[3].tier.priority
        contains = other[0] <= hit[0] and hit[1] <= other[1]
        return contains and (other[:2] != hit[:2] or other[2] < hit[2])

    return [
        (*hit[:2], hit[3].label)
        for hit in sorted(hits)
        if hit[3].label
        and (hit[3].tier.base or not any(suppresses(other, hit) for other in hits))
    ]


def test_license_notices_get_expected_labels(spark):
    actual = (
        licenses.scan(documents(spark, list(enumerate(LICENSE_NOTICES))))
        .sort("doc_id")
        .collect()
    )
    assert dict(zip(LICENSE_NOTICES, (row.labels for row in actual))) == LICENSE_NOTICES
    assert all(
        (0.5 <= row.score <= 1) if row.labels else row.score == 0 for row in actual
    )


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *LICENSE_NOTICES,
        *(word for notice in LICENSE_NOTICES for word in notice.split()),
        "😀",
        "İ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(parts, k=40)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), *[(None, "cc by nc")] * 2]
    actual = licenses.scan(documents(spark, rows)).collect()
    assert sort_rows(
        (*row[:2], [hit[:3] for hit in row.detections]) for row in actual
    ) == sort_rows(
        (doc_id, len(tokenize(text)), brute_force_matches(text))
        for doc_id, text in rows
    )


def test_long_texts_are_fully_scanned_without_shuffle(spark):
    rows = [
        (1, prose(1, 200_000) + " under the MIT license"),
        (2, "cc by-nc " * 20_000),
    ]
    scanned_df = licenses.scan(documents(spark, rows))
    assert get_physical_plan(scanned_df).count("Exchange") == get_physical_plan(
        documents(spark, rows)
    ).count("Exchange")
    starts = dict(scanned_df.select("doc_id", "detections.start").collect())
    assert starts == {1: [200_000], 2: list(range(0, 60_000, 3))}


@settings(max_examples=2_000, deadline=None)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_contains_a_rule_keyword(rule, data):
    match = data.draw(
        st.from_regex(rule.signature.lower().replace("_", "any"), fullmatch=True)
    )
    assert tokenize(match) == match.split(" ")
    assert set(rule.keywords) & set(match.split(" "))
