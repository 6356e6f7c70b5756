"""License detection using ordered signature rules, in a single pass with no shuffle.

Text is tokenized into lowercase words, so punctuation, line breaks and comment markers are
ignored. A rule is evaluated only if one of its keywords appears among those words. Overlapping
detections are resolved by priority and containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from halfstar.llm.columns import (
    document_id,
    bind_value,
    literal_struct_array,
    lower_ascii,
    whole_text,
)
from halfstar.llm.license_rules import RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = (
    "number int, label string, keywords array<string>, regex string, priority int, "
    "confidence double, base boolean"
)


def scan(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, sorted ``labels`` and ``score`` for each row.

    A detection has ``start`` and ``end`` (0-based word offsets, end exclusive), ``label``,
    ``confidence`` and its rule's ``base`` flag. It is suppressed by an overlapping detection of
    higher priority, or by one of equal priority that contains it; for identical spans the earlier
    rule wins. Base detections are never suppressed. The score is the highest confidence, or 0 if
    there are no detections.

    Text is scanned without truncation, and null or empty text has no words. Rows are processed
    independently, so ids may be null or duplicated. Empty input returns no rows, and extra columns
    are ignored regardless of their names.
    """
    words = regexp_extract_all(lower_ascii(whole_text()), lit(WORD_PATTERN), 0)
    keywords = " ".join(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    rule_array = literal_struct_array(
        [
            (rule_idx, rule.label, rule.keywords, _build_rule_regex(rule), *rule.tier)
            for rule_idx, rule in enumerate(rules)
        ],
        _RULE_SCHEMA,
    )

    def detect(matched_keywords: Column) -> Column:
        candidates = F.filter(
            rule_array, lambda rule: arrays_overlap(rule["keywords"], matched_keywords)
        )
        resolved = bind_value(
            sort_array(_find_rule_matches(col("words"), candidates)), _drop_suppressed
        )
        return when(size(matched_keywords) > 0, resolved).otherwise(array())

    detections = bind_value(array_intersect("words", split(lit(keywords), " ")), detect)
    return (
        documents.select(document_id(), words.alias("words"))
        .withColumns({"n_words": size("words").cast("long"), "detections": detections})
        .drop("words")
        .withColumn("labels", sort_array(array_distinct("detections.label")))
        .withColumn("score", coalesce(array_max("detections.confidence"), lit(0.0)))
    )


def _build_rule_regex(rule: Rule) -> str:
    """Convert a rule's signature to a regex over indexed words, as in `` 0:mit 1:license ``."""
    signature = (
        rule.signature.lower().replace(" ", r"(?: \d++:)").replace("_", r"[^ ]++")
    )
    return rf" \d++:(?:{signature})(?= )"


def _find_rule_matches(words: Column, rules: Column) -> Column:
    """Return all matches of all rules, with offsets parsed from the word indices in each match."""

    def build_detection(rule: Column, match: Column) -> Column:
        start = trim(substring_index(match, ":", 1)).cast("long")
        last = substring_index(substring_index(match, " ", -1), ":", 1).cast("long")
        rule_fields = ("number", "label", "priority", "confidence", "base")
        return struct(
            start.alias("start"),
            (last + 1).alias("end"),
            *(rule[f].alias(f) for f in rule_fields),
        )

    def match_rule(text: Column, rule: Column) -> Column:
        matches = regexp_extract_all(text, rule["regex"], 0)
        return transform(matches, lambda match: build_detection(rule, match))

    indexed_words = transform(
        words, lambda word, idx: concat_ws(":", idx.cast("string"), word)
    )
    indexed_text = concat(lit(" "), array_join(indexed_words, " "), lit(" "))
    return bind_value(
        indexed_text,
        lambda text: flatten(transform(rules, lambda rule: match_rule(text, rule))),
    )


def _drop_suppressed(found: Column) -> Column:
    """Drop suppressed and unlabeled detections.

    The input is sorted by start offset, so only nearby entries need to be checked for overlap.
    """

    def should_keep(detection: Column, idx: Column, radius: Column) -> Column:
        nearby = F.slice(found, greatest(idx + 1 - radius, lit(1)), 2 * radius + 1)
        suppressed = exists(nearby, lambda other: _suppresses(other, detection))
        return detection["label"].isNotNull() & (detection["base"] | ~suppressed)

    # Overlapping detections start within max_length words of each other, and each rule starts at
    # most one match per word, which bounds the search radius.
    max_length = array_max(transform(found, lambda x: x["end"] - x["start"]))
    radius = (max_length * size(array_distinct(found["number"]))).cast("int")
    retained = bind_value(
        radius, lambda n: F.filter(found, lambda x, idx: should_keep(x, idx, n))
    )
    fields = ("start", "end", "label", "confidence", "base")
    return transform(retained, lambda x: struct(*(x[f].alias(f) for f in fields)))


def _suppresses(other: Column, target: Column) -> Column:
    overlaps = (other["start"] < target["end"]) & (target["start"] < other["end"])
    contains = (other["start"] <= target["start"]) & (target["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > target["end"] - target["start"]
    wins_tie = contains & (is_longer | (other["number"] < target["number"]))
    return when(other["priority"] == target["priority"], wins_tie).otherwise(
        overlaps & (other["priority"] > target["priority"])
    )
