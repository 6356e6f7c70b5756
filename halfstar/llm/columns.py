"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    forall,
    from_json,
    lit,
    regexp_count,
    replace,
    transform,
    translate,
)
from pyspark.sql.types import ArrayType, StructType

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return documents.select(document_id(), whole_text().alias("text"))


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace at the byte level, without decoding the text."""
    for character in ASCII_WHITESPACE:
        text = replace(text, lit(character))
    return text


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_valid_vector(column: str) -> Column:
    """Check that a vector's components are all non-null and finite, and not all zero."""
    all_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & exists(column, lambda x: x != 0)


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Stop Spark from inlining an expensive expression into filters, including inferred ones."""
    return explode(array(value))


def literal_struct_array(rows: Iterable[Sequence[Any]], schema_ddl: str) -> Column:
    """Build a literal array of structs. Storing rules as data avoids generating code per rule."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(schema))
