"""Parsing archive lines, titles and genre lists with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    left,
    length,
    lower,
    split,
    substring,
    transform,
    trim,
    when,
)

# The archive's format: fields are separated by '::', are never quoted and may be padded.
SEPARATOR = "::"
ID_PATTERN = " *[0-9]{1,18} *"
RATING_PATTERN = r" *[0-9]+(?:\.[0-9]+)? *"
TIMESTAMP_PATTERN = " *[0-9]{1,10} *"
RATING_LINE_PATTERN = (
    SEPARATOR.join([ID_PATTERN, ID_PATTERN, RATING_PATTERN, TIMESTAMP_PATTERN]) + r"\r?"
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Whether the whole text matches. Unlike '$', this does not forgive a final line break."""
    return text.rlike(rf"\A{pattern}\z")


def strip_carriage_return(line: Column) -> Column:
    """A line without the one carriage return that may end it."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def release_year(title: Column) -> Column:
    """The year in a title such as 'Oskvel Ferry (1994)'.

    It is read from the four characters before the last one, and is null unless all four are
    ASCII digits. The title is not trimmed and the brackets are not checked.
    """
    digits = substring(title, -5, 4)
    return when(is_full_match(digits, "[0-9]{4}"), digits.try_cast("int"))


def genre_list(genres: Column) -> Column:
    """The distinct, trimmed, lower-case, non-empty names in a list such as 'Drama|Crime'."""
    names = transform(split(genres, r"\|"), lambda name: lower(trim(name)))
    return array_remove(array_distinct(names), "")
