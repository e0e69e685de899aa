"""Helpers for empty values, comma-separated lists and numeric strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    btrim,
    coalesce,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sort_array,
    split,
    when,
)

MISSING_ID = -1

# Matches a complete comma-separated token of 1 to 18 digits, which always fits in a bigint.
ID_TOKEN_PATTERN = r"(?<![^,])[0-9]{1,18}(?![^,])"


def is_not_empty(text: Column) -> Column:
    """Check whether the string is neither null nor ``''``. Never returns null."""
    return text.isNotNull() & (text != "")


def is_empty(text: Column) -> Column:
    """Check whether the string is null or ``''``. Never returns null."""
    return ~is_not_empty(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def null_if_missing_id(value: Column) -> Column:
    """Replace the -1 sentinel that clients send for a missing ID with null."""
    return when(value != MISSING_ID, value)


def distinct_ids(text: Column) -> Column:
    """Extract distinct IDs from a comma-separated list in order, skipping other tokens. Null short-circuits to null."""
    return array_distinct(
        regexp_extract_all(text, lit(ID_TOKEN_PATTERN), 0).cast("array<bigint>")
    )


def id_set(text: Column) -> Column:
    """Return the distinct IDs of a comma-separated list in ascending order, or an empty array for null input."""
    return coalesce(sort_array(distinct_ids(text)), array())


def comma_list(values: Column) -> Column:
    """Sort an array in ascending order and join it into a comma-separated string."""
    return array_join(sort_array(values).cast("array<string>"), ",")


def has_any_token(text: Column, tokens: Sequence[str]) -> Column:
    """Check a comma-separated list for an exact, untrimmed match with any token. Return null for null input."""
    return arrays_overlap(split(text, ","), lit(list(tokens)))


def small_number(text: Column) -> Column:
    """Parse 1 to 9 ASCII digits as an int. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def trim_commas(text: Column) -> Column:
    """Strip leading and trailing commas."""
    return btrim(text, lit(","))


def pad_two_digits(text: Column) -> Column:
    """Zero-pad a time component to two digits. Unlike ``lpad``, this does not truncate longer strings."""
    return when(length(text) < 2, lpad(text, 2, "0")).otherwise(text)
