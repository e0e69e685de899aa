"""Pipe-delimited ``name=value|name=value`` records, which legacy systems use to exchange sessions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    translate,
)

_FIELD_START = r"(?<![^|])"
_FIELD_END = r"(?![^|])"


def get_field(record: Column, name: str) -> Column:
    """Return the value of the first well-formed field with this name, or null if there is none.

    Trailing ``=`` signs are ignored. Fields whose value is empty or contains ``=`` are skipped.
    """
    # Prepending a pipe gives the pattern a literal prefix that the regex engine can skip ahead to.
    pattern = rf"\|{re.escape(name)}=([^|=]++)=*+{_FIELD_END}"
    return get(regexp_extract_all(concat(lit("|"), record), lit(pattern)), 0)


def set_fields(record: Column, values: Mapping[str, str]) -> Column:
    """Overwrite the value of every occurrence of the given fields. No field is added, dropped or reordered."""
    for name, value in values.items():
        if "|" in value:
            raise ValueError(
                f"the value for {name!r} would split the record: {value!r}"
            )
        escaped_replacement = re.sub(r"[\\$]", r"\\\g<0>", f"{name}={value}")
        record = regexp_replace(record, _field_pattern([name]), escaped_replacement)
    return record


def count_fields(record: Column, names: Iterable[str]) -> Column:
    """Count the fields that match any of the names. Return 0 for a null record."""
    return coalesce(regexp_count(record, lit(_field_pattern(names))), lit(0))


def format_record(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a record, in order. Nulls are written as empty values.

    The format has no escaping, so ``|`` and ``=`` inside a value are replaced with spaces. They would otherwise make
    the value unparseable or inject another field.
    """
    pairs = [
        concat_ws("", lit(f"{name}="), translate(value.cast("string"), "|=", "  "))
        for name, value in fields.items()
    ]
    return concat_ws("|", *pairs)


def _field_pattern(names: Iterable[str]) -> str:
    return f"{_FIELD_START}(?:{'|'.join(map(re.escape, names))})(?:=[^|]*)?{_FIELD_END}"
