"""Strict parsing of JSON objects in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when, xxhash64


def parse_json_object(text: Column, fields: str, unquoted_keys: bool = False) -> Column:
    """Parse the given top-level fields into a struct. Return null unless the text is exactly one complete JSON object.

    ``fields`` is a DDL string of the form ``name type, ...``. On its own, ``from_json`` ignores trailing content and
    returns the same value for malformed input as for ``{}``. The text is therefore parsed as the first element of an
    array and accepted only if the second is an appended sentinel. The sentinel is the hash of the text, so the input
    cannot forge it.
    """
    options = {
        "allowUnquotedFieldNames": str(unquoted_keys),
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"_seal":'), sentinel, lit("}]"))
    elements = from_json(json_array, f"array<struct<{fields}, _seal string>>", options)
    return when(
        (size(elements) == 2) & (get(elements, 1)["_seal"] == sentinel),
        get(elements, 0),
    )
