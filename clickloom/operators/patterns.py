"""Match each key's event sequence against a pattern, such as checkout pages or funnel stages.

Events are encoded as letters, so each time slice of a key becomes a string (``word``). Each string is reduced to a
fixed-size summary, and only the summaries are grouped by key. See :mod:`clickloom.operators.sequences` for slicing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from clickloom.functions.times import period_index
from clickloom.operators.sequences import SLICE_WIDTH

OTHER_EVENT = "-"


def encode_event_slices(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folded: bool = False,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Concatenate the ordered event ``letters`` into a ``word`` per key and ``slice``, with its earliest time ``start``.

    Duplicate events count once and are removed before the shuffle. Set ``folded`` to skip this map-side step when the
    events are already deduplicated. Events with null letters contribute only to ``start``.
    """
    sliced = events.withColumn("slice", period_index(col(order[0]), slice_width))
    if folded:
        sliced = sliced.repartition(*keys, "slice")
    entries = collect_set(when(col("letters").isNotNull(), struct(*order, "letters")))
    encoded = array_join(sort_array(entries)["letters"], "")
    return sliced.groupBy(*keys, "slice").agg(
        F.min(order[0]).alias("start"), encoded.alias("word")
    )


def pattern_match_depths(
    encoded_slices: DataFrame, keys: Sequence[str], pattern: str
) -> DataFrame:
    """Return each key's ``start`` and the length of the longest pattern prefix it matches.

    ``in_order`` is the subsequence match: each slice yields a transition table from entry depth to exit depth, and the
    tables are applied in time order. ``in_a_row`` is the contiguous match, which lies either within one slice or
    within the concatenated prefixes and suffixes of the slices.
    """
    if not pattern.isalpha():
        raise ValueError(f"a pattern is one or more letters, not {pattern!r}")
    size = len(pattern)
    exit_depths = ", ".join(
        f"{depth} + {_subsequence_depth_sql('word', pattern[depth:])}"
        for depth in range(size)
    )
    slice_summaries = encoded_slices.selectExpr(
        *keys,
        "slice",
        "start",
        f"array({exit_depths}, {size}) AS exits",
        f"{_contiguous_depth_sql('word', pattern)} AS run",
        f"if(length(word) > {2 * size}, left(word, {size}) || '{OTHER_EVENT}' || right(word, {size}), word) AS ends",
    )
    key_summaries = slice_summaries.groupBy(*keys).agg(
        F.min("start").alias("start"),
        aggregate(
            _collect_in_time_order("exits"),
            lit(0),
            lambda depth, table: get(table, depth),
        ).alias("in_order"),
        F.max("run").alias("run"),
        array_join(_collect_in_time_order("ends"), "").alias("ends"),
    )
    contiguous_depth = (
        f"greatest(run, {_contiguous_depth_sql('ends', pattern)}) AS in_a_row"
    )
    return key_summaries.selectExpr(*keys, "start", "in_order", contiguous_depth)


def _collect_in_time_order(column: str) -> Column:
    return sort_array(collect_list(struct("slice", column)))[column]


def _subsequence_depth_sql(column: str, pattern: str) -> str:
    """Build SQL for the length of the longest pattern prefix found as a subsequence. The regex never backtracks."""
    regex = "".join(f"[^{letter}]*+({letter}?)" for letter in pattern)
    replacement = "".join(f"${group}" for group in range(1, len(pattern) + 1))
    return f"length(regexp_replace({column}, '^{regex}.*', '{replacement}'))"


def _contiguous_depth_sql(column: str, pattern: str) -> str:
    """Build SQL for the length of the longest pattern prefix found as a substring."""
    return " + ".join(
        f"int(contains({column}, '{pattern[:depth]}'))"
        for depth in range(1, len(pattern) + 1)
    )
