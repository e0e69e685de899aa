"""Order-dependent computations per key that never put a whole key into one task.

A window partitioned by session or user hands all rows of a crawler to one task. These operators cut each key's
timeline into slices of fixed width, work inside the slices in parallel, and connect them through a few rows per slice.

In all of them ``order[0]`` is a non-null whole number (the time) and the other ``order`` columns break ties. Callers
fold repeated rows into one first, so that a flood of copies cannot fill a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from clickloom.functions.times import period_index

SLICE_WIDTH = 1800

_SLICE_COL = "_slice"


def with_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    neighbours: Mapping[str, tuple[str, int]],
    slice_width: int = SLICE_WIDTH,
    wider_slices: Sequence[int] = (),
) -> DataFrame:
    """``lead`` and ``lag`` within each key.

    ``neighbours`` maps each new column to a non-null column and an offset: 1 is the next row, -1 the one before.
    Only rows near the edge of a slice can have a neighbour outside it, so only those meet in a window over the key.
    Narrow slices have many such rows, which each of the ``wider_slices`` thins out in the same way.
    """
    reach = max(abs(offset) for _, offset in neighbours.values())

    def looked_up(window: WindowSpec, again: bool) -> dict[str, Column]:
        found = {
            name: _shift(*target).over(window) for name, target in neighbours.items()
        }
        return {
            name: coalesce(name, value) if again else value
            for name, value in found.items()
        }

    settled = []
    for width in (slice_width, *wider_slices):
        in_slice = Window.partitionBy(*key, _SLICE_COL).orderBy(*order)
        at_edge = (
            lag(order[0], reach).over(in_slice).isNull()
            | lead(order[0], reach).over(in_slice).isNull()
        )
        placed = _with_time_slice(rows, order[0], width).withColumns(
            {"_at_edge": at_edge} | looked_up(in_slice, bool(settled))
        )
        settled.append(placed.filter("NOT _at_edge"))
        rows = placed.filter("_at_edge")
    stitched = rows.withColumns(
        looked_up(Window.partitionBy(*key).orderBy(*order), again=True)
    )
    return reduce(DataFrame.unionByName, [*settled, stitched]).drop(
        _SLICE_COL, "_at_edge"
    )


def with_running_sum(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add the column ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    return _with_running_aggregate(
        rows,
        key,
        order,
        value,
        name,
        F.sum,
        lambda earlier, own: coalesce(earlier, lit(0)) + own,
        slice_width,
    )


def with_moving_sum(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    name: str,
    span: tuple[int, int],
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add the column ``name``: the sum of ``value`` from ``time + span[0]`` to ``time + span[1]``, inclusive.

    The span includes 0. A row is also lent to each nearby slice whose sums it is part of.
    """
    moment = col(time)
    needed_by = sequence(
        period_index(moment - span[1], slice_width),
        period_index(moment - span[0], slice_width),
    )
    frame = Window.partitionBy(*key, _SLICE_COL).orderBy(time).rangeBetween(*span)
    summed = rows.withColumn(_SLICE_COL, explode(needed_by)).withColumn(
        name, F.sum(value).over(frame)
    )
    return summed.filter(col(_SLICE_COL) == period_index(moment, slice_width)).drop(
        _SLICE_COL
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    name: str,
    strict: bool = False,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Give each probe the latest event of its key at or before its time (before it, if ``strict``).

    The event comes as the struct ``name``, null without one: its time, then its other columns. Among events of one
    time the greatest by those columns wins. Probes and events are merged in time order, never paired.
    """
    details = [column for column in events.columns if column not in (*key, time)]
    winners = events.groupBy(*key, time).agg(
        F.max(struct(time, *details)).alias("_event")
    )
    timeline = probes.unionByName(winners, allowMissingColumns=True)
    comes_second = col("_event").isNotNull() if strict else col("_event").isNull()
    matched = _with_running_aggregate(
        timeline.withColumn("_turn", comes_second),
        key,
        [time, "_turn"],
        "_event",
        name,
        F.max,
        greatest,
        slice_width,
    )
    return matched.filter(col("_event").isNull()).select(*probes.columns, name)


def _with_running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    slice_width: int,
) -> DataFrame:
    """A running aggregate: that of all earlier slices, combined with that of the row's own slice so far.

    The totals and the rows read the same shuffle, provided that the rows have no other columns to carry along.
    """
    sliced = _with_time_slice(rows, order[0], slice_width)
    so_far = Window.partitionBy(*key, _SLICE_COL).orderBy(*order)
    placed = sliced.withColumns(
        {
            "_own": aggregate(value).over(
                so_far.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_closes": lead(order[0]).over(so_far).isNull(),
        }
    )
    earlier_slices = (
        Window.partitionBy(*key)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = placed.filter("_closes").select(
        *key, _SLICE_COL, aggregate("_own").over(earlier_slices).alias("_carried")
    )
    joined = placed.join(carried, [*key, _SLICE_COL])
    return joined.select(
        *rows.columns, combine(col("_carried"), col("_own")).alias(name)
    )


def _with_time_slice(rows: DataFrame, time: str, slice_width: int) -> DataFrame:
    # A slice that could be null would earn a null check on one side of a join, which then shares no shuffle.
    return rows.withColumn(
        _SLICE_COL, coalesce(period_index(col(time), slice_width), lit(0))
    )


def _shift(column: str, offset: int) -> Column:
    return lead(column, offset) if offset > 0 else lag(column, -offset)
