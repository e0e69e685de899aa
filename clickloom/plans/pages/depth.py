"""Funnel depth of sessions along a target page flow."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickloom.operators.patterns import (
    OTHER_EVENT,
    pattern_match_depths,
    encode_event_slices,
)
from clickloom.plans.pages.flow import CHECKOUT_FLOW
from clickloom.plans.pages.moves import SESSION, STEP_ORDER, read_steps


def count_sessions_by_flow_depth(steps: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each ``depth`` of the flow, both consecutively and in order with gaps allowed."""
    if not flow:
        raise ValueError("a flow needs at least one page")
    page_symbols = dict(
        zip(dict.fromkeys(flow), filter(str.isalpha, map(chr, count())), strict=False)
    )
    when_clauses = " ".join(
        f"WHEN {page:d} THEN '{symbol}'" for page, symbol in page_symbols.items()
    )
    # Cap consecutive views of a page at the flow length, since further repeats cannot change either depth.
    encoded_views = expr(
        f"repeat(CASE page_id {when_clauses} ELSE '{OTHER_EVENT}' END, int(least(views, {len(flow)})))"
    )
    encoded_slices = encode_event_slices(
        steps.withColumn("letters", encoded_views), SESSION, STEP_ORDER, folded=True
    )
    session_depths = pattern_match_depths(
        encoded_slices, SESSION, "".join(page_symbols[page] for page in flow)
    )
    stack_args = ", ".join(
        f"{depth}, count_if(in_a_row >= {depth}), count_if(in_order >= {depth})"
        for depth in range(1, len(flow) + 1)
    )
    return session_depths.selectExpr(
        f"stack({len(flow)}, {stack_args}) AS (depth, direct_sessions, detour_sessions)"
    )


def page_flow_depth(
    spark: SparkSession, source: str, flow: Sequence[int] = CHECKOUT_FLOW
) -> DataFrame:
    """Report how many sessions reach each depth of a flow from its first page, directly and with detours allowed."""
    return count_sessions_by_flow_depth(read_steps(spark, source), flow)
