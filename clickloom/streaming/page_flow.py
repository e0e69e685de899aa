"""Streaming page flow conversion rates, with support for late and out-of-order actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, lit, struct

from clickloom.functions.times import to_utc_date, period_index
from clickloom.operators.sequences import SLICE_WIDTH
from clickloom.plans.actions import session_actions
from clickloom.plans.pages.flow import CHECKOUT_FLOW, flow_counts, with_conversion_rate
from clickloom.plans.pages.moves import (
    SESSION,
    STEP_ORDER,
    link_steps,
    page_moves,
    page_steps,
)
from clickloom.sources.pruning import on_days_of
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import stream_table
from clickloom.streaming.runner import StreamJob

_STEPS_SCHEMA = "day date, session_id string, slice bigint, second bigint, page_id bigint, views bigint, days array<date>"
_SLICE_BOUNDARIES_SCHEMA = "day date, session_id string, slice bigint, ends array<struct<second: bigint, page_id: bigint>>"
_RATES_SCHEMA = "action_date date, from_page bigint, to_page bigint, view_count bigint, hit_count bigint"


def page_flow_conversion_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    flow: Sequence[int] = CHECKOUT_FLOW,
) -> DataFrame:
    """Maintain daily conversion rates for a page flow, correcting them when actions arrive out of order.

    Each micro-batch counts the surrounding page transitions with and without its actions and adds the delta to the
    totals. An action can only be adjacent to steps in its own 30-minute slice or to the first or last step of the
    session's other slices. These boundaries are stored in a separate table, so a batch never reads all steps of a
    long session. Both tables are partitioned by day and the streaming state tracks each session's active days, so a
    batch reads only the partitions for its own days and the nearest active days.
    """
    job = StreamJob(spark, output, interval)
    steps_table = job.table("page_steps", _STEPS_SCHEMA, partition_by="day")
    boundaries_table = job.table(
        "slice_ends", _SLICE_BOUNDARIES_SCHEMA, partition_by="day"
    )
    rates_table = job.table(
        "daily_page_flow", f"{_RATES_SCHEMA}, conversion_rate double"
    )

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        new_steps = batch_df.filter("day IS NOT NULL")
        session_days = batch_df.filter("day IS NULL").select(*SESSION, "days")
        affected_slices = boundaries_table.write(
            _get_slice_boundaries(new_steps), version=batch_id
        ).drop("ends")
        existing_steps = steps_table.read(
            before=batch_id,
            where=on_days_of(affected_slices, "day"),
            among=affected_slices,
        )
        adjacent_days = _find_adjacent_days(affected_slices, session_days)
        boundary_steps = (
            boundaries_table.read(
                before=batch_id,
                where=on_days_of(adjacent_days, "day"),
                among=adjacent_days,
            )
            .join(affected_slices, affected_slices.columns, "left_anti")
            .selectExpr(*SESSION, "inline(ends)", "1L AS views")
        )
        transition_deltas = _compute_transition_deltas(
            existing_steps.select(*boundary_steps.columns).union(boundary_steps),
            new_steps.select(*boundary_steps.columns),
        )
        counts = (
            flow_counts(
                transition_deltas, flow, to_utc_date(col("second")).alias("action_date")
            )
            .unionByName(rates_table.read(before=batch_id).drop("conversion_rate"))
            .groupBy("action_date", "from_page", "to_page")
            .agg(
                F.sum("view_count").alias("view_count"),
                F.sum("hit_count").alias("hit_count"),
            )
        )
        rates_table.replace(with_conversion_rate(counts), version=batch_id)

    actions = session_actions(stream_table(spark, source, ACTIONS)).select(
        *SESSION, *STEP_ORDER
    )
    session_days = actions.groupBy(*SESSION).agg(
        collect_set(to_utc_date(col("second"))).alias("days")
    )
    job.maintain(
        steps_table,
        actions.unionByName(session_days, allowMissingColumns=True),
        update_rates,
        prepare=_build_batch_steps,
    )
    return rates_table.read()


def _build_batch_steps(rows: DataFrame) -> DataFrame:
    """Return the batch's page steps, plus one row per session with no step that lists all the session's ``days``."""
    day = to_utc_date(col("second"))
    slice_index = period_index(col("second"), SLICE_WIDTH)
    steps = page_steps(rows, [*SESSION, "days"])
    return steps.select(
        day.alias("day"),
        *SESSION,
        slice_index.alias("slice"),
        *STEP_ORDER,
        "views",
        "days",
    )


def _get_slice_boundaries(steps: DataFrame) -> DataFrame:
    step = struct(*STEP_ORDER)
    return steps.groupBy("day", *SESSION, "slice").agg(
        array(F.min(step), F.max(step)).alias("ends")
    )


def _find_adjacent_days(
    affected_slices: DataFrame, session_days: DataFrame
) -> DataFrame:
    """Return each affected day of a session, along with the session's previous and next active days."""
    prev_day_expr = "array_max(filter(days, each -> each < day))"
    next_day_expr = "array_min(filter(days, each -> each > day))"
    affected_days = (
        affected_slices.select(*SESSION, "day")
        .distinct()
        .join(session_days, list(SESSION))
    )
    return affected_days.selectExpr(
        *SESSION,
        f"explode(array_compact(array(day, {prev_day_expr}, {next_day_expr}))) AS day",
    )


def _compute_transition_deltas(
    existing_steps: DataFrame, new_steps: DataFrame
) -> DataFrame:
    """Count page transitions with the new steps (positive) and without them (negative). Unchanged ones cancel out."""
    group_keys = ["sign", *SESSION]
    signed_steps = (
        existing_steps.withColumn("sign", explode(lit([1, -1])))
        .unionByName(new_steps.withColumn("sign", lit(1)))
        .groupBy(*group_keys, *STEP_ORDER)
        .agg(F.sum("views").alias("views"))
    )
    return page_moves(link_steps(signed_steps, group_keys)).withColumn(
        "moves", col("sign") * col("moves")
    )
