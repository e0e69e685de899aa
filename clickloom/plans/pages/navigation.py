"""Site-wide navigation metrics: transitions, entries and exits, dwell times and common paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.times import period_index
from clickloom.operators.ranking import percentiles, top_k
from clickloom.operators.sequences import SLICE_WIDTH, with_neighbours
from clickloom.plans.actions import session_actions
from clickloom.plans.pages.moves import (
    SESSION,
    STEP_ORDER,
    link_steps,
    page_moves,
    read_steps,
)
from clickloom.sources.tables import read_actions

DWELL_PERCENTILES = (50, 90, 99)


def compute_page_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions and sessions per consecutive page pair, with the pair's share of the source page's views."""
    transitions = (
        page_moves(link_steps(steps))
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("move_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    from_page_views = F.sum("move_count").over(Window.partitionBy("from_page"))
    return transitions.withColumn(
        "conversion_rate", col("move_count") / from_page_views
    ).filter(col("to_page").isNotNull())


def compute_entry_exit_stats(steps: DataFrame) -> DataFrame:
    """Compute view, entry, exit and bounce counts and the mean dwell time per page."""
    neighbour_specs = {"previous_second": ("second", -1), "next_second": ("second", 1)}
    linked_steps = with_neighbours(steps, SESSION, STEP_ORDER, neighbour_specs)
    is_entry = col("previous_second").isNull()
    is_exit = col("next_second").isNull()
    dwell_seconds = total(col("next_second") - col("second"))
    return linked_steps.groupBy("page_id").agg(
        F.sum("views").alias("view_count"),
        count_if(is_entry).alias("entry_count"),
        count_if(is_exit).alias("exit_count"),
        count_if(is_entry & is_exit & (col("views") == 1)).alias("bounce_count"),
        try_divide(dwell_seconds, F.sum("views") - count_if(is_exit)).alias(
            "mean_dwell_seconds"
        ),
    )


def compute_dwell_percentiles(steps: DataFrame) -> DataFrame:
    """Compute the count and percentiles of dwell times per page.

    Dwell times are whole seconds, so a per-page histogram is mergeable and as compact as a quantile sketch,
    while giving exact quantiles.
    """
    histogram = (
        page_moves(link_steps(steps))
        .filter(col("dwell").isNotNull())
        .groupBy(col("from_page").alias("page_id"), "dwell")
        .agg(F.sum("moves").alias("count"))
    )
    return percentiles(histogram, ["page_id"], "dwell", DWELL_PERCENTILES).toDF(
        "page_id",
        "dwell_count",
        *(f"dwell_p{percent}" for percent in DWELL_PERCENTILES),
    )


def find_top_paths(session_events: DataFrame, length: int, limit: int) -> DataFrame:
    """Return the top ``limit`` paths of ``length`` pages by session count, collapsing consecutive repeats of a page.

    Each time slice of a session is aggregated into an ordered page array. Paths that span slices are found by
    concatenating the session's slice boundaries, with a null placeholder for the interior of a slice.
    """
    if length < 2:
        raise ValueError("a path needs at least two pages")
    by_slice = session_events.groupBy(
        *SESSION, period_index(col("second"), SLICE_WIDTH).alias("slice")
    )
    slices = _collapse_repeated_pages(
        by_slice.agg(
            sort_array(collect_set(struct(*STEP_ORDER)))["page_id"].alias("pages")
        )
    )
    boundary_pages = concat(
        F.slice("pages", 1, length - 1),
        array(lit(None)),
        F.slice("pages", 1 - length, length - 1),
    )
    boundaries = struct(
        "slice",
        when(size("pages") < length, col("pages"))
        .otherwise(boundary_pages)
        .alias("pages"),
    )
    boundary_sequences = slices.groupBy(*SESSION).agg(
        flatten(sort_array(collect_list(boundaries))["pages"]).alias("pages")
    )

    sequences = (
        slices.drop("slice")
        .union(_collapse_repeated_pages(boundary_sequences))
        .filter(size("pages") >= length)
    )
    sliding_windows = f"transform(sequence(1, size(pages) - {length - 1}), first -> slice(pages, first, {length}))"
    page_columns = [f"page_{index}" for index in range(length)]
    paths = (
        sequences.selectExpr(*SESSION, f"explode({sliding_windows}) AS path")
        .select(
            *SESSION,
            *(
                col("path")[index].alias(name)
                for index, name in enumerate(page_columns)
            ),
        )
        .dropna()
        .groupBy(*page_columns)
        .agg(
            count_distinct("session_id").alias("session_count"),
            count("*").alias("walk_count"),
        )
    )
    return top_k(
        paths, [], [desc("session_count"), *page_columns], limit, "path_rank"
    ).select(
        "path_rank",
        concat_ws(",", *page_columns).alias("page_path"),
        "session_count",
        "walk_count",
    )


def page_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Report the single-step conversion rate for each consecutive page pair, to identify candidate target flows."""
    return compute_page_transitions(read_steps(spark, source))


def page_entry_exit_dwell(spark: SparkSession, source: str) -> DataFrame:
    """Report entries, exits, bounces and the mean time to the next action per page."""
    return compute_entry_exit_stats(read_steps(spark, source))


def page_dwell_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Report the median and tail percentiles of dwell time per page."""
    return compute_dwell_percentiles(read_steps(spark, source))


def top_page_paths(
    spark: SparkSession, source: str, length: int = 4, limit: int = 100
) -> DataFrame:
    """Report the top page paths by session count, collapsing consecutive repeats of a page."""
    return find_top_paths(session_actions(read_actions(spark, source)), length, limit)


def _collapse_repeated_pages(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "pages",
        expr("filter(pages, (page, place) -> NOT page <=> get(pages, place - 1))"),
    )
