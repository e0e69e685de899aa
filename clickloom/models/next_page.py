"""Next-page prediction from a visitor's last two pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.times import period_index, day_start_seconds
from clickloom.models import DEFAULT_CUTOFF
from clickloom.operators.copies import fold_copies
from clickloom.operators.expansion import repeat_rows
from clickloom.operators.ranking import top_k
from clickloom.operators.sequences import SLICE_WIDTH
from clickloom.plans.actions import session_actions
from clickloom.plans.pages.moves import SESSION, STEP_ORDER
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

# Smoothing strength: the page-level prior counts as this many observed transitions in a (previous page, page) context.
PRIOR_TRANSITIONS = 60.0

_CONTEXT_COLS = ["previous_page", "page_id"]


def build_step_contexts(actions: DataFrame, cutoff: int) -> DataFrame:
    """Return each step's page, its ``views``, the pages ``before`` and ``after`` it, and an ``is_new`` session flag.

    A session is new if it starts at or after the cutoff. Only new sessions keep their id and cumulative view count
    (``so_far``). Steps are shuffled once, by session and time slice, so a crawler's session does not skew a single
    task. Context across slice boundaries is then computed from one row per slice.
    """
    slice_key = [*SESSION, "slice"]
    # Keep the slice non-nullable, or Spark adds a null filter on one side of the join, which prevents exchange reuse.
    slice_index = coalesce(period_index(col("second") - cutoff, SLICE_WIDTH), lit(0))
    steps = fold_copies(actions.select(*SESSION, *STEP_ORDER), "views").withColumn(
        "slice", slice_index
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*STEP_ORDER)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    windowed_steps = steps.withColumns(
        {
            "before": lag("page_id").over(slice_window),
            "after": lead("page_id").over(slice_window),
            "closes": lead("second").over(slice_window).isNull(),
            "opening": first("page_id").over(running_window),
            "so_far": F.sum("views").over(running_window),
        }
    )
    session_window = Window.partitionBy(*SESSION).orderBy("slice")
    slice_contexts = windowed_steps.filter("closes").select(
        *slice_key,
        lag("page_id").over(session_window).alias("page_before"),
        lead("opening").over(session_window).alias("page_after"),
        (F.sum("so_far").over(session_window) - col("so_far")).alias("views_before"),
        (first("slice").over(session_window) >= 0).alias("is_new"),
    )
    return windowed_steps.join(slice_contexts.hint("merge"), slice_key).selectExpr(
        "is_new",
        "if(is_new, session_id, NULL) AS session_id",
        "if(is_new, views_before + so_far, NULL) AS so_far",
        "page_id",
        "views",
        "coalesce(before, page_before) AS before",
        "coalesce(after, page_after) AS after",
    )


def build_transition_runs(steps: DataFrame) -> DataFrame:
    """Run-length encode page transitions by previous, current and next page, with the run length in ``moves``.

    Each step yields up to three runs: its first view, middle views and last view. ``skipped`` is the number of the
    step's views before the run. A session's first action uses its own page as the previous page, and its last action
    is dropped because it has no next page.
    """
    page = col("page_id")
    views = col("views")
    one = lit(1).cast("bigint")
    runs = [
        (
            coalesce("before", page),
            when(views > 1, page).otherwise(col("after")),
            one - 1,
            one,
        ),
        (page, page, one, views - 2),
        (page, col("after"), views - 1, least(views - 1, one)),
    ]
    names = ("previous_page", "next_page_id", "skipped", "moves")
    rows = array(
        *(
            struct(*(value.alias(name) for value, name in zip(run, names, strict=True)))
            for run in runs
        )
    )
    return steps.select(*steps.columns, inline(rows)).filter(
        (col("moves") > 0) & col("next_page_id").isNotNull()
    )


def predict_next_pages(counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Predict the most likely next page for each context from the training transition ``counts``.

    Each context's counts are smoothed with a prior that mixes back navigation with the page's outgoing link
    distribution. Only a page observed in the context, the previous page or the page's most followed link can rank
    first, so only those candidates are scored.
    """
    is_back_nav = col("next_page_id") == col("previous_page")
    back_share = (
        counts.agg(
            try_divide(total(col("moves"), is_back_nav), F.sum("moves"))
        ).first()[0]
        or 0.0
    )
    link_key = ["page_id", "next_page_id"]
    links = (
        counts.filter(~is_back_nav)
        .groupBy(*link_key)
        .agg(F.sum("moves").alias("moves"))
        .select(
            *link_key,
            (col("moves") / F.sum("moves").over(Window.partitionBy("page_id"))).alias(
                "link_share"
            ),
        )
    )
    top_links = top_k(
        links, ["page_id"], [desc("link_share"), "next_page_id"], 1, "place"
    ).select(*link_key)
    candidates = (
        counts.unionByName(
            contexts.withColumn("next_page_id", col("previous_page")),
            allowMissingColumns=True,
        )
        .unionByName(contexts.join(top_links, "page_id"), allowMissingColumns=True)
        .join(links, link_key, "left")
        .fillna(0, ["moves", "link_share"])
    )
    prior = back_share * is_back_nav.cast("int") + (1 - back_share) * col("link_share")
    best = top_k(
        candidates,
        _CONTEXT_COLS,
        [(col("moves") + PRIOR_TRANSITIONS * prior).desc(), "next_page_id"],
        1,
        "place",
    )
    return best.select(*_CONTEXT_COLS, col("next_page_id").alias("predicted_page_id"))


def next_page_prediction(
    spark: SparkSession, source: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on sessions that start before the cutoff and predict the next page at every step of later sessions."""
    steps = materialize(
        build_step_contexts(
            session_actions(read_actions(spark, source)), day_start_seconds(cutoff)
        )
    )
    train_runs = build_transition_runs(steps.filter("NOT is_new"))
    test_runs = build_transition_runs(steps.filter("is_new"))
    counts = materialize(
        train_runs.groupBy(*_CONTEXT_COLS, "next_page_id").agg(
            F.sum("moves").alias("moves")
        )
    )
    predictions = test_runs.join(
        materialize(
            predict_next_pages(counts, test_runs.select(*_CONTEXT_COLS).distinct())
        ),
        _CONTEXT_COLS,
    )
    single_transitions = predictions.filter("moves = 1").withColumn(
        "place", col("moves")
    )
    expanded_runs = repeat_rows(predictions.filter("moves > 1"), col("moves"), "place")
    return single_transitions.unionByName(expanded_runs).selectExpr(
        "session_id",
        "so_far - views + skipped + place AS step_no",
        "page_id",
        "next_page_id",
        "predicted_page_id",
    )
