"""Session behaviour analysis: bot detection, purchase funnels and click similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    explode_outer,
    struct,
    timestamp_seconds,
    when,
)

from clickloom.functions.times import to_utc_date
from clickloom.operators.patterns import pattern_match_depths, encode_event_slices
from clickloom.operators.sequences import with_moving_sum
from clickloom.operators.similarity import similar_sets
from clickloom.plans.actions import action_kinds, has_id, has_session, session_actions
from clickloom.plans.sessions.rollup import session_user
from clickloom.sources.tables import read_actions

FUNNEL_STAGES = ("searched", "clicked", "ordered", "paid")


def compute_session_peaks(actions: DataFrame, within_seconds: int) -> DataFrame:
    """Return each session's peak action count in a sliding ``within_seconds`` window, and the earliest peak's start."""
    timed_actions = session_actions(actions)
    per_second = timed_actions.groupBy("session_id", "second").agg(
        session_user(), count("*").alias("actions")
    )
    window_counts = with_moving_sum(
        per_second,
        ["session_id"],
        "second",
        "actions",
        "burst",
        (0, within_seconds - 1),
    )
    peak = F.max(struct("burst", (-col("second")).alias("earliness")))
    return window_counts.groupBy("session_id").agg(
        session_user(),
        F.sum("actions").alias("step_length"),
        peak["burst"].alias("peak_actions"),
        timestamp_seconds(-peak["earliness"]).alias("peak_start"),
    )


def compute_funnel_depths(actions: DataFrame) -> DataFrame:
    """Return each session's ``start`` and its ``depth`` in the ordered search, click, order, pay funnel."""
    stages = dict(zip("abcd", action_kinds().values(), strict=True))
    stage_codes = array_remove(
        array(*(when(cond, code).otherwise("") for code, cond in stages.items())), ""
    )
    events = session_actions(actions).withColumn("letters", explode_outer(stage_codes))
    encoded_slices = encode_event_slices(events, ["session_id"], ["second"])
    return pattern_match_depths(
        encoded_slices, ["session_id"], "".join(stages)
    ).selectExpr("session_id", "start", "in_order AS depth")


def robot_sessions(
    spark: SparkSession, source: str, min_actions: int = 30, within_seconds: int = 60
) -> DataFrame:
    """Detect likely bot sessions by action rate, returning their peak action count and earliest peak start time."""
    return compute_session_peaks(read_actions(spark, source), within_seconds).filter(
        col("peak_actions") >= min_actions
    )


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions that reach each funnel stage, by start date. Equal timestamps count as in order."""
    sessions = compute_funnel_depths(read_actions(spark, source))
    return sessions.groupBy(to_utc_date(col("start")).alias("start_date")).agg(
        count("*").alias("session_count"),
        *(
            count_if(col("depth") > stage).alias(name)
            for stage, name in enumerate(FUNNEL_STAGES)
        ),
    )


def scripted_session_pairs(
    spark: SparkSession, source: str, min_jaccard: float = 0.8, min_products: int = 5
) -> DataFrame:
    """Find all session pairs with near-identical sets of clicked products, a sign of scripts inflating rankings."""
    clicks = read_actions(spark, source).filter(
        has_session() & has_id("click_product_id")
    )
    set_items = clicks.select(
        col("session_id").alias("set_id"), col("click_product_id").alias("item")
    )
    return similar_sets(set_items, min_jaccard, min_products).toDF(
        "session_a", "session_b", "shared_products", "jaccard"
    )
