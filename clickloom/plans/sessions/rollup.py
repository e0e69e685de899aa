"""Aggregate actions into one record per session.

A session consists of the actions that share a ``session_id``. Every metric supports partial aggregation before the
shuffle, so even a crawler's session shuffles only one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    timestamp_seconds,
)

from clickloom.functions.text import (
    MISSING_ID,
    comma_list,
    null_if_missing_id,
    null_if_empty,
)
from clickloom.functions.times import date_key, to_utc_date
from clickloom.operators.joins import join_summary
from clickloom.plans.actions import has_id, session_actions
from clickloom.sources.tables import read_actions, read_users


def session_user() -> Column:
    """Return an aggregate for a session's smallest logged-in ``user_id``, or -1 if the session is anonymous."""
    return expr(
        f"coalesce(min(nullif(user_id, {MISSING_ID})), {MISSING_ID}) AS user_id"
    )


def compute_session_metrics(
    timed_actions: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``user_id``, ``start``, ``end``, ``visit_length``, ``step_length`` and any ``extra_aggs`` per session.

    ``within`` lists additional grouping columns, such as the date.
    """
    partials = timed_actions.selectExpr(
        "*", "second AS start", "second AS end", "1 AS step_length"
    )
    return merge_session_metrics(partials, *extra_aggs, within=within)


def merge_session_metrics(
    partials: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates into session-level metrics."""
    sessions = partials.groupBy(*within, "session_id").agg(
        session_user(),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("step_length").alias("step_length"),
        *extra_aggs,
    )
    return sessions.withColumn("visit_length", col("end") - col("start"))


def summarize_sessions(timed_actions: DataFrame) -> DataFrame:
    """Return session metrics with distinct keywords and clicked categories as sorted, comma-separated lists."""
    return compute_session_metrics(
        timed_actions,
        comma_list(collect_set(null_if_empty(col("search_keyword")))).alias(
            "search_keywords"
        ),
        comma_list(collect_set(null_if_missing_id(col("click_category_id")))).alias(
            "click_category_ids"
        ),
    ).withColumn("start_date_key", date_key(col("start")))


def start_and_end_times() -> list[Column]:
    """Convert a session's ``start`` and ``end`` to the timestamp columns ``start_time`` and ``end_time``."""
    return [timestamp_seconds(name).alias(f"{name}_time") for name in ("start", "end")]


def read_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Read actions for all dates and compute their session metrics."""
    return compute_session_metrics(session_actions(read_actions(spark, source)))


def session_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll all actions up to sessions: user, times, lengths, searched keywords and clicked categories."""
    return summarize_sessions(session_actions(read_actions(spark, source))).select(
        "session_id",
        "user_id",
        *start_and_end_times(),
        "start_date_key",
        "visit_length",
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def session_full_info(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each session with its user's age, occupation, sex and city.

    The inner join returns one row per matching profile row and drops sessions without a profile.
    """
    sessions = summarize_sessions(session_actions(read_actions(spark, source)))
    return sessions.join(read_users(spark, source), "user_id").select(
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        "visit_length",
        "step_length",
        "start_date_key",
        "age",
        "professional",
        "sex",
        "city",
    )


def session_profile_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions that the profile join drops, keeps or fans out, by start date.

    Task statistics count a session once per profile row; ``counted_sessions`` is that total before task filters.
    """
    profiles = (
        read_users(spark, source).groupBy("user_id").agg(count("*").alias("profiles"))
    )
    profile_count = coalesce("profiles", lit(0))
    return (
        join_summary(read_sessions(spark, source), profiles, "user_id", "left")
        .groupBy(to_utc_date(col("start")).alias("start_date"))
        .agg(
            count("*").alias("session_count"),
            count_if((profile_count == 0) & ~has_id("user_id")).alias(
                "anonymous_sessions"
            ),
            count_if((profile_count == 0) & has_id("user_id")).alias(
                "unknown_user_sessions"
            ),
            count_if(profile_count > 1).alias("multiplied_sessions"),
            F.sum(profile_count).alias("counted_sessions"),
        )
    )
