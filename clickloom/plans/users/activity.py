"""Activity and retention metrics for logged-in users.

Actions are pre-aggregated to one row per half hour, day or week before any per-user window function runs, so window
partition size is bounded by the date range, even for a crawler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    mode,
    sequence,
    size,
    timestamp_seconds,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.text import null_if_missing_id, null_if_empty
from clickloom.functions.times import to_utc_date, period_index, week_of
from clickloom.plans.actions import action_kinds, user_actions
from clickloom.plans.sessions.rollup import start_and_end_times
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

ROLLING_DAYS = (1, 7, 28)


def build_activity_profiles(actions: DataFrame) -> DataFrame:
    """Return each user's first and last action time, active days, session and action counts, and top category."""
    return (
        user_actions(actions)
        .groupBy("user_id")
        .agg(
            timestamp_seconds(F.min("second")).alias("first_time"),
            timestamp_seconds(F.max("second")).alias("last_time"),
            size(collect_set(to_utc_date(col("second"))))
            .cast("bigint")
            .alias("active_days"),
            count_distinct(null_if_empty(col("session_id"))).alias("session_count"),
            *(
                count_if(cond).alias(f"{kind}_count")
                for kind, cond in action_kinds().items()
            ),
            mode(
                null_if_missing_id(col("click_category_id")), deterministic=True
            ).alias("top_category_id"),
        )
    )


def sessionize_by_idle_gap(actions: DataFrame, idle_seconds: int) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after a gap of more than ``idle_seconds``.

    Actions are pre-aggregated into periods of ``idle_seconds``. A period cannot contain a longer gap, so all of its
    actions belong to the same visit.
    """
    partials = materialize(
        user_actions(actions)
        .groupBy(
            "user_id",
            period_index(col("second"), idle_seconds).alias("period"),
            null_if_empty(col("session_id")).alias("session_id"),
        )
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            count("*").alias("actions"),
        )
    )
    time_range_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_same_visit = col("start") - lag("end").over(user_window) <= idle_seconds
    visit_numbers = (
        partials.groupBy("user_id", "period")
        .agg(*time_range_aggs)
        .withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .select("user_id", "period", F.sum("opens").over(user_window).alias("visit_no"))
    )
    return (
        partials.join(visit_numbers, ["user_id", "period"])
        .groupBy("user_id", "visit_no")
        .agg(
            *time_range_aggs,
            F.sum("actions").alias("step_length"),
            count_distinct("session_id").alias("session_count"),
        )
        .select(
            "user_id",
            "visit_no",
            *start_and_end_times(),
            "step_length",
            "session_count",
        )
    )


def compute_weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute retention per ``cohort_week`` (the Monday of a user's first active week) and ``week_offset``."""
    user_weeks = (
        user_actions(actions)
        .select("user_id", week_of(col("second")).alias("week"))
        .distinct()
    )
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def count_rolling_active_users(actions: DataFrame) -> DataFrame:
    """Count distinct users in each trailing window, and new users, for every day with activity.

    Each active day starts an interval that ends before the user's next active day, so a user is counted at most once
    per date. Intervals with the same start and length are aggregated before being exploded into dates, which avoids a
    distinct count over a multi-day window.
    """
    max_days = max(ROLLING_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = (
        user_actions(actions)
        .select("user_id", to_utc_date(col("second")).alias("day"))
        .distinct()
        .select(
            "day",
            least(datediff(lead("day").over(user_window), "day"), lit(max_days)).alias(
                "stands_for"
            ),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "stands_for", "is_first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
    )
    user_count = col("count")
    days_since_active = col("age")
    return (
        interval_days.groupBy(date_add("day", "age").alias("action_date"))
        .agg(
            *(
                total(user_count, days_since_active < days).alias(f"users_{days}d")
                for days in ROLLING_DAYS
            ),
            total(user_count, (days_since_active == 0) & col("is_first")).alias(
                "new_users"
            ),
        )
        .filter(col("users_1d") > 0)
    )


def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each user's behaviour: recency, frequency, actions by kind and most clicked category."""
    return build_activity_profiles(read_actions(spark, source))


def user_visits_by_idle_gap(
    spark: SparkSession, source: str, idle_seconds: int = 1800
) -> DataFrame:
    """Rebuild visits from each user's inactivity gaps to cross-check client-provided session IDs."""
    return sessionize_by_idle_gap(read_actions(spark, source), idle_seconds)


def user_weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report weekly retention rates for cohorts of users grouped by their first active week."""
    return compute_weekly_retention(read_actions(spark, source))


def active_users_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Report exact 1-day, 7-day and 28-day active users, and new users, for every day with activity."""
    return count_rolling_active_users(read_actions(spark, source))
