"""Session counts and length distributions by time period and user segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lag,
    lit,
    struct,
    when,
)

from clickloom.functions.buckets import age_band
from clickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    date_key,
    to_utc_date,
    format_time,
    hour_key,
    minute_key,
    period_index,
)
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import percentiles
from clickloom.plans.actions import session_actions
from clickloom.plans.sessions.rollup import compute_session_metrics, read_sessions
from clickloom.sources.tables import read_actions, read_users

PERCENTILES = (50, 90, 99)

# Maps each traffic report grain to its length in seconds and its time key function.
_GRAINS = {
    "day": (DAY, date_key),
    "hour": (HOUR, hour_key),
    "minute": (MINUTE, minute_key),
}


def aggregate_traffic(actions: DataFrame) -> DataFrame:
    """Return action counts, distinct session counts and first and last action times per ``grain`` and ``time_key``.

    A session is counted only in its first active minute of each period. This makes distinct counts additive, so hours
    and days can be rolled up from minutes. Each window partition holds at most one day of a session's minutes.
    """
    timed_actions = session_actions(actions).withColumn(
        "minute", period_index(col("second"), MINUTE)
    )
    start = col("start")
    prev_start = lag(start).over(
        Window.partitionBy("session_id", period_index(start, DAY)).orderBy(start)
    )
    is_first_in_period = {
        grain: ~period_index(col("earlier"), length).eqNullSafe(
            period_index(start, length)
        )
        for grain, (length, _) in _GRAINS.items()
    }
    base_aggs = [
        F.sum("step_length").alias("step_length"),
        F.min(start).alias("start"),
        F.max("end").alias("end"),
    ]
    per_minute = (
        compute_session_metrics(timed_actions, within=["minute"])
        .withColumn("earlier", prev_start)
        .groupBy("minute")
        .agg(
            *base_aggs,
            *(
                count_if(cond).alias(f"new_in_{grain}")
                for grain, cond in is_first_in_period.items()
            ),
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            key_fn(start).alias("time_key"),
            col(f"new_in_{grain}").alias("new"),
        )
        for grain, (_, key_fn) in _GRAINS.items()
    ]
    return (
        per_minute.select("*", inline(array(*periods)))
        .groupBy("grain", "time_key")
        .agg(
            F.sum("step_length").alias("action_count"),
            F.sum("new").alias("session_count"),
            format_time(F.min(start)).alias("first_time"),
            format_time(F.max("end")).alias("last_time"),
        )
    )


def compute_length_percentiles(sessions: DataFrame) -> DataFrame:
    """Return the session count and exact visit and step length percentiles per ``start_date``.

    Lengths are integers, so sessions are pre-aggregated into a daily histogram and only the histogram is sorted.
    """
    histogram = (
        sessions.select(
            to_utc_date(col("start")).alias("start_date"), "visit_length", "step_length"
        )
        .unpivot("start_date", ["visit_length", "step_length"], "measure", "length")
        .groupBy("start_date", "measure", "length")
        .count()
    )
    percentile_cols = [
        F.max(when(col("measure") == f"{measure}_length", col(f"p{percent}"))).alias(
            f"{measure}_p{percent}"
        )
        for measure in ("visit", "step")
        for percent in PERCENTILES
    ]
    per_measure = percentiles(
        histogram, ["start_date", "measure"], "length", PERCENTILES
    )
    return per_measure.groupBy("start_date").agg(
        F.max("count").alias("session_count"), *percentile_cols
    )


def build_segment_cube(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of session counts, user counts and mean lengths over age band, sex and city.

    Sessions are pre-aggregated per user, so the join and the cube's eight grouping sets run on user-level rows.
    """
    per_user = sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        F.sum("visit_length").alias("seconds"),
        F.sum("step_length").alias("steps"),
    )
    dimensions = {
        "age_band": age_band(),
        "sex": coalesce("sex", lit("")),
        "city": coalesce("city", lit("")),
    }
    profiles = users.withColumns(dimensions).groupBy("user_id", *dimensions).count()
    session_count = F.sum(col("sessions") * col("count"))
    profile_count = col("count").cast("double")
    cube = (
        join_summary(profiles, per_user, "user_id")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            session_count.alias("session_count"),
            count_distinct("user_id").alias("user_count"),
            (F.sum(col("seconds") * profile_count) / session_count).alias(
                "mean_visit_length"
            ),
            (F.sum(col("steps") * profile_count) / session_count).alias(
                "mean_step_length"
            ),
        )
    )
    return cube.fillna("*", list(dimensions)).select(
        "total_mask",
        *dimensions,
        "session_count",
        "user_count",
        "mean_visit_length",
        "mean_step_length",
    )


def traffic_by_time_key(spark: SparkSession, source: str) -> DataFrame:
    """Count actions and distinct sessions per day, hour and minute, keyed by the time strings used in reports."""
    return aggregate_traffic(read_actions(spark, source))


def session_length_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact daily p50, p90 and p99 of visit length and step length using the nearest-rank method."""
    return compute_length_percentiles(read_sessions(spark, source))


def session_segment_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report session counts and mean lengths by age band, sex and city, with all subtotals.

    Rolled-up dimensions show ``*`` and set a bit in ``total_mask``: 4 for age band, 2 for sex and 1 for city.
    """
    return build_segment_cube(read_sessions(spark, source), read_users(spark, source))
