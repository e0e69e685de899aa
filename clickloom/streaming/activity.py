"""Streaming versions of the session and category reports, computed from the action stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lit,
    make_interval,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from clickloom.functions.times import to_utc_date, period_index
from clickloom.plans.actions import action_kinds, session_actions, user_actions
from clickloom.plans.products.categories import (
    COUNT_COLUMNS,
    count_daily_category_actions,
    rank_categories,
)
from clickloom.plans.sessions.lengths import as_histograms, length_counts
from clickloom.plans.sessions.rollup import compute_session_metrics
from clickloom.sources.pruning import on_days_of
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import stream_table
from clickloom.streaming.closing import FinalizationJob, FinalizationRule
from clickloom.streaming.runner import StreamJob


def session_histogram_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the visit-length and step-length histograms, moving sessions between buckets as they grow.

    Sessions are partitioned by their start date as of the first batch they appeared in. That date never changes, so
    a session's previous lengths can be looked up without scanning other partitions.
    """
    job = StreamJob(spark, output, interval)
    schema = (
        "first_seen date, session_id string, visit_length bigint, step_length bigint"
    )
    lengths = job.table(
        "session_lengths",
        schema,
        ["first_seen", "session_id"],
        partition_by="first_seen",
    )
    histograms = job.table(
        "session_histograms", "measure string, bucket string, session_count bigint"
    )

    def update_histograms(changed: DataFrame, batch_id: int) -> None:
        partition_filter = on_days_of(changed, "first_seen")
        previous = lengths.read(
            before=batch_id, where=partition_filter, among=changed.select("session_id")
        )
        signed_lengths = changed.withColumn("sign", lit(1)).unionByName(
            previous.withColumn("sign", lit(-1))
        )
        deltas = as_histograms(signed_lengths.agg(*length_counts("sign"))).drop(
            "all_sessions"
        )
        counts = histograms.read(before=batch_id).unionByName(deltas)
        buckets = counts.groupBy("measure", "bucket").agg(
            F.sum("session_count").alias("session_count")
        )
        histograms.replace(buckets, version=batch_id)

    arrival = struct(
        current_timestamp().alias("at"), to_utc_date(col("second")).alias("day")
    )
    actions = session_actions(stream_table(spark, source, ACTIONS)).withColumn(
        "sighting", arrival
    )
    sessions = compute_session_metrics(
        actions, F.min("sighting")["day"].alias("first_seen")
    )
    job.maintain(
        lengths,
        sessions.select(*lengths.key, "visit_length", "step_length"),
        update_histograms,
    )
    return histograms.read()


def top_categories_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily top ten categories by clicks, orders and payments.

    Counts never decrease, so only the previous top ten and the categories changed by the batch need to be ranked.
    Rows are keyed by rank, so a category that falls out of the top ten is overwritten.
    """
    job = StreamJob(spark, output, interval)
    columns = (
        "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
    )
    counts = job.table(
        "daily_category_counts",
        f"action_date date, {columns}",
        ["action_date", "category_id"],
    )
    top_categories = job.table(
        "daily_top_categories",
        f"action_date date, category_rank int, {columns}",
        ["action_date", "category_rank"],
    )

    def update_rankings(changed: DataFrame, batch_id: int) -> None:
        previous_top = top_categories.read(
            before=batch_id, among=changed.select("action_date")
        ).drop("category_rank")
        latest_counts = [F.max(name).alias(name) for name in COUNT_COLUMNS]
        candidates = (
            changed.unionByName(previous_top).groupBy(*counts.key).agg(*latest_counts)
        )
        top_categories.write(
            rank_categories(candidates, ["action_date"]), version=batch_id
        )

    job.maintain(
        counts,
        count_daily_category_actions(stream_table(spark, source, ACTIONS)),
        update_rankings,
    )
    return top_categories.read()


def finished_visits_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    idle_seconds: int = 1800,
    delay: str = "4 days",
    quorum: int = 3,
) -> DataFrame:
    """Append each finished visit with its order and payment counts, to trigger follow-ups such as reminders.

    A visit is finished once event time is ``idle_seconds`` plus ``delay`` past its last action; the default delay
    covers uploads that arrive three days late. Event time advances to a timestamp only when ``quorum`` users have
    acted at or after it and processing time has passed it, so one client's clock skew cannot close any visit. Actions
    that arrive behind the watermark are stored in the ``finished_visits_late`` table.
    """
    kinds = action_kinds()
    aggregates = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    aggregates += [
        F.sum(name).alias(name) for name in ("step_length", "order_count", "pay_count")
    ]
    close_time = unix_seconds("end_time") + idle_seconds

    def aggregate_by_period(actions: DataFrame) -> DataFrame:
        """Aggregate actions per user and period of ``idle_seconds``, within which no gap can end a visit."""
        times = dict.fromkeys(("start_time", "end_time"), timestamp_seconds("second"))
        counts = {"step_length": lit(1)} | {
            f"{kind}_count": kinds[kind].cast("int") for kind in ("order", "pay")
        }
        period_end = (period_index(col("second"), idle_seconds) + 1) * idle_seconds
        return (
            actions.withColumns(times | counts)
            .groupBy("user_id", period_end.alias("until"))
            .agg(*aggregates)
        )

    def merge_into_visits(partials: DataFrame) -> DataFrame:
        gap_duration = make_interval(secs=close_time - unix_seconds("start_time"))
        visits = partials.groupBy(
            "user_id", session_window("start_time", gap_duration).alias("together")
        )
        return (
            visits.agg(*aggregates, F.min("until").alias("until"))
            .drop("together")
            .withColumn("closes", close_time)
        )

    def get_event_time(visits: DataFrame) -> int | None:
        past_visits = visits.filter(col("end_time") <= current_timestamp()).groupBy(
            "user_id"
        )
        latest = (
            past_visits.agg(unix_seconds(F.max("end_time")).alias("last"))
            .orderBy(desc("last"))
            .take(quorum)
        )
        return latest[-1].last if len(latest) == quorum else None

    actions = user_actions(stream_table(spark, source, ACTIONS))
    rule = FinalizationRule(
        "user_id",
        aggregate_by_period,
        merge_into_visits,
        get_event_time,
        deadline=col("second"),
    )
    return FinalizationJob(actions, rule, "finished_visits", output, delay).run(
        interval
    )
