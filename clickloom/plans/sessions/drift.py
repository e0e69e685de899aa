"""Week-over-week drift detection for session length histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, unix_date

from clickloom.functions.times import week_of
from clickloom.plans.sessions.lengths import as_histograms, length_counts
from clickloom.plans.sessions.rollup import read_sessions

# Added to every bucket count to avoid log(0) for empty buckets.
SMOOTHING = 0.5


def compute_weekly_drift(sessions: DataFrame) -> DataFrame:
    """Return the population stability index (PSI) and its top contributing bucket per ``week`` and ``measure``.

    PSI sums ``(share - earlier) * ln(share / earlier)`` over the buckets, where ``earlier`` is the previous week's
    share. Values below 0.1 are commonly considered stable and values above 0.25 a significant shift. A week is omitted
    if the previous week had no sessions.
    """
    weekly_counts = sessions.groupBy(week_of(col("start")).alias("week")).agg(
        *length_counts()
    )
    smoothed_count = col("session_count") + SMOOTHING
    prev_week_window = (
        Window.partitionBy("measure", "bucket")
        .orderBy(unix_date("week"))
        .rangeBetween(-7, -7)
    )
    return (
        as_histograms(weekly_counts)
        .withColumn(
            "share",
            smoothed_count
            / F.sum(smoothed_count).over(Window.partitionBy("week", "measure")),
        )
        .withColumn("earlier", F.max("share").over(prev_week_window))
        .filter(col("earlier").isNotNull())
        .withColumn("drift", expr("(share - earlier) * ln(share / earlier)"))
        .groupBy("week", "measure")
        .agg(
            F.sum("session_count").alias("session_count"),
            F.sum("drift").alias("stability_index"),
            max_by("bucket", struct("drift", "bucket")).alias("most_changed_bucket"),
        )
    )


def session_length_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report week-over-week drift in session length histograms to detect tracking changes."""
    return compute_weekly_drift(read_sessions(spark, source))
