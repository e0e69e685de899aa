"""Anomaly detection for the hourly conversion rate of each page flow step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from clickloom.functions.times import HOUR, period_index
from clickloom.plans.pages.flow import CHECKOUT_FLOW, flow_counts
from clickloom.plans.pages.moves import link_steps, page_moves, read_steps

BASELINE_HOURS = 14 * 24
MIN_BASELINE_HOURS = 24

# An hour can raise an alert only if its expected hits and expected misses both reach this count.
MIN_EXPECTED = 3


def score_hours(hourly_counts: DataFrame, threshold: float) -> DataFrame:
    """Compute the z-score of each step's hourly hits against a trailing two-week baseline.

    Views within a session are not independent, so hourly counts are overdispersed relative to a binomial model.
    Pearson's dispersion is estimated over the same window and inflates the variance. ``alert`` is ``drop``, ``spike``
    or null.
    """
    baseline = (
        Window.partitionBy("from_page", "to_page")
        .orderBy("hour")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    views = col("view_count").cast("double")
    hits = col("hit_count").cast("double")
    past_hours = count("*").over(baseline)
    past_views = F.sum(views).over(baseline)
    past_hits = F.sum(hits).over(baseline)
    rate = (past_hits + 0.5) / (past_views + 1)
    squared_residuals = (
        F.sum(hits * hits / views).over(baseline)
        - 2 * rate * past_hits
        + rate * rate * past_views
    )
    variance_per_view = greatest(
        try_divide(squared_residuals, past_hours - 1), rate * (1 - rate)
    )
    scored = hourly_counts.select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "from_page",
        "to_page",
        "view_count",
        "hit_count",
        (hits / views).alias("conversion_rate"),
        rate.alias("expected_rate"),
        when(
            past_hours >= MIN_BASELINE_HOURS,
            (hits - rate * views) / sqrt(variance_per_view * views),
        ).alias("z_score"),
    )
    has_enough_views = (
        views * least("expected_rate", 1 - col("expected_rate")) >= MIN_EXPECTED
    )
    z_score = when(has_enough_views, col("z_score"))
    return scored.withColumn(
        "alert", when(z_score <= -threshold, "drop").when(z_score >= threshold, "spike")
    )


def conversion_anomaly_alerts(
    spark: SparkSession,
    source: str,
    flow: Sequence[int] = CHECKOUT_FLOW,
    threshold: float = 3.5,
) -> DataFrame:
    """Return the conversion rate, the baseline rate and any alert for each hour and flow step."""
    transitions = page_moves(link_steps(read_steps(spark, source)))
    return score_hours(
        flow_counts(transitions, flow, period_index(col("second"), HOUR).alias("hour")),
        threshold,
    )
