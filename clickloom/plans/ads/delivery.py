"""Delivery health metrics for ad-click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

from clickloom.functions.messages import CLICK_FIELDS
from clickloom.functions.times import HOUR, MILLIS, period_index
from clickloom.plans.ads.clicks import parse_clicks, parse_messages
from clickloom.sources.schemas import AD_CLICK_LOG
from clickloom.sources.tables import read_table


def compute_hourly_delivery_stats(messages: DataFrame, late_seconds: int) -> DataFrame:
    """Compute total, malformed, late, early and resent message counts and the maximum lag per ``received_hour``.

    The resent count is the hour's clicks minus those first seen in that hour, so duplicates are counted by
    aggregation, without a ranking window.
    """
    hour = timestamp_seconds(
        period_index(unix_seconds("received_at"), HOUR) * HOUR
    ).alias("received_hour")
    lag_ms = unix_millis("received_at") - col("click_ms")
    hourly_stats = (
        parse_messages(messages)
        .groupBy(hour)
        .agg(
            count("*").alias("message_count"),
            count_if(lag_ms.isNull()).alias("malformed_count"),
            count_if(lag_ms > late_seconds * MILLIS).alias("late_count"),
            count_if(lag_ms < 0).alias("early_count"),
            count(lag_ms).alias("clicks"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
    new_clicks = (
        parse_clicks(messages)
        .groupBy(*CLICK_FIELDS)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(hour)
        .agg(count("*").alias("new_clicks"))
    )
    resent_count = expr("clicks - coalesce(new_clicks, 0) AS resent_count")
    return hourly_stats.join(new_clicks, "received_hour", "left").select(
        "received_hour",
        "message_count",
        "malformed_count",
        "late_count",
        "early_count",
        resent_count,
        "max_lag_ms",
    )


def ad_delivery_health(
    spark: SparkSession, source: str, late_seconds: int = HOUR
) -> DataFrame:
    """Report hourly health of the ad-click topic: malformed, late, early and resent messages, and the maximum lag."""
    return compute_hourly_delivery_stats(
        read_table(spark, source, AD_CLICK_LOG), late_seconds
    )
