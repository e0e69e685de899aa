"""Click fraud scoring, to detect users who stay under the blacklist threshold."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from clickloom.functions.messages import CLICK_FIELDS
from clickloom.functions.times import MILLIS, MINUTE
from clickloom.operators.sequences import SLICE_WIDTH, with_neighbours
from clickloom.plans.actions import action_kinds, has_id
from clickloom.plans.ads.clicks import BLACKLIST_CLICK_THRESHOLD, read_clicks
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

# A click within this many milliseconds of the previous click on the same ad counts as a quick repeat.
QUICK_REPEAT_MS = MINUTE * MILLIS

# Each signal is scaled by the distance from its median to its 90th percentile, with this value as the lower bound.
MIN_SPREAD = 0.25

# The total evidence that maps to a score of 0.5.
LOGISTIC_MIDPOINT = 6.0


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Deduplicate resent clicks and compute each user's ad click volume, concentration, speed and regularity."""
    deduplicated = clicks.select(*CLICK_FIELDS, "click_date").distinct()
    order_cols = ["click_ms", "province_id", "city_id"]
    lags = {"last_ms": ("click_ms", -1), "last_but_one_ms": ("click_ms", -2)}
    with_lags = with_neighbours(
        deduplicated, ["user_id", "ad_id"], order_cols, lags, SLICE_WIDTH * MILLIS
    )
    gap = col("click_ms") - col("last_ms")
    previous_gap = col("last_ms") - col("last_but_one_ms")
    per_ad_and_day = with_lags.groupBy("user_id", "ad_id", "click_date").agg(
        count("*").alias("clicks"),
        count_if(gap <= QUICK_REPEAT_MS).alias("quick"),
        count_if(10 * F.abs(gap - previous_gap) <= gap).alias("even"),
    )
    return per_ad_and_day.groupBy("user_id").agg(
        F.sum("clicks").alias("click_count"),
        F.max("clicks").alias("max_daily_clicks"),
        F.sum("quick").alias("quick_repeats"),
        F.sum("even").alias("even_repeats"),
    )


def fraud_scores(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Return features, a ``fraud_score`` from 0 to 1 and the top contributing signal for each user with ad clicks.

    There are no fraud labels, so the score measures how far a user deviates from other users in the suspicious
    direction of each signal. Using medians and percentiles keeps the baseline robust to fraudulent outliers.
    """
    shop_activity = (
        actions.filter(has_id("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("shop_actions"),
            count_if(action_kinds()["pay"]).alias("payments"),
        )
    )
    users = materialize(
        build_click_features(clicks).join(shop_activity, "user_id", "left").fillna(0)
    )
    signals = _fraud_signals()
    baselines = users.agg(
        *(percentile_approx(signal, [0.5, 0.9]) for signal in signals.values())
    ).first()
    excess = {}
    for (name, signal), percentiles in zip(signals.items(), baselines, strict=True):
        median, p90 = percentiles or (0.0, 0.0)
        excess[name] = greatest(
            (signal - median) / max(p90 - median, MIN_SPREAD), lit(0.0)
        )
    evidence = reduce(add, excess.values())
    top_signal = greatest(
        *(
            struct(excess[name].alias("excess"), lit(name).alias("name"))
            for name in excess
        )
    )
    return users.withColumns(
        {
            "blacklisted": col("max_daily_clicks") >= BLACKLIST_CLICK_THRESHOLD,
            "fraud_score": evidence / (evidence + LOGISTIC_MIDPOINT),
            "main_signal": when(evidence > 0, top_signal["name"]),
        }
    )


def ad_click_fraud_score(spark: SparkSession, source: str) -> DataFrame:
    """Score every user with ad clicks for fraud, based on click patterns and low shop engagement."""
    return fraud_scores(read_clicks(spark, source), read_actions(spark, source))


def _fraud_signals() -> dict[str, Column]:
    """Return the log-scaled fraud signals by name. Higher values are more suspicious."""
    engagement = col("shop_actions") + 10 * col("payments") + 10
    return {
        "one_ad_in_a_day": log("max_daily_clicks"),
        "quick_repeats": log1p("quick_repeats"),
        "even_rhythm": log1p("even_repeats"),
        "clicks_without_shopping": log1p(col("click_count") / engagement),
    }
