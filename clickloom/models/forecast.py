"""One-week forecast of hourly active sessions per city."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)

from clickloom.functions.numbers import total
from clickloom.functions.times import HOUR, period_index, day_start_seconds
from clickloom.plans.actions import session_actions
from clickloom.sources.schemas import CITIES
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions, read_table

HOURS_PER_WEEK = 168

# Smoothing strength: at this many sessions in an hour of the day, the city and global profiles have equal weight.
PRIOR_SESSIONS = 60.0
TREND_DAMPING = 0.8

# Days below this fraction of typical daily traffic may contain only events misdated by clock skew.
BUSY_DAY_RATIO = 0.25


def hourly_session_forecast(
    spark: SparkSession,
    source: str,
    first_day: str = "2019-11-04",
    half_life_days: float = 42.0,
) -> DataFrame:
    """Return actual and forecast sessions for every city and hour of the week starting on ``first_day``.

    Hourly counts per city are too noisy to reuse directly. Daily totals are forecast from the weekday and trend, then
    allocated by city and hour of day. The more traffic a city has, the more weight its own hourly profile gets. All
    history is used, with a weight that halves every ``half_life_days``.
    """
    origin = day_start_seconds(first_day)
    cities = read_table(spark, source, CITIES).select("city_id")
    traffic = materialize(
        session_actions(read_actions(spark, source))
        .withColumn("hour", period_index(col("second") - origin, HOUR))
        .filter(col("hour") < HOURS_PER_WEEK)
        .groupBy("city_id", "hour")
        .agg(count_distinct("session_id").alias("sessions"))
        .join(cities, "city_id", "left_semi")
    )
    sessions = col("sessions")
    is_past = col("hour") < 0
    day = period_index(col("hour"), 24)
    history = covered_days(
        dict(traffic.filter(is_past).groupBy(day).sum("sessions").collect())
    )

    weight = F.pow(
        0.5, greatest(max(history, default=0) - day, lit(0)) / half_life_days
    )
    slot_totals = traffic.groupBy(
        "city_id", pmod("hour", lit(HOURS_PER_WEEK)).alias("slot")
    ).agg(
        total(sessions * weight, is_past).alias("past"),
        total(sessions, ~is_past).alias("actual_sessions"),
    )
    all_slots = cities.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1).cast("bigint")))
    )
    grid = all_slots.join(slot_totals, ["city_id", "slot"], "left").fillna(0)
    day_total = lit(forecast_next_week_totals(history, half_life_days))[
        period_index(col("slot"), 24)
    ]
    return grid.select(
        "city_id",
        timestamp_seconds(origin + col("slot") * HOUR).alias("hour_start"),
        "actual_sessions",
        (
            day_total * _share_of_day(slot_totals.agg(F.sum("past")).first()[0] or 1)
        ).alias("forecast_sessions"),
    )


def covered_days(daily_totals: Mapping[int, int]) -> dict[int, int]:
    """Return totals for the days the log covers: busy days, plus days between two busy days at most a week apart."""
    if not daily_totals:
        return {}
    typical_total = _weighted_median(
        list(daily_totals.values()), list(daily_totals.values())
    )
    busy_days = sorted(
        day
        for day, sessions in daily_totals.items()
        if sessions >= BUSY_DAY_RATIO * typical_total
    )
    gap_days = (
        day
        for start, end in pairwise(busy_days)
        if end - start <= 7
        for day in range(start, end)
    )
    return {day: daily_totals.get(day, 0) for day in sorted({*busy_days, *gap_days})}


def forecast_next_week_totals(
    history: Mapping[int, int], half_life_days: float
) -> list[float]:
    """Forecast the totals for days 0 to 6 as each weekday's weighted historical mean, adjusted by a damped trend.

    The trend is the median week-over-week growth, which is robust to outlier days. It is extrapolated at most one week
    past the end of the history. A weekday missing from the history falls back to the overall mean.
    """
    if not history:
        return [0.0] * 7
    days, totals = np.array(list(history.items())).T
    weights = 0.5 ** np.minimum((days.max() - days) / half_life_days, 1000)
    previous_week = np.array([history.get(day - 7, 0) for day in days])
    is_valid = (totals > 0) & (previous_week > 0)
    growth = (
        _weighted_median(
            totals[is_valid] / previous_week[is_valid] - 1, weights[is_valid]
        )
        if is_valid.any()
        else 0
    )

    forecasts = []
    for weekday in range(7):
        weekday_weights = (
            weights * (days % 7 == weekday) if np.any(days % 7 == weekday) else weights
        )
        weeks_ahead = np.average((days.max() - days) // 7 + 1, weights=weekday_weights)
        forecasts.append(
            float(
                np.average(totals, weights=weekday_weights)
                * max(0, 1 + TREND_DAMPING * growth * weeks_ahead)
            )
        )
    return forecasts


def _weighted_median(values: Sequence[float], weights: Sequence[float]) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _share_of_day(history_total: float) -> Column:
    hour_of_day = col("slot") % 24

    def sum_history_by(*partition_cols: Column | str) -> Column:
        return F.sum("past").over(Window.partitionBy(*partition_cols))

    expected = sum_history_by("city_id") * (sum_history_by(hour_of_day) / history_total)
    return (
        expected
        / history_total
        * (sum_history_by("city_id", hour_of_day) + PRIOR_SESSIONS)
        / (expected + PRIOR_SESSIONS)
    )
