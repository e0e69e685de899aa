"""Trending search keyword detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    size,
    unix_date,
)

from clickloom.functions.times import to_utc_date
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import top_k
from clickloom.plans.actions import session_actions
from clickloom.plans.products.searches import filter_searches
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

USUAL_DAYS, MIN_USUAL_DAYS = 7, 3

# If the week's peak volume exceeds a day's by more than this factor, assume that day only has clock-skewed events.
MAX_DAY_RATIO = 10


def compute_keyword_surges(actions: DataFrame) -> DataFrame:
    """Compute the session count, the previous week's daily mean and a ``surge`` score per day and keyword.

    The baseline mean is taken over the days the log covers; dates with fewer than ``MIN_USUAL_DAYS`` baseline days are
    excluded. The score is the excess over the baseline in Poisson standard deviations. Counting sessions rather than
    searches prevents a single bot from creating a trend.
    """
    daily_counts = materialize(
        session_actions(filter_searches(actions))
        .groupBy(to_utc_date(col("second")).alias("search_date"), "keyword")
        .agg(count_distinct("session_id").alias("session_count"))
    )
    baseline_window = Window.orderBy(unix_date("search_date")).rangeBetween(
        -USUAL_DAYS, -1
    )
    daily_volumes = daily_counts.groupBy("search_date").agg(
        F.sum("session_count").alias("volume")
    )
    daily_volumes = daily_volumes.withColumn(
        "earlier", collect_list("volume").over(baseline_window)
    )
    peak_volume = greatest("volume", array_max("earlier"))
    covered_days = size(
        F.filter("earlier", lambda volume: volume * MAX_DAY_RATIO >= peak_volume)
    )
    baseline_coverage = daily_volumes.select(
        "search_date", covered_days.alias("days")
    ).filter(col("days") >= MIN_USUAL_DAYS)

    baseline_total = coalesce(
        F.sum("session_count").over(baseline_window.partitionBy("keyword")), lit(0)
    )
    with_baseline = join_summary(
        daily_counts.withColumn("earlier", baseline_total),
        baseline_coverage,
        "search_date",
    )
    with_baseline = with_baseline.select(
        *daily_counts.columns, (col("earlier") / col("days")).alias("usual_count")
    )
    return with_baseline.withColumn(
        "surge", expr("(session_count - usual_count) / sqrt(usual_count + 1)")
    )


def trending_keywords(
    spark: SparkSession, source: str, limit: int = 10, min_sessions: int = 3
) -> DataFrame:
    """Report each day's top keywords by surge over the previous week's baseline."""
    surges = compute_keyword_surges(read_actions(spark, source))
    trending = surges.filter(
        (col("surge") > 0) & (col("session_count") >= min_sessions)
    )
    return top_k(
        trending, ["search_date"], [desc("surge"), "keyword"], limit, "trend_rank"
    )
