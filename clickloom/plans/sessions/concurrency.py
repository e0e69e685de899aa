"""Session concurrency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, timestamp_seconds

from clickloom.functions.times import HOUR, period_index
from clickloom.operators.sequences import with_running_sum
from clickloom.plans.sessions.rollup import read_sessions
from clickloom.sources.scratch import materialize


def count_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Count ``started`` and ``open`` sessions for each ``second`` in which a session starts.

    Uses a sweep line: each session emits +1 at its first action and -1 after its last. The running sum of these deltas
    needs only two rows per session, regardless of its duration.
    """
    deltas = (
        sessions.selectExpr("stack(2, start, 1, end + 1, -1) AS (second, change)")
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    return (
        with_running_sum(materialize(deltas), [], ["second"], "change", "open")
        .filter("started > 0")
        .drop("change")
    )


def session_concurrency_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Report hourly session starts and peak concurrency, measured at those starts, for capacity planning."""
    hour = timestamp_seconds(period_index(col("second"), HOUR) * HOUR).alias(
        "hour_start"
    )
    concurrency = count_concurrent_sessions(read_sessions(spark, source))
    return concurrency.groupBy(hour).agg(
        F.sum("started").alias("started_sessions"),
        F.max("open").alias("peak_sessions"),
        timestamp_seconds(min_by("second", struct(-col("open"), "second"))).alias(
            "peak_time"
        ),
    )
