"""RFM grading of users by recency, activity frequency and payment count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickloom.functions.times import to_utc_date
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import value_tiles
from clickloom.plans.actions import action_kinds, user_actions
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

NUM_GRADES = 5


def compute_rfm_grades(actions: DataFrame) -> DataFrame:
    """Return each user's last active date, active days and payment count, with quintile grades from 1 (lowest) to 5."""
    daily_activity = (
        user_actions(actions)
        .groupBy("user_id", to_utc_date(col("second")).alias("day"))
        .agg(count_if(action_kinds()["pay"]).alias("payments"))
    )
    user_metrics = materialize(
        daily_activity.groupBy("user_id").agg(
            F.max("day").alias("last_date"),
            count("*").alias("active_days"),
            F.sum("payments").alias("pay_count"),
        )
    )
    graded = user_metrics
    for metric, prefix in {
        "last_date": "recency",
        "active_days": "frequency",
        "pay_count": "payment",
    }.items():
        graded = join_summary(
            graded,
            value_tiles(user_metrics, metric, NUM_GRADES, f"{prefix}_grade"),
            metric,
        )
    return graded.select(
        *user_metrics.columns, "recency_grade", "frequency_grade", "payment_grade"
    )


def user_value_grades(spark: SparkSession, source: str) -> DataFrame:
    """Grade each user from 1 to 5 on recency, frequency and payments to build segments such as lapsed buyers."""
    return compute_rfm_grades(read_actions(spark, source))
