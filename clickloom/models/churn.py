"""Churn prediction: estimate which known users will be inactive during the coming week.

Training features are computed as of one week before the end of the history, and activity in that final week provides
the labels. A logistic regression is fitted on this data and then scores every user on their current features.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, log1p, timestamp_seconds, when

from clickloom.functions.times import DAY, period_index, day_start_seconds
from clickloom.plans.actions import user_actions
from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

HORIZON_DAYS = 7

# Half-lives in days for the short-term and long-term activity features. Exponentially decayed sums use the full history
# but stay comparable between scoring and training, which has one week less data.
RECENT_HALF_LIFE, HABIT_HALF_LIFE = 3, 14

_FEATURES = ("recency", "recent_days", "habitual_days")


def active_days(actions: DataFrame) -> DataFrame:
    """Return one row per logged-in user and active ``day`` (days since the Unix epoch), with its ``last_second``."""
    user_days = user_actions(actions).groupBy(
        "user_id", period_index(col("second"), DAY).alias("day")
    )
    return user_days.agg(F.max("second").alias("last_second"))


def users_as_of(user_days: DataFrame, as_of_day: int) -> DataFrame:
    """Build point-in-time features and a next-week ``churned`` label for users active before ``as_of_day``."""
    is_past = col("day") < as_of_day

    def decay_weight(half_life: int) -> Column:
        return when(is_past, F.pow(0.5, (as_of_day - col("day")) / half_life))

    by_user = user_days.filter(col("day") < as_of_day + HORIZON_DAYS).groupBy("user_id")
    # Rounding lets similar users be aggregated into one weighted example, so training does not scan every user.
    features = by_user.agg(
        timestamp_seconds(F.max(when(is_past, col("last_second")))).alias("last_time"),
        bool_and(is_past).cast("int").alias("churned"),
        F.round(F.max(decay_weight(HORIZON_DAYS)), 2).alias("recency"),
        F.round(log1p(F.sum(decay_weight(RECENT_HALF_LIFE))), 2).alias("recent_days"),
        F.round(log1p(F.sum(decay_weight(HABIT_HALF_LIFE))), 2).alias("habitual_days"),
    )
    return features.filter(col("last_time").isNotNull())


def fit_churn(users: DataFrame) -> LogisticRegressionModel:
    """Fit a churn model on the output of :func:`users_as_of`. With no training rows, the model predicts 0.5."""
    # Add one all-zero example per class so the fit is defined when the training data is empty or has only one class.
    prior = create_small_df(
        users.sparkSession, [(0, 1), (1, 1)], "churned int, count bigint"
    )
    examples = (
        users.groupBy(*_FEATURES, "churned")
        .count()
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0)
    )
    estimator = LogisticRegression(
        labelCol="churned", weightCol="count", regParam=0.001, maxIter=25, tol=1e-5
    )
    return estimator.fit(_assemble_features(materialize(examples)))


def user_churn_risk(
    spark: SparkSession, source: str, cutoff: str = "2019-11-04"
) -> DataFrame:
    """Predict each known user's churn probability for the week starting at the cutoff, for win-back campaigns.

    ``probability`` uses only actions before the cutoff. ``churned`` is that week's observed outcome, for evaluation.
    """
    user_days = materialize(active_days(read_actions(spark, source)))
    cutoff_day = day_start_seconds(cutoff) // DAY
    scored = fit_churn(users_as_of(user_days, cutoff_day - HORIZON_DAYS)).transform(
        _assemble_features(users_as_of(user_days, cutoff_day))
    )
    return scored.select(
        "user_id",
        "last_time",
        "churned",
        vector_to_array("probability")[1].alias("probability"),
    )


def _assemble_features(users: DataFrame) -> DataFrame:
    return users.withColumn("features", array_to_vector(array(*_FEATURES)))
