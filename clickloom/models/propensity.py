"""Payment propensity: predict at the start of a session whether it will include a payment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from clickloom.functions.text import MISSING_ID
from clickloom.functions.times import day_start_seconds
from clickloom.models import DEFAULT_CUTOFF
from clickloom.operators.joins import join_summary
from clickloom.plans.actions import action_kinds, has_id, session_actions
from clickloom.plans.sessions.rollup import session_user
from clickloom.sources.files import ManagedFolder
from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import materialize, resolve_output_folder
from clickloom.sources.tables import read_actions, read_users
from clickloom.sources.versioned import VersionedTable

HASHED_FEATURES = 2**12

# FeatureHasher treats string and boolean features as categorical and ignores nulls.
_FEATURES = {
    "entry_page": "string(page_id)",
    "opens_with_search": "searches",
    "opens_with_click": "clicks",
    "logged_in": f"user_id != {MISSING_ID}",
    "stated_sex": "lower(sex)",
    "centred_age": "(age - 35) / 15",
    "paid_before": "log1p(paid_sessions)",
    "unpaid_before": "log1p(unpaid_sessions)",
}


def build_first_action_features(actions: DataFrame) -> DataFrame:
    """Return each session's user, ``paid`` label and first-action features, excluding order and payment details."""
    kinds = action_kinds()
    action_features = struct(
        "second",
        "page_id",
        kinds["search"].alias("searches"),
        kinds["click"].alias("clicks"),
    )
    return (
        session_actions(actions)
        .groupBy("session_id")
        .agg(
            session_user(),
            F.max(kinds["pay"].cast("int")).alias("paid"),
            F.min(action_features).alias("opening"),
        )
        .select("session_id", "user_id", "paid", "opening.*")
    )


@dataclass(frozen=True)
class PaymentModel:
    """Logistic regression on a session's first action and the user's profile and training-period payment history."""

    regression: LogisticRegressionModel
    history: DataFrame

    @classmethod
    def train(cls, sessions: DataFrame, users: DataFrame) -> PaymentModel:
        """Fit the model, excluding each training session from its own user's history to prevent target leakage."""
        history = materialize(
            sessions.filter(has_id("user_id"))
            .groupBy("user_id")
            .agg(
                F.sum("paid").alias("paid_sessions"),
                F.sum(1 - col("paid")).alias("unpaid_sessions"),
            )
        )
        # Aggregate sessions with the same features and label into weighted examples, per user and then across users.
        # This reduces join skew from hot users and avoids scanning all sessions on every training iteration.
        session_counts = sessions.groupBy(
            "user_id", "paid", "page_id", "searches", "clicks"
        ).count()
        examples = _with_user_features(session_counts, history, users).withColumns(
            {
                "paid_sessions": col("paid_sessions") - col("paid"),
                "unpaid_sessions": col("unpaid_sessions") - (1 - col("paid")),
            }
        )
        features = examples.withColumns(_feature_columns())
        weighted = materialize(
            features.groupBy(*_FEATURES, "paid").agg(F.sum("count").alias("count"))
        )
        # Add one all-null example per class so the fit is defined when the data is empty or has only one class.
        prior = create_small_df(
            sessions.sparkSession, [(0, 1), (1, 1)], "paid int, count bigint"
        )
        estimator = LogisticRegression(
            labelCol="paid",
            weightCol="count",
            regParam=0.002,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        return cls(
            estimator.fit(
                _hash_features(weighted.unionByName(prior, allowMissingColumns=True))
            ),
            history,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PaymentModel:
        """Load the most recently saved model from ``folder``."""
        location = f"{folder}/{_current_model_table(spark, folder).read().first().name}"
        return cls(
            LogisticRegressionModel.load(f"{location}/regression"),
            spark.read.parquet(f"{location}/history"),
        )

    def save(self, folder: str) -> None:
        """Save the model alongside earlier versions, and mark it as current once the write is complete."""
        spark = self.history.sparkSession
        location = ManagedFolder(spark, folder, "payment_model")
        self.regression.save(f"{location.path}/regression")
        self.history.write.parquet(f"{location.path}/history")
        _current_model_table(spark, folder).replace(
            create_small_df(spark, [(location.name,)], "name string")
        )

    def score(self, sessions: DataFrame, users: DataFrame) -> DataFrame:
        """Return each session with its predicted payment ``probability``."""
        features = _with_user_features(sessions, self.history, users).withColumns(
            _feature_columns()
        )
        scored = self.regression.transform(_hash_features(features))
        return scored.select(
            "session_id", "paid", vector_to_array("probability")[1].alias("probability")
        )


def session_payment_propensity(
    spark: SparkSession,
    source: str,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict each new session's payment probability as of its first action.

    The model is trained on sessions that start before the cutoff and saved to ``output`` for :meth:`PaymentModel.load`.
    """
    sessions = materialize(build_first_action_features(read_actions(spark, source)))
    users = read_users(spark, source)
    is_training = col("second") < day_start_seconds(cutoff)
    model = PaymentModel.train(sessions.filter(is_training), users)
    model.save(resolve_output_folder(spark, output, "model"))
    return model.score(sessions.filter(~is_training), users)


def _with_user_features(
    sessions: DataFrame, history: DataFrame, users: DataFrame
) -> DataFrame:
    """Add user history, age and sex, merging them first because a skewed key can be split in one join but not two."""
    profiles = users.select(
        "user_id", when(col("age").between(0, 120), col("age")).alias("age"), "sex"
    )
    combined = history.unionByName(profiles, allowMissingColumns=True)
    user_features = combined.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in combined.columns if name != "user_id")
    )
    return join_summary(sessions, user_features, "user_id", "left")


def _feature_columns() -> dict[str, Column]:
    return {name: expr(expression) for name, expression in _FEATURES.items()}


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df)


def _current_model_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/current_payment_model")
