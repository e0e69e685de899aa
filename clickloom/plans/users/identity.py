"""User identity resolution: linked accounts and point-in-time profile lookups for sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from clickloom.functions.times import MICROS
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import join_summary
from clickloom.operators.sequences import SLICE_WIDTH, join_as_of
from clickloom.plans.actions import has_id, has_session
from clickloom.plans.sessions.rollup import read_sessions
from clickloom.plans.warehouse.profiles import is_valid_change
from clickloom.sources.schemas import USER_CHANGES
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions, read_table, read_users


def group_linked_accounts(actions: DataFrame) -> DataFrame:
    """Return each account with the ``group_id`` (minimum user ID) and ``group_size`` of its connected component.

    Accounts that share a session are linked to its minimum user ID, which connects them without generating all pairs.
    """
    logins = materialize(
        actions.filter(has_id("user_id")).select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        logins.filter(has_session())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = join_summary(logins, shared_sessions, "session_id").select(
        "user_id", "first_user"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    non_root_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    accounts = logins.select("user_id").distinct().join(components, "user_id", "left")
    grouped_accounts = accounts.withColumn("group_id", coalesce("group_id", "user_id"))
    return join_summary(grouped_accounts, non_root_counts, "group_id", "left").select(
        "user_id", "group_id", (coalesce("others", lit(0)) + 1).alias("group_size")
    )


def with_profile_at_start(
    sessions: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Look up the user's age and city from the latest change as of session start, falling back to the base profile.

    Base profiles are deduplicated by taking the maximum age, then the maximum city.
    """
    session_starts = materialize(
        sessions.select(
            "session_id", "user_id", (col("start") * MICROS).alias("micros")
        )
    )
    events = changes.filter(is_valid_change()).select(
        "user_id",
        unix_micros("changed_at").alias("micros"),
        "change_id",
        "change_kind",
        "age",
        "city",
    )
    joined = join_as_of(
        session_starts,
        events,
        ["user_id"],
        "micros",
        "change",
        slice_width=SLICE_WIDTH * MICROS,
    )
    base_profiles = users.groupBy("user_id").agg(
        F.max(struct("age", "city")).alias("base")
    )
    source = (
        when(col("change.change_kind") == "delete", "deleted")
        .when(col("change").isNotNull(), "change")
        .when(col("base").isNotNull(), "base")
        .otherwise("none")
    )
    return join_summary(joined, base_profiles, "user_id", "left").select(
        "session_id",
        "user_id",
        timestamp_micros("micros").alias("start_time"),
        source.alias("profile_source"),
        "change.change_id",
        *(
            when(source == "change", col("change")[name])
            .when(source == "base", col("base")[name])
            .alias(name)
            for name in ("age", "city")
        ),
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that share sessions, directly or transitively, to identify households and secondary accounts."""
    return group_linked_accounts(read_actions(spark, source))


def session_profile_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each session with its user's age and city as of session start.

    ``profile_source`` is ``change`` or ``deleted`` if a profile change applies, ``base`` if the base profile is used,
    or ``none`` if the user has no profile.
    """
    changes = read_table(spark, source, USER_CHANGES)
    return with_profile_at_start(
        read_sessions(spark, source), read_users(spark, source), changes
    )
