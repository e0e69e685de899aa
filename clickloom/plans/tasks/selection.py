"""Select the sessions that match a single task's criteria."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, lit

from clickloom.operators.joins import join_summary
from clickloom.plans.actions import session_actions
from clickloom.plans.sessions.rollup import compute_session_metrics, start_and_end_times
from clickloom.plans.tasks.criteria import (
    ACTION_CRITERIA,
    build_action_predicate,
    has_search_keyword,
    build_profile_predicates,
    build_task_array,
)
from clickloom.plans.tasks.parameters import Task
from clickloom.sources.tables import read_actions, read_users


def filter_task_actions(actions: DataFrame, task: Task) -> DataFrame:
    """Return the valid session actions within the task's date range."""
    return session_actions(actions.filter(task.covers_date()))


def flag_sessions(
    timed_actions: DataFrame, task: Task, within: Sequence[str] = ()
) -> DataFrame:
    """Compute session metrics with a ``wanted`` flag for sessions matching the task's keyword and category criteria.

    Criteria are evaluated per action and aggregated into the flag, which avoids collecting per-session lists.
    """
    flags = [
        bool_or(build_action_predicate(task, criterion))
        for criterion in ACTION_CRITERIA
        if task.is_active(criterion)
    ]
    if task.is_active("keywords"):
        flags.append(bool_or(has_search_keyword()))
    return compute_session_metrics(
        timed_actions, reduce(and_, flags, lit(True)).alias("wanted"), within=within
    )


def count_matching_profiles(users: DataFrame, task: Task) -> DataFrame:
    """Count the profile rows matching the task's criteria per ``user_id``, as ``match_count``."""
    matching_profiles = users.withColumn("task", build_task_array([task])[0]).filter(
        reduce(and_, build_profile_predicates().values())
    )
    return matching_profiles.groupBy("user_id").agg(count("*").alias("match_count"))


def select_sessions(actions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """Return one row per session matching the task, with its metrics and ``match_count``."""
    matching_sessions = (
        flag_sessions(filter_task_actions(actions, task), task)
        .filter("wanted")
        .drop("wanted")
    )
    return join_summary(
        matching_sessions, count_matching_profiles(users, task), "user_id"
    )


def task_sessions(
    spark: SparkSession, source: str, parameters: str | None = None
) -> DataFrame:
    """List the sessions matching the given parameters, to preview criteria before submitting a task."""
    task = Task.parse(spark, parameters=parameters)
    return select_sessions(
        read_actions(spark, source), read_users(spark, source), task
    ).select(
        "session_id",
        "user_id",
        *start_and_end_times(),
        "visit_length",
        "step_length",
        "match_count",
    )
