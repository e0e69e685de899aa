"""Session filter criteria for tasks: four on the user's profile and two on the session's actions."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from clickloom.functions.text import MISSING_ID, has_any_token
from clickloom.plans.tasks.parameters import Task

# SQL predicates that compare a profile row with the `task` struct column. A value of -1 means "missing".
_PROFILE_PREDICATES = {
    "age": "age >= task.age[0] AND age <= task.age[1]",
    "professionals": "professional != '-1' AND arrays_overlap(split(professional, ','), task.professionals)",
    "cities": "city != '-1' AND arrays_overlap(split(city, ','), task.cities)",
    "sex": "sex = task.sex",
}
_TASK_SCHEMA = (
    "number int, taskid string, start_date string, end_date string, age array<int>, professionals array<string>,"
    " cities array<string>, sex string, keywords array<string>, category_ids array<string>"
)

PROFILE_CRITERIA = tuple(_PROFILE_PREDICATES)
ACTION_CRITERIA = ("keywords", "category_ids")
CRITERIA = PROFILE_CRITERIA + ACTION_CRITERIA


def build_task_array(tasks: Sequence[Task]) -> Column:
    """Build a constant array of task structs, numbered from 0. Task values are never interpolated into SQL."""
    records = [{"number": index, **asdict(task)} for index, task in enumerate(tasks)]
    return from_json(lit(json.dumps(records)), f"array<struct<{_TASK_SCHEMA}>>")


def build_profile_predicates() -> dict[str, Column]:
    """Build a predicate for each profile criterion in the ``task`` struct column. Null means no match."""
    return {
        criterion: expr(f"task.{criterion} IS NULL OR {cond}")
        for criterion, cond in _PROFILE_PREDICATES.items()
    }


def with_profile_bitmasks(users: DataFrame, tasks: Column) -> DataFrame:
    """Return each profile row's ``user_id`` with one bitmask of matching tasks per profile criterion."""
    bitmask_exprs = (
        f"aggregate(tasks, 0L, (bits, task) -> bits | if(task.{name} IS NULL OR {cond}, shiftleft(1L, task.number), 0))"
        f" AS {name}"
        for name, cond in _PROFILE_PREDICATES.items()
    )
    return users.withColumn("tasks", tasks).selectExpr("user_id", *bitmask_exprs)


def build_action_predicate(task: Task, criterion: str) -> Column:
    """Build a predicate matching an action's search keyword or clicked category to the task. Null means no match."""
    if criterion == "keywords":
        return has_any_token(col("search_keyword"), task.keywords)
    # Tokens follow string comparison semantics, so "023" matches no category.
    ids = [
        int(token)
        for token in task.category_ids
        if re.fullmatch("0|-?[1-9][0-9]{0,18}", token)
    ]
    return col("click_category_id").isin(
        [value for value in ids if value != MISSING_ID and -(2**63) <= value < 2**63]
    )


def has_search_keyword() -> Column:
    """Check whether an action has a non-empty search keyword other than ``-1``.

    A session needs at least one to pass a keyword criterion, because a keyword list of just ``-1`` means "missing".
    """
    return ~col("search_keyword").isin("", str(MISSING_ID))
