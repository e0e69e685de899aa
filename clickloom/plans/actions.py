"""Validation, filtering and classification of raw actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clickloom.functions.text import MISSING_ID, is_not_empty
from clickloom.functions.times import is_valid_time, parse_time
from clickloom.operators.parsing import with_parsed


def has_session() -> Column:
    """Check whether the action has a non-empty session id."""
    return is_not_empty(col("session_id"))


def has_time() -> Column:
    """Check whether the action has a parseable timestamp."""
    return is_valid_time(col("action_time"))


def has_id(column: str) -> Column:
    """Check that an id column is neither null nor the -1 sentinel. The result is never null."""
    return col(column).isNotNull() & (col(column) != MISSING_ID)


def action_kinds() -> dict[str, Column]:
    """Return a predicate for each action type, in purchase funnel order. An action may match several."""
    return {
        "search": is_not_empty(col("search_keyword")),
        "click": has_id("click_product_id"),
        "order": is_not_empty(col("order_product_ids")),
        "pay": is_not_empty(col("pay_product_ids")),
    }


def timed_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a valid timestamp, adding the parsed value as ``second``."""
    return with_parsed(actions, "second", parse_time(col("action_time")))


def session_actions(actions: DataFrame) -> DataFrame:
    """Return the :func:`timed_actions` that have a session id."""
    return timed_actions(actions.filter(has_session()))


def user_actions(actions: DataFrame) -> DataFrame:
    """Return the :func:`timed_actions` of logged-in users."""
    return timed_actions(actions.filter(has_id("user_id")))
