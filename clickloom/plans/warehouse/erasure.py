"""Erasure of deleted users' IDs and search keywords from the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, when

from clickloom.functions.text import MISSING_ID
from clickloom.operators.joins import with_membership_flag
from clickloom.plans.actions import action_kinds, has_id, has_session
from clickloom.plans.warehouse.profiles import deciding_changes
from clickloom.sources.schemas import ACTIONS, USER_CHANGES
from clickloom.sources.scratch import materialize, resolve_output_folder
from clickloom.sources.tables import read_actions, read_table
from clickloom.sources.versioned import VersionedTable


def find_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest valid change is a delete."""
    return (
        deciding_changes(changes)
        .filter(has_id("user_id") & (col("change_kind") == "delete"))
        .select("user_id")
    )


def flag_actions_for_erasure(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Flag the given users' actions as ``own`` and their logged-out searches as ``guest_search``.

    A guest search is attributed to these users if any of them has an earlier or later action in the same session.
    """
    flagged = with_membership_flag(actions, users, "own")
    is_guest_search = ~has_id("user_id") & action_kinds()["search"]
    sessions = flagged.filter(has_session() & (col("own") | is_guest_search)).groupBy(
        "session_id"
    )
    shared_sessions = sessions.agg(
        (bool_or("own") & bool_or(is_guest_search)).alias("shared")
    ).filter("shared")
    flagged = with_membership_flag(
        flagged, materialize(shared_sessions.select("session_id")), "shared"
    )
    return flagged.withColumn("guest_search", col("shared") & is_guest_search)


def deleted_user_erasure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the actions to ``output`` without deleted users' IDs and search keywords; return erasure counts per date.

    Their actions are retained as guest actions to preserve traffic metrics. An output that already contains actions is
    rejected because its earlier versions would remain readable. Erasure is complete only once the new table has
    replaced the source.
    """
    target = VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'erased')}/{ACTIONS}"
    )
    if target.latest_version() is not None:
        raise ValueError(
            f"{target.path} holds earlier versions of the actions; erase into a new folder"
        )
    actions = read_actions(spark, source)
    users = materialize(find_deleted_users(read_table(spark, source, USER_CHANGES)))
    flagged = flag_actions_for_erasure(actions, users)
    is_deleted = col("own")
    redact = col("own") | col("guest_search")
    user_id = when(is_deleted, MISSING_ID).otherwise(col("user_id"))
    keyword = when(~redact, col("search_keyword"))
    target.replace(
        flagged.withColumns({"user_id": user_id, "search_keyword": keyword}).select(
            *actions.columns
        )
    )
    return (
        flagged.filter(redact)
        .groupBy("date")
        .agg(
            count_distinct(when(is_deleted, col("user_id"))).alias("user_count"),
            count_if(is_deleted).alias("action_count"),
            count_if(action_kinds()["search"]).alias("search_count"),
        )
    )
