"""User profile history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, unix_micros

from clickloom.functions.times import MICROS
from clickloom.operators.joins import join_summary
from clickloom.operators.sequences import SLICE_WIDTH, with_neighbours
from clickloom.plans.warehouse.profiles import is_valid_change
from clickloom.sources.schemas import TABLE_COLUMNS, USER_CHANGES, USERS
from clickloom.sources.tables import read_table, read_users


def build_profile_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build profile versions with validity intervals ``[valid_from, valid_to)``, where null means unbounded.

    Base rows are valid until the user's first valid change. Changes with the same user and timestamp are deduplicated
    by highest ``change_id``. A delete closes the current version without opening a new one.
    """
    latest_change = max_by(struct(*changes.columns), "change_id").alias("change")
    deduped_changes = (
        changes.filter(is_valid_change())
        .groupBy("user_id", unix_micros("changed_at").alias("micros"))
        .agg(latest_change)
        .select("micros", "change.*")
    )
    lead_spec = {"valid_to": ("changed_at", 1)}
    change_versions = (
        with_neighbours(
            deduped_changes, ["user_id"], ["micros"], lead_spec, SLICE_WIDTH * MICROS
        )
        .filter(col("change_kind") != "delete")
        .selectExpr(
            *TABLE_COLUMNS[USERS], "change_id", "changed_at AS valid_from", "valid_to"
        )
    )
    first_changes = (
        changes.filter(is_valid_change())
        .groupBy("user_id")
        .agg(F.min("changed_at").alias("valid_to"))
    )
    base_versions = join_summary(users.distinct(), first_changes, "user_id", "left")
    return change_versions.unionByName(base_versions, allowMissingColumns=True)


def user_profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a history table from the profiles and their change log for point-in-time joins."""
    return build_profile_history(
        read_users(spark, source), read_table(spark, source, USER_CHANGES)
    )
