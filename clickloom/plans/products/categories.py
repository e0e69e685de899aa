"""Clicks, orders and payments per category, and category co-occurrence within sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    unix_date,
)

from clickloom.functions.text import distinct_ids, null_if_missing_id
from clickloom.functions.times import to_utc_date
from clickloom.operators.pairs import (
    count_sets,
    cooccurrence_weights,
    with_item_weights,
)
from clickloom.operators.ranking import top_k
from clickloom.plans.actions import has_id, has_session, timed_actions
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def count_category_actions(
    actions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count click, order and payment actions by ``group_columns`` and category.

    Accepts batch or streaming input. Duplicate ids within a list are counted once.
    """
    ids_by_kind = array(
        array(null_if_missing_id(col("click_category_id"))),
        distinct_ids(col("order_category_ids")),
        distinct_ids(col("pay_category_ids")),
    )
    has_id_list = (
        col("order_category_ids").isNotNull() | col("pay_category_ids").isNotNull()
    )
    return (
        actions.filter(has_id("click_category_id") | has_id_list)
        .select(*group_columns, posexplode(ids_by_kind).alias("kind", "ids"))
        .select(*group_columns, "kind", explode("ids").alias("category_id"))
        .filter(col("category_id").isNotNull())
        .groupBy(*group_columns, "category_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(COUNT_COLUMNS)
            )
        )
    )


def category_count_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up finer-grained category counts."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def rank_categories(
    counts: DataFrame, group_columns: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the top categories per group by clicks, then orders, then payments, breaking ties by the lowest id."""
    order_columns = [*map(desc, COUNT_COLUMNS), "category_id"]
    return top_k(counts, group_columns, order_columns, limit, "category_rank").select(
        *group_columns, "category_rank", "category_id", *COUNT_COLUMNS
    )


def count_daily_category_actions(actions: DataFrame) -> DataFrame:
    """Count category actions per ``action_date``, which is derived from event time."""
    return count_category_actions(
        timed_actions(actions).withColumn("action_date", to_utc_date(col("second"))),
        ["action_date"],
    )


def with_weekly_trend(daily_counts: DataFrame) -> DataFrame:
    """Add rolling clicks over seven calendar days and the week-over-week change to daily category counts."""
    date_window = Window.partitionBy("category_id").orderBy(unix_date("action_date"))
    clicks_week_ago = coalesce(
        F.sum("click_count").over(date_window.rangeBetween(-7, -7)), lit(0)
    )
    return daily_counts.select(
        "category_id",
        "action_date",
        *COUNT_COLUMNS,
        F.sum("click_count").over(date_window.rangeBetween(-6, 0)).alias("clicks_7d"),
        (col("click_count") - clicks_week_ago).alias("weekly_change"),
    )


def compute_category_similarities(actions: DataFrame) -> DataFrame:
    """Compute the shared session count and Jaccard index for each co-occurring category pair, in both directions.

    Each session is reduced to its set of categories, whose size is bounded by the category tree regardless of session
    length. Sessions with identical sets are aggregated together.
    """
    clicks = actions.filter(has_session() & has_id("click_category_id"))
    category_sets = materialize(
        count_sets(
            clicks.groupBy("session_id").agg(
                collect_set("click_category_id").alias("items")
            )
        )
    )
    return with_item_weights(
        cooccurrence_weights(category_sets), category_sets
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (category_id, related_id)",
        "shared AS shared_sessions",
        "shared / (weight_a + weight_b - shared) AS jaccard",
    )


def category_daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily counts per category, with rolling seven-day clicks and the week-over-week change."""
    return with_weekly_trend(count_daily_category_actions(read_actions(spark, source)))


def related_categories(spark: SparkSession, source: str, limit: int = 5) -> DataFrame:
    """Report each category's top related categories, by Jaccard similarity of the sessions that clicked them."""
    similarities = compute_category_similarities(read_actions(spark, source))
    return top_k(
        similarities,
        ["category_id"],
        [desc("jaccard"), "related_id"],
        limit,
        "related_rank",
    ).select("category_id", "related_id", "related_rank", "shared_sessions", "jaccard")
