"""Ad performance with last-click attribution: each order is attributed to its user's last ad click within 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_millis, when

from clickloom.functions.messages import CLICK_FIELDS
from clickloom.functions.times import DAY, MILLIS
from clickloom.operators.sequences import SLICE_WIDTH, join_as_of
from clickloom.plans.actions import action_kinds, user_actions
from clickloom.plans.ads.clicks import read_clicks
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions


def extract_order_events(actions: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``millis`` for orders by logged-in users. Accepts batch or streaming input."""
    orders = user_actions(actions.filter(action_kinds()["order"]))
    return orders.select("user_id", (col("second") * MILLIS).alias("millis"))


def extract_click_events(clicks: DataFrame) -> DataFrame:
    """Project parsed ad clicks to ``user_id``, ``millis`` and ``ad_id``."""
    return clicks.selectExpr("user_id", "click_ms AS millis", "ad_id")


def attribute_orders(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Attribute each distinct order event to its user's latest click in the 24 hours up to and including the order.

    Unattributed orders get null click columns. Ties within a millisecond are broken by the lowest ``ad_id``.
    """
    distinct_orders = orders.select("user_id", "millis").distinct()
    click_events = clicks.selectExpr("user_id", "millis", "-ad_id AS preference")
    matched = join_as_of(
        distinct_orders,
        click_events,
        ["user_id"],
        "millis",
        "click",
        slice_width=SLICE_WIDTH * MILLIS,
    )
    attributed_click = when(
        col("millis") - col("click.millis") <= DAY * MILLIS, col("click")
    )
    return matched.select(
        "user_id",
        timestamp_millis("millis").alias("order_time"),
        (-attributed_click["preference"]).alias("ad_id"),
        timestamp_millis(attributed_click["millis"]).alias("click_time"),
    )


def ad_campaign_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report deduplicated clicks, distinct users, and attributed orders and buyers per ad."""
    clicks = extract_click_events(
        materialize(read_clicks(spark, source).select(*CLICK_FIELDS).distinct())
    )
    attributed_orders = attribute_orders(
        extract_order_events(read_actions(spark, source)), clicks
    ).filter(col("ad_id").isNotNull())
    per_user = (
        clicks.unionByName(attributed_orders, allowMissingColumns=True)
        .groupBy("ad_id", "user_id")
        .agg(count("millis").alias("clicks"), count("order_time").alias("orders"))
    )
    buyer_count = count_if(col("orders") > 0)
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"),
        count("*").alias("user_count"),
        F.sum("orders").alias("order_count"),
        buyer_count.alias("buyer_count"),
        (buyer_count / count("*")).alias("buyer_share"),
    )
