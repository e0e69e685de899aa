"""Market basket analysis and order-to-payment matching."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.text import comma_list, distinct_ids, id_set, is_not_empty
from clickloom.functions.times import DAY
from clickloom.operators.itemsets import association_rules, frequent_itemsets
from clickloom.operators.pairs import count_sets, recurring_pairs, with_item_weights
from clickloom.operators.sequences import join_as_of
from clickloom.plans.actions import user_actions
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions


def build_order_baskets(actions: DataFrame, ids_column: str) -> tuple[DataFrame, int]:
    """Return weighted baskets of the ids in ``ids_column`` and the order count. Duplicate rows count as one order."""
    orders = (
        actions.filter(is_not_empty(col(ids_column)))
        .distinct()
        .select(id_set(col(ids_column)).alias("items"))
    )
    baskets = materialize(count_sets(orders)).filter(size("items") > 0)
    return baskets, baskets.agg(total(col("weight"))).first()[0]


def find_frequent_category_sets(
    actions: DataFrame, max_size: int, min_orders: int, min_support: float
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets of order categories and the total order count."""
    baskets, order_count = build_order_baskets(actions, "order_category_ids")
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count))
    return frequent_itemsets(baskets, min_count, max_size), order_count


def build_order_lines(actions: DataFrame) -> DataFrame:
    """Return distinct order lines with ``wait``, the seconds until the user's next payment for the product."""
    user_events = user_actions(actions)

    def explode_products(ids_column: str) -> DataFrame:
        # Negate the timestamp so that the backward as-of join finds the first payment at or after each order.
        return user_events.filter(is_not_empty(col(ids_column))).select(
            "user_id",
            (-col("second")).alias("countdown"),
            explode(distinct_ids(col(ids_column))).alias("product_id"),
        )

    orders = explode_products("order_product_ids").distinct()
    payments = explode_products("pay_product_ids")
    matched = join_as_of(
        orders, payments, ["user_id", "product_id"], "countdown", "payment"
    )
    return matched.selectExpr(
        "user_id",
        "product_id",
        "-countdown AS second",
        "countdown - payment.countdown AS wait",
    )


def products_ordered_together(spark: SparkSession, source: str) -> DataFrame:
    """Report product pairs that co-occur in multiple orders, with their lift, for bundling and cross-selling."""
    baskets, order_count = build_order_baskets(
        read_actions(spark, source), "order_product_ids"
    )
    pairs = with_item_weights(recurring_pairs(baskets), baskets)
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_count"),
        col("weight_a").alias("count_a"),
        col("weight_b").alias("count_b"),
        (
            col("shared")
            * float(order_count)
            / (col("weight_a").cast("double") * col("weight_b"))
        ).alias("lift"),
    )


def frequent_category_sets(
    spark: SparkSession,
    source: str,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: float = 0.002,
) -> DataFrame:
    """Report category sets that appear in at least ``min_orders`` orders with support of at least ``min_support``."""
    itemsets, order_count = find_frequent_category_sets(
        read_actions(spark, source), max_size, min_orders, min_support
    )
    return itemsets.select(
        comma_list(col("itemset")).alias("category_ids"),
        size("itemset").alias("set_size"),
        col("weight").alias("order_count"),
        try_divide("weight", lit(order_count)).alias("support"),
    )


def category_cross_sell_rules(
    spark: SparkSession,
    source: str,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: float = 0.002,
) -> DataFrame:
    """Report association rules from a basket's categories to a cross-sell category, with confidence and lift."""
    rules = association_rules(
        *find_frequent_category_sets(
            read_actions(spark, source), max_size, min_orders, min_support
        )
    )
    formatted_rules = rules.withColumn("given", comma_list(col("given")))
    return formatted_rules.toDF(
        "given_category_ids", "category_id", "order_count", "confidence", "lift"
    )


def unpaid_order_products(
    spark: SparkSession, source: str, grace_seconds: int = DAY
) -> DataFrame:
    """Report per product the order lines not paid by their user in time, and the mean time to pay for the rest."""
    order_lines = build_order_lines(read_actions(spark, source))
    wait_within_grace = when(col("wait") <= grace_seconds, col("wait"))
    return order_lines.groupBy("product_id").agg(
        count("*").alias("order_count"),
        count(wait_within_grace).alias("paid_count"),
        count_if(wait_within_grace.isNull()).alias("unpaid_count"),
        avg(wait_within_grace).alias("mean_seconds_to_pay"),
    )
