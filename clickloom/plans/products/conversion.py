"""Click-to-purchase conversion per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    posexplode,
    sqrt,
    when,
)

from clickloom.functions.text import distinct_ids, null_if_missing_id
from clickloom.plans.actions import action_kinds, user_actions
from clickloom.sources.tables import read_actions

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def wilson_lower_bound(successes: Column, trials: Column, z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval for a rate, which ranks 1 in 1 below 80 in 100."""
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return when(
        successes > 0, (successes + z * z / 2 - margin) / (trials + z * z)
    ).otherwise(0.0)


def compute_product_conversions(actions: DataFrame) -> DataFrame:
    """Count the users who clicked each product, and those who ordered or paid for it at or after their first click."""
    kinds = action_kinds()
    ids_by_kind = array(
        array(null_if_missing_id(col("click_product_id"))),
        distinct_ids(col("order_product_ids")),
        distinct_ids(col("pay_product_ids")),
    )
    per_user = (
        user_actions(actions.filter(kinds["click"] | kinds["order"] | kinds["pay"]))
        .select("user_id", "second", posexplode(ids_by_kind).alias("kind", "ids"))
        .withColumn("product_id", explode("ids"))
        .filter(col("product_id").isNotNull())
        .groupBy("product_id", "user_id")
        .agg(
            expr("min(second) FILTER (WHERE kind = 0) AS first_click"),
            expr("max(second) FILTER (WHERE kind = 1) AS last_order"),
            expr("max(second) FILTER (WHERE kind = 2) AS last_payment"),
        )
        .filter(col("first_click").isNotNull())
    )
    return per_user.groupBy("product_id").agg(
        count("*").alias("clicking_users"),
        expr("count_if(last_order >= first_click) AS ordering_users"),
        expr("count_if(last_payment >= first_click) AS paying_users"),
    )


def product_conversion_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report each product's user-level click-to-order conversion rate, with a Wilson lower bound for ranking."""
    ordering_users = col("ordering_users")
    clicking_users = col("clicking_users")
    return compute_product_conversions(read_actions(spark, source)).withColumns(
        {
            "order_rate": ordering_users / clicking_users,
            "order_rate_lower_bound": wilson_lower_bound(
                ordering_users, clicking_users
            ),
        }
    )
