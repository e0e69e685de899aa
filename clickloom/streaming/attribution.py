"""Last-click attribution of orders to ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence, when

from clickloom.functions.times import MILLIS, to_utc_date, period_index
from clickloom.plans.ads.performance import (
    attribute_orders,
    extract_click_events,
    extract_order_events,
)
from clickloom.sources.pruning import on_days_of
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import stream_table
from clickloom.streaming.ingest import click_stream
from clickloom.streaming.runner import StreamJob


def ad_order_attribution_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one row per order with its attributed ad, updated when a better-matching click arrives late.

    A stream-stream join would pair each of a user's clicks with every order and could not retract a match. Instead,
    both streams are stored partitioned by day, and each batch recomputes only the user-days its events can affect.
    """
    job = StreamJob(spark, output, interval)
    events = job.table(
        "orders_and_clicks",
        "day date, user_id bigint, millis bigint, ad_id bigint",
        partition_by="day",
    )
    attributions = job.table(
        "order_attribution",
        "user_id bigint, order_time timestamp, ad_id bigint, click_time timestamp",
        ["order_time", "user_id"],
    )
    is_order = col("ad_id").isNull()

    def read_nearby_events(changed: DataFrame, lookback_days: int) -> DataFrame:
        days = sequence(
            date_sub("day", lookback_days),
            date_add("day", when(is_order, 0).otherwise(1)),
        )
        user_days = changed.select(explode(days).alias("day"), "user_id").distinct()
        return events.read(where=on_days_of(user_days, "day"), among=user_days)

    def update_attributions(changed: DataFrame, batch_id: int) -> None:
        orders = read_nearby_events(changed, 0).filter(is_order)
        clicks = read_nearby_events(changed, 1).filter(~is_order)
        attributions.write(attribute_orders(orders, clicks), version=batch_id)

    orders = extract_order_events(stream_table(spark, source, ACTIONS))
    clicks = extract_click_events(click_stream(spark, source))
    day = to_utc_date(period_index(col("millis"), MILLIS)).alias("day")
    event_stream = clicks.unionByName(orders, allowMissingColumns=True).select(day, "*")
    job.maintain(
        events, event_stream, update_attributions, prepare=lambda df: df.distinct()
    )
    return attributions.read()
