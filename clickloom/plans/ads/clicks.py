"""Parse ad clicks and publish them to a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when

from clickloom.functions.messages import parse_click_fields, format_click, is_click
from clickloom.functions.times import MILLIS, to_utc_date, period_index
from clickloom.sources.schemas import AD_CLICK_LOG
from clickloom.sources.tables import read_table
from clickloom.sources.topics import Broker

# A user who clicks the same ad this many times in one day is flagged as fraudulent.
BLACKLIST_CLICK_THRESHOLD = 30


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Parse valid batch or streaming messages into their five numeric fields, ``click_time`` and ``click_date``."""
    message = col("message")
    return with_click_times(
        messages.filter(is_click(message))
        .withColumns(parse_click_fields(message))
        .drop("message")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the :func:`parse_clicks` columns to all messages, with nulls for malformed ones."""
    validated = messages.withColumn(
        "_click", when(is_click(col("message")), col("message"))
    )
    return with_click_times(
        validated.withColumns(parse_click_fields(col("_click"))).drop("_click")
    )


def with_click_times(clicks: DataFrame) -> DataFrame:
    """Add the timestamp ``click_time`` and the UTC date ``click_date``, derived from ``click_ms``."""
    return clicks.withColumns(
        {
            "click_time": timestamp_millis("click_ms"),
            "click_date": to_utc_date(click_second()),
        }
    )


def click_second() -> Column:
    """Return the click's event time in whole epoch seconds."""
    return period_index(col("click_ms"), MILLIS)


def read_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse clicks from the topic log, including redelivered duplicates."""
    return parse_clicks(read_table(spark, source, AD_CLICK_LOG))


def ad_click_publish(
    spark: SparkSession,
    source: str,
    broker: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Replay the logged clicks to a topic, then read it back and return the count of each distinct message."""
    destination = Broker.from_settings(spark, broker, topic)
    if not destination.default_topic:
        raise ValueError("the topic must not be empty")
    destination.send(read_clicks(spark, source).select(format_click().alias("value")))
    return (
        destination.read()
        .groupBy("topic", "key", "value")
        .count()
        .toDF("topic", "message_key", "message", "copies")
    )
