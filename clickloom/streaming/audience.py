"""Ad reach by age band and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickloom.functions.buckets import age_band
from clickloom.operators.joins import SALT, replicate_per_salt, join_summary, with_salt
from clickloom.sources.schemas import CITIES
from clickloom.sources.tables import read_table, read_users
from clickloom.streaming.ingest import click_stream
from clickloom.streaming.runner import StreamJob

_VIEWER_KEY = ("ad_id", "area", "user_id")
_TOTALS_SCHEMA = (
    "ad_id bigint, age_band string, area string, click_count bigint, user_count bigint"
)


def compute_audience_deltas(viewers: DataFrame, users: DataFrame) -> DataFrame:
    """Return deltas for each ad, area and age band, using the maximum age of only the users in this batch."""
    profiles = users.join(
        viewers.select("user_id").distinct(), "user_id", "left_semi"
    ).groupBy("user_id")
    enriched = join_summary(
        viewers, profiles.agg(F.max("age").alias("age")), "user_id", "left"
    )
    new_users = col("is_new").cast("bigint").alias("user_count")
    return enriched.select(
        "ad_id", age_band().alias("age_band"), "area", "click_count", new_users
    )


def ad_audience_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain click counts and exact distinct user counts per ad, age band and area.

    The streaming state holds a running click count per viewer, and a viewer is new if all their clicks are in the
    current batch. This lets a batch update the totals without reading earlier batches. Profiles are reloaded for each
    batch: a click counts toward the user's current age band, and a user toward their band at their first click.
    """
    job = StreamJob(spark, output, interval)
    viewers = job.table(
        "ad_viewers",
        "ad_id bigint, area string, user_id bigint, click_count bigint, is_new boolean",
    )
    totals = job.table("ad_audience", _TOTALS_SCHEMA)

    def aggregate_viewers(df: DataFrame) -> DataFrame:
        n_clicks = count_if(col("so_far").isNull())
        return df.groupBy(*_VIEWER_KEY).agg(
            n_clicks.alias("click_count"), (n_clicks == F.max("so_far")).alias("is_new")
        )

    def update_totals(changed: DataFrame, batch_id: int) -> None:
        combined = totals.read(before=batch_id).unionByName(
            compute_audience_deltas(changed, read_users(spark, source))
        )
        sums = (F.sum(name).alias(name) for name in ("click_count", "user_count"))
        totals.replace(
            combined.groupBy("ad_id", "age_band", "area").agg(*sums), version=batch_id
        )

    cities = replicate_per_salt(read_table(spark, source, CITIES))
    enriched = with_salt(click_stream(spark, source), col("message_id")).join(
        cities, ["city_id", SALT], "left"
    )
    clicks = enriched.select(*_VIEWER_KEY).fillna({"area": "unknown"})
    running_counts = clicks.groupBy(*_VIEWER_KEY).agg(count("*").alias("so_far"))
    job.maintain(
        viewers,
        clicks.unionByName(running_counts, allowMissingColumns=True),
        update_totals,
        prepare=aggregate_viewers,
    )
    return totals.read()
