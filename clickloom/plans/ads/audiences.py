"""Audience overlap between ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from clickloom.operators.expansion import spread
from clickloom.plans.ads.clicks import read_clicks
from clickloom.sources.scratch import materialize

# Theta sketches of 2**12 entries: exact up to that many users, with a standard error of about 1.6% beyond.
SKETCH_PRECISION = 12
ADS_PER_BLOCK = 32


def estimate_audience_overlaps(clicks: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of clicked ads.

    Clicks are aggregated into one sketch per ad, so the cost per pair does not grow with click volume. Ads are hashed
    into blocks and each block pair is compared independently, so no task needs all the sketches.
    """
    sketch = theta_sketch_agg("user_id", SKETCH_PRECISION)
    sketches = materialize(clicks.groupBy("ad_id").agg(sketch.alias("users")))
    num_blocks = sketches.count() // ADS_PER_BLOCK + 1

    def replicate(side: str, other_side: str) -> DataFrame:
        replicas = sketches.selectExpr(
            f"ad_id AS ad_{side}",
            f"users AS users_{side}",
            f"theta_sketch_estimate(users) AS size_{side}",
            f"pmod(hash(ad_id), {num_blocks}) AS block_{side}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_side}",
        )
        return spread(replicas, "block_a", "block_b")

    pairs = (
        replicate("a", "b")
        .join(replicate("b", "a").hint("shuffle_hash"), ["block_a", "block_b"])
        .filter("ad_a < ad_b")
    )
    overlap = least(
        theta_sketch_estimate(theta_intersection("users_a", "users_b")),
        "size_a",
        "size_b",
    )
    return pairs.withColumn("approx_both", overlap).selectExpr(
        "ad_a", "ad_b", "size_a + size_b - approx_both AS approx_either", "approx_both"
    )


def ad_audience_overlap_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the combined and shared audience sizes for every pair of ads."""
    return estimate_audience_overlaps(read_clicks(spark, source))
