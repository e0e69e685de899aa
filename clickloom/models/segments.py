"""User segmentation based on category click distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    from_json,
    greatest,
    lit,
    row_number,
    sort_array,
    sqrt,
    to_json,
)
from pyspark.sql.types import StructType

from clickloom.operators.joins import join_summary
from clickloom.plans.actions import has_id
from clickloom.sources.scratch import materialize, resolve_output_folder
from clickloom.sources.tables import read_actions
from clickloom.sources.versioned import VersionedTable


def category_shares(actions: DataFrame) -> DataFrame:
    """Compute each clicked category's ``share`` of the user's total ``click_count``."""
    counts = (
        actions.filter(has_id("user_id") & has_id("click_category_id"))
        .groupBy("user_id", col("click_category_id").alias("category_id"))
        .count()
    )
    click_count = F.sum("count").over(Window.partitionBy("user_id"))
    return counts.withColumns(
        {"click_count": click_count, "share": col("count") / click_count}
    ).drop("count")


def assign_segments(shares: DataFrame, segments: int, seed: int = 42) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on sparse share vectors with one feature per category."""
    feature_index = (row_number().over(Window.orderBy("category_id")) - 1).alias("axis")
    category_indices = materialize(
        shares.select("category_id").distinct().select("category_id", feature_index)
    )
    num_features = category_indices.count()
    if not num_features:
        return shares.select("user_id", lit(0).alias("segment"))
    entries = sort_array(collect_list(F.struct("axis", "share")))
    features = _sparse_vector(num_features, entries["axis"], entries["share"]).alias(
        "features"
    )
    vectors = materialize(
        shares.join(category_indices, "category_id").groupBy("user_id").agg(features)
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=2e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def segment_means(members: DataFrame) -> DataFrame:
    """Compute each category's ``mean_share`` across all users in a segment, along with the ``segment_size``."""
    sizes = members.groupBy("segment").agg(
        count_distinct("user_id").alias("segment_size")
    )
    sums = members.groupBy("segment", "category_id").agg(F.sum("share").alias("shares"))
    return (
        sums.join(sizes, "segment")
        .withColumn("mean_share", col("shares") / col("segment_size"))
        .drop("shares")
    )


def user_interest_segments(
    spark: SparkSession, source: str, segments: int = 8, output: str | None = None
) -> DataFrame:
    """Return each clicking user's segment and Euclidean distance to its mean. Write sizes and means to ``output``."""
    shares = materialize(category_shares(read_actions(spark, source)))
    members = shares.join(materialize(assign_segments(shares, segments)), "user_id")
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'segments')}/segment_means"
    )
    centroids = table.replace(segment_means(members))
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean_share") ** 2).alias("mean_norm")
    )
    user_terms = (
        members.join(centroids, ["segment", "category_id"])
        .groupBy("user_id", "click_count", "segment")
        .agg(F.sum(col("share") * (col("share") - 2 * col("mean_share"))).alias("own"))
    )
    distance = sqrt(greatest(col("own") + col("mean_norm"), lit(0.0))).alias("distance")
    return join_summary(user_terms, squared_norms, "segment").select(
        "user_id", "click_count", "segment", distance
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in constructor, and the round trip stays in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(F.struct(struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
