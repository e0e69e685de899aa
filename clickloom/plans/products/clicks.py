"""Product click counts, top products by area, and click transitions between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, sort_array, struct

from clickloom.functions.documents import parse_json_object
from clickloom.functions.text import comma_list
from clickloom.functions.times import DAY, period_index
from clickloom.operators.graphs import page_rank
from clickloom.operators.ranking import top_k
from clickloom.operators.sequences import with_neighbours
from clickloom.plans.actions import has_id, session_actions
from clickloom.sources.schemas import CITIES, PRODUCTS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions, read_table

# One second can contain far more distinct products than pages, so product sequences use narrower time slices.
_CLICK_SLICE_WIDTH = 300


def filter_product_clicks(actions: DataFrame) -> DataFrame:
    """Filter actions to product clicks and rename ``click_product_id`` to ``product_id``."""
    return actions.filter(has_id("click_product_id")).withColumnRenamed(
        "click_product_id", "product_id"
    )


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Deduplicate products by id, keeping the minimum name and the maximum integer status from the JSON details."""
    status = parse_json_object(col("extend_info"), "product_status int")[
        "product_status"
    ]
    return products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.max(status).alias("product_status"),
    )


def count_click_transitions(actions: DataFrame) -> DataFrame:
    """Count click transitions from ``source`` to ``target`` (null after a session's last click) as ``weight``.

    Each time slice is aggregated into one row, and only its first and last products are shuffled to link the slices.
    """
    sorted_clicks = sort_array(collect_set(struct("second", "product_id")))
    slices = (
        session_actions(filter_product_clicks(actions))
        .groupBy(
            "session_id", period_index(col("second"), _CLICK_SLICE_WIDTH).alias("slice")
        )
        .agg(sorted_clicks["product_id"].alias("path"))
    )
    within_slice = slices.selectExpr(
        "inline(arrays_zip(path, slice(path, 2, size(path)))) AS (source, target)"
    )
    boundaries = slices.selectExpr(
        "session_id", "slice", "path[0] AS opening", "element_at(path, -1) AS source"
    )
    cross_slice = with_neighbours(
        boundaries,
        ["session_id"],
        ["slice"],
        {"target": ("opening", 1)},
        DAY // _CLICK_SLICE_WIDTH,
    )
    transitions = within_slice.filter("target IS NOT NULL").unionByName(
        cross_slice.select("source", "target")
    )
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def product_click_status(spark: SparkSession, source: str) -> DataFrame:
    """Report clicks per product with its name and status, including products missing from the catalog."""
    click_counts = (
        filter_product_clicks(read_actions(spark, source))
        .groupBy("product_id")
        .agg(count("*").alias("click_count"))
    )
    catalog = build_product_catalog(read_table(spark, source, PRODUCTS)).withColumn(
        "listed", lit(True)
    )
    return click_counts.join(catalog, "product_id", "left").select(
        "product_id",
        col("listed").isNotNull().alias("in_catalog"),
        "product_name",
        "product_status",
        "click_count",
    )


def area_top_products(spark: SparkSession, source: str, limit: int = 3) -> DataFrame:
    """Report the most clicked products per area, with the cities the clicks came from."""
    area_clicks = (
        filter_product_clicks(read_actions(spark, source))
        .groupBy("city_id", "product_id")
        .count()
        .join(read_table(spark, source, CITIES), "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            comma_list(collect_set("city_name")).alias("city_names"),
        )
    )
    top_products = materialize(
        top_k(
            area_clicks,
            ["area"],
            [desc("click_count"), "product_id"],
            limit,
            "product_rank",
        )
    )
    product_details = read_table(spark, source, PRODUCTS).join(
        top_products, "product_id", "left_semi"
    )
    return top_products.join(
        build_product_catalog(product_details), "product_id", "left"
    ).select(
        "area",
        "product_rank",
        "product_id",
        "click_count",
        "city_names",
        "product_name",
        "product_status",
    )


def product_click_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute product PageRank, with an edge from each clicked product to the next one clicked in the session."""
    transitions = materialize(count_click_transitions(read_actions(spark, source)))
    nodes = transitions.select(col("source").alias("node")).distinct()
    return page_rank(nodes, transitions.filter(col("source") != col("target"))).toDF(
        "product_id", "score"
    )
