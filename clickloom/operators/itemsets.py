"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
)

from clickloom.operators.joins import join_summary
from clickloom.sources.scratch import materialize


def frequent_itemsets(sets: DataFrame, min_weight: int, max_size: int) -> DataFrame:
    """Find each sorted ``itemset`` of up to ``max_size`` items whose support (``weight``) is at least ``min_weight``.

    ``sets`` is a weighted set table as described in :mod:`clickloom.operators.pairs`. Itemsets grow one item at a time.
    Each frequent prefix keeps only the suffix items that were also frequent under its parent prefix, so large sets are
    never expanded along infrequent branches. MLlib's FP-growth has no size limit, so a few large overlapping orders
    would make it enumerate every subset of the overlap.
    """
    projections = sets.select(F.slice("items", 1, 0).alias("prefix"), "items", "weight")
    itemsets = None
    for size in range(1, max_size + 1):
        frequent_items = materialize(
            projections.select("prefix", explode("items").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") >= min_weight)
        )
        level_itemsets = frequent_items.select(
            array_append("prefix", col("item")).alias("itemset"), "weight"
        )
        itemsets = (
            level_itemsets if itemsets is None else itemsets.unionByName(level_itemsets)
        )
        if size < max_size:
            projections = _extend_prefixes(projections, frequent_items)
    return itemsets


def association_rules(itemsets: DataFrame, total_weight: int) -> DataFrame:
    """Generate association rules with antecedent ``given`` and consequent ``item`` from frequent itemsets.

    ``confidence`` is the fraction of sets containing ``given`` that also contain ``item``. ``lift`` is the confidence
    divided by the fraction of all sets that contain ``item``.
    """
    rules = (
        itemsets.filter(F.size("itemset") > 1)
        .withColumn("item", explode("itemset"))
        .selectExpr("array_remove(itemset, item) AS given", "item", "weight")
    )
    item_supports = itemsets.filter(F.size("itemset") == 1).selectExpr(
        "itemset[0] AS item", "weight AS item_weight"
    )
    confidence = col("weight") / col("given_weight")
    return (
        rules.join(itemsets.toDF("given", "given_weight"), "given")
        .join(item_supports, "item")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * total_weight / col("item_weight"),
            }
        )
        .select(*rules.columns, "confidence", "lift")
    )


def _extend_prefixes(projections: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Extend each prefix by each of its frequent items, keeping the subsequent frequent items as the new suffix."""
    allowed = frequent_items.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    pruned = join_summary(projections, allowed, "prefix").withColumn(
        "items", array_intersect("items", "allowed")
    )
    return (
        pruned.select("*", posexplode("items").alias("place", "item"))
        .filter(col("place") < F.size("items") - 1)
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("items", col("place") + 2, F.size("items")).alias("items"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
