"""Item co-occurrence counts for reports that output item pairs.

A weighted set table has the columns ``items`` (a sorted array of distinct items) and ``weight`` (the set's frequency).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
)

from clickloom.operators.expansion import spread
from clickloom.operators.joins import join_summary
from clickloom.sources.scratch import materialize

BLOCK_SIZE = 64
BULK_SIZE = 256


def count_sets(df: DataFrame) -> DataFrame:
    """Aggregate rows with the same ``items`` into one weighted set, so that a frequent set is expanded only once."""
    return df.groupBy(sort_array("items").alias("items")).agg(
        count("*").alias("weight")
    )


def item_weights(sets: DataFrame) -> DataFrame:
    """Sum the ``weight`` of the sets containing each ``item``."""
    return (
        sets.select(explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("weight"))
    )


def cooccurrence_weights(sets: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For each pair ``item_a < item_b``, compute ``shared``, the total weight of the sets containing both items.

    Large sets are split into blocks, and the block pairs are repartitioned before being exploded. No row therefore
    yields more than ``block_size`` squared pairs, and those are partially aggregated before the shuffle.
    """

    def slice_block(index_col: str) -> Column:
        return F.slice("items", col(index_col) * block_size + 1, block_size)

    last_block = floor((size("items") - 1) / block_size).cast("int")
    block_pairs = (
        sets.filter(size("items") > 1)
        .withColumn("first", explode(sequence(lit(0), last_block)))
        .withColumn("second", explode(sequence("first", last_block)))
        .select(
            slice_block("first").alias("block_a"),
            slice_block("second").alias("block_b"),
            "weight",
        )
    )
    return (
        spread(block_pairs, "block_a", "block_b")
        .withColumn("item_a", explode("block_a"))
        .withColumn("item_b", explode("block_b"))
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("shared"))
    )


def recurring_pairs(sets: DataFrame, bulk_size: int = BULK_SIZE) -> DataFrame:
    """Return :func:`cooccurrence_weights` of 2 or more without fully expanding sets larger than ``bulk_size``.

    A *singleton* is an item that occurs only once across these bulk sets. A pair with a singleton can recur only if a
    regular set also contains it, so singletons are excluded from the bulk expansion and their weight is added back to
    the remaining pairs.
    """
    is_bulk = size("items") > bulk_size
    if sets.filter(is_bulk).isEmpty():
        return cooccurrence_weights(sets).filter("shared > 1")
    bulk_members = materialize(_explode_bulk_sets(sets.filter(is_bulk)))
    items = sort_array(collect_list("item")).alias("items")
    pruned_sets = (
        bulk_members.filter("NOT lone")
        .groupBy("bulk", "weight")
        .agg(items)
        .drop("bulk")
    )
    pairs = cooccurrence_weights(sets.filter(~is_bulk).unionByName(pruned_sets))
    return _add_singleton_weights(pairs, bulk_members).filter("shared > 1")


def with_item_weights(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``weight_a`` and ``weight_b``, the total weight of the sets containing each item of a pair."""
    weights = item_weights(sets)
    for side in "ab":
        pairs = join_summary(
            pairs, weights.toDF(f"item_{side}", f"weight_{side}"), f"item_{side}"
        )
    return pairs


def _explode_bulk_sets(bulk_sets: DataFrame) -> DataFrame:
    """Explode sets to one row per ``item``, with the set's hash (``bulk``), ``weight`` and a singleton flag."""
    hashed_sets = bulk_sets.withColumn("bulk", sha2(to_json("items"), 256))
    bulk_members = hashed_sets.select("bulk", "weight", explode("items").alias("item"))
    return join_summary(
        bulk_members,
        item_weights(bulk_sets).selectExpr("item", "weight = 1 AS lone"),
        "item",
    )


def _add_singleton_weights(pairs: DataFrame, bulk_members: DataFrame) -> DataFrame:
    """Add 1 to the weight of each pair with a singleton whose bulk set also contains the pair's other item."""
    for side in "ab":
        singletons = bulk_members.filter("lone").selectExpr(
            f"item AS item_{side}", f"bulk AS home_{side}"
        )
        pairs = pairs.join(singletons, f"item_{side}", "left")
    lookups = pairs.selectExpr(
        "*",
        "coalesce(home_a, home_b) AS bulk",
        "if(home_a IS NULL, item_a, item_b) AS item",
    )
    joined = lookups.join(bulk_members, ["bulk", "item"], "left")
    return joined.selectExpr(
        "item_a", "item_b", "shared + coalesce(weight, 0) AS shared"
    )
