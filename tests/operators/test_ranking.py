from __future__ import annotations

from pyspark.sql.functions import col, desc

from clickloom.operators.ranking import percentiles, top_k, value_tiles
from clickloom.sources.frames import create_small_df
from tests.events import recorded
from tests.support import collect_sorted_rows


def test_top_k_ranks_within_groups_and_keeps_groups_smaller_than_k(spark):
    df = create_small_df(
        spark,
        [("a", 1), ("a", 3), ("a", 2), ("b", 9), (None, 4)],
        "key string, value int",
    )
    assert collect_sorted_rows(top_k(df, ["key"], [desc("value")], 2, "place")) == [
        (None, 4, 1),
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 9, 1),
    ]
    assert collect_sorted_rows(top_k(df, [], ["value"], 2, "place")) == [
        ("a", 1, 1),
        ("a", 2, 2),
    ]


def test_top_k_shuffles_only_top_rows_of_each_partition(spark):
    df = spark.range(100_000, numPartitions=4).withColumn("key", col("id") % 2)
    with recorded(spark) as metrics:
        collect_sorted_rows(top_k(df, ["key"], ["id"], 3, "place"))
    assert metrics.shuffled_rows == 4 * 2 * 3


def test_percentiles_use_nearest_rank_method(spark):
    histogram_df = create_small_df(
        spark,
        [("a", 1, 5), ("a", 2, 4), ("a", 70, 1), ("b", 8, 1)],
        "k string, x int, count int",
    )
    result_df = percentiles(histogram_df, ["k"], "x", [50, 51, 90, 91])
    assert collect_sorted_rows(result_df) == [
        ("a", 10, 1, 2, 2, 70),
        ("b", 1, 8, 8, 8, 8),
    ]


def test_value_tiles_assigns_ties_to_same_tile(spark):
    df = create_small_df(
        spark, [(value,) for value in [0] * 6 + [1, 2, 3, 50]], "value int"
    )
    assert collect_sorted_rows(value_tiles(df, "value", 5, "tile")) == [
        (0, 1),
        (1, 4),
        (2, 4),
        (3, 5),
        (50, 5),
    ]
