"""Tests for small operators that optimize query execution without changing results."""

from __future__ import annotations

from pyspark.sql.functions import col

from clickloom.functions.times import parse_time
from clickloom.operators.joins import join_summary
from clickloom.operators.parsing import with_parsed
from clickloom.sources.tables import read_actions
from tests.events import recorded
from tests.support import BASE_TIME, make_action, configured, collect_sorted_rows


def test_join_summary_splits_skewed_key_when_summary_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id))"
    )
    summary_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, skew_join_conf), recorded(spark) as metrics:
        assert join_summary(skewed_df, summary_df, "key").toArrow().num_rows == 90_000
    assert metrics.largest_shuffle_read < 10_000


def test_with_parsed_evaluates_once_and_preserves_filter_pushdown(spark, tables):
    source = tables(
        user_visit_action=[
            make_action(page=1),
            make_action(page=1, action_time="never"),
            make_action(page=2),
        ]
    )
    parsed_df = with_parsed(
        read_actions(spark, source), "second", parse_time(col("action_time"))
    )
    with recorded(spark) as metrics:
        assert collect_sorted_rows(
            parsed_df.filter("page_id = 1 AND second > 0").select("second")
        ) == [(BASE_TIME.timestamp(),)]
    [plan] = metrics.plans
    assert plan.count("RLIKE") == 1
    assert "EqualTo(page_id,1)" in plan
