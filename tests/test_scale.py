"""Scalability tests for rows scanned, rows shuffled, and per-task shuffle reads under data skew."""

from __future__ import annotations

import pytest

from clickloom.jobs import JOBS
from tests.events import ExecutionStats, recorded
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    BASE_TIME,
    make_action,
    make_ad_click,
    configured,
    make_profile,
    make_task_json,
    write_tables,
)

ROWS, FILES = 20_000, 8

# Disable AQE partition coalescing and local shuffle reads so that skew is visible in task metrics.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.localShuffleReader.enabled": "false",
}

# Force shuffle joins, as on large tables, and scale Spark's skew thresholds down to the small test dataset.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.minPartitionNum": str(FILES),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write a skewed dataset with equal numbers of crawler actions, duplicates of one row, and normal actions."""

    def make_mixed_action(
        session_id: str, offset_seconds: int, user_id: int, index: int
    ) -> dict:
        action_variants = [
            {"search_keyword": f"k{index % 101}"},
            {"click_product_id": index % 503, "click_category_id": index % 11},
            {"order_product_ids": "1", "pay_product_ids": "1" if index % 2 else None},
        ]
        return make_action(
            session_id,
            offset_seconds,
            user_id,
            index % 10,
            **action_variants[index % 3],
        )

    crawler_actions = [
        make_mixed_action("crawler", 60 * index, 0, index) for index in range(ROWS)
    ]
    duplicate_actions = [make_mixed_action("copies", 0, 1, 1)] * ROWS
    normal_actions = [
        make_mixed_action(f"s{index // 20}", 60 * index, index // 40, index)
        for index in range(ROWS)
    ]
    tasks = [
        {
            "taskid": f"t{day}",
            "task_param": make_task_json(
                startDate=f"2019-10-0{day}", targetPageFlow="1,2"
            ),
        }
        for day in range(1, 6)
    ]
    source_dir = tmp_path_factory.mktemp("hot")
    actions = crawler_actions + duplicate_actions + normal_actions
    clicks = [make_ad_click(60 * index, user=0) for index in range(ROWS)]
    for file_index in range(FILES):
        # Spread the two hot sessions across all files and keep each normal session in a single file.
        file_actions = [
            row
            for index, row in enumerate(actions)
            if index // 20 % FILES == file_index
        ]
        write_tables(
            source_dir,
            user_visit_action=file_actions,
            ad_click_log=clicks[file_index::FILES],
        )
    return write_tables(
        source_dir,
        user_info=[make_profile(user_id) for user_id in range(ROWS // 40)],
        user_info_change=[
            {
                "change_id": 1,
                "changed_at": BASE_TIME,
                "change_kind": "delete",
                "user_id": 0,
            }
        ],
        product_info=[{"product_id": product_id} for product_id in range(503)],
        city_info=make_edge_case_tables()["city_info"],
        analysis_task=tasks,
    )


def measure_execution(spark, job_name: str, source: str) -> ExecutionStats:
    with configured(spark, MANY_PARTITIONS_CONF), recorded(spark) as stats:
        JOBS[job_name](spark, source).write.format("noop").mode("append").save()
    return stats


@pytest.mark.parametrize(
    "name",
    [
        "session_rollup",
        "traffic_by_time_key",
        "robot_sessions",
        "purchase_funnel",
        "page_flow_depth",
        "top_page_paths",
        "search_keyword_click_through",
        "unpaid_order_products",
        "user_activity_profile",
        "user_visits_by_idle_gap",
        "ad_campaign_performance",
        "ad_click_fraud_score",
        "next_page_prediction",
        "finished_visits_stream",
        "page_payment_probability",
        "deleted_user_erasure",
        "session_full_info",
        "session_profile_coverage",
        "session_profile_as_of",
        "session_segment_cube",
        "task_sessions",
        "linked_accounts",
        "dimension_integrity_audit",
        "product_click_status",
        "area_top_products",
        "product_recommendations",
        "session_payment_propensity",
        "search_refinements",
        "keyword_category_model",
        "ad_audience_stream",
        "keyword_spelling_corrections",
        "user_churn_risk",
        "session_table_incremental_merge",
        "session_length_percentiles",
        "session_length_drift",
        "scripted_session_pairs",
        "session_record_export",
        "page_entry_exit_dwell",
        "related_categories",
        "product_click_rank",
        "product_conversion_rates",
        "products_ordered_together",
        "user_weekly_retention",
        "user_value_grades",
        "user_interest_segments",
        "ad_order_attribution_stream",
        "session_histogram_stream",
        "page_flow_conversion_stream",
    ],
)
def test_no_task_reads_all_rows_of_a_hot_key(spark, source, name):
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert measure_execution(spark, name, source).largest_shuffle_read < ROWS / 3


def test_as_of_join_scans_each_side_once(spark, source):
    assert (
        measure_execution(spark, "unpaid_order_products", source).scanned_rows
        <= 2 * 3 * ROWS
    )


def test_page_paths_shuffle_less_than_twice_their_input(spark, sample_source):
    stats = measure_execution(spark, "top_page_paths", sample_source)
    assert stats.shuffled_rows < 2 * stats.scanned_rows
