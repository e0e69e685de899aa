"""Compare sketch and sampling estimates with exact results, on inputs too large for a sketch's exact mode."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import length
from clickloom.plans.ads.audiences import ad_audience_overlap_approx
from clickloom.plans.products.searches import frequent_keywords_approx
from clickloom.plans.users.reach import CategoryReach, category_reach_approx
from clickloom.sources.versioned import VersionedTable
from tests.support import (
    make_action,
    make_ad_click,
    run_query,
    collect_sorted_rows,
    write_tables,
)


def test_approx_reach_is_within_tolerance_on_sample_data(spark, sample_source):
    comparison_sql = """
        WITH clicks AS (
            SELECT click_category_id AS category_id, unnest(['all', strftime(ts, '%Y-%m-%d')]) AS period, user_id
            FROM user_actions WHERE click_category_id <> -1
        )
        SELECT DISTINCT click_count = clicks, abs(approx_users - users) <= greatest(2, 0.05 * users)
        FROM (SELECT category_id, period, count(*) AS clicks, count(DISTINCT user_id) AS users FROM clicks GROUP BY ALL)
        FULL JOIN reach USING (category_id, period)
    """
    assert run_query(
        sample_source, comparison_sql, reach=category_reach_approx(spark, sample_source)
    ) == [(True, True)]


def test_date_range_reach_is_computed_from_compact_stored_sketches(spark, output):
    actions_df = spark.range(150_000).selectExpr(
        "id % 50000 + id div 50000 * 25000 AS user_id",
        "concat('2019-10-1', id div 50000, ' 12:00:00') AS action_time",
        "7L AS click_category_id",
    )
    for _ in range(2):
        CategoryReach(spark, output).summarize(actions_df)
    reach_df = CategoryReach(spark, output).over("two days", "2019-10-11", "2019-10-12")
    assert collect_sorted_rows(reach_df) == [
        (7, "two days", 100_000, pytest.approx(75_000, rel=0.05))
    ]
    sketches_df = VersionedTable.open(spark, f"{output}/category_reach").read()
    assert sketches_df.filter(length("users") > 9000).isEmpty()


def test_late_load_updates_daily_reach_idempotently(spark, tmp_path, output):
    loads = {"day": [make_action(user=user, click_category_id=7) for user in range(50)]}
    loads["late"] = [make_action(user=user, click_category_id=7) for user in (49, 50)]
    day_source, late_source = (
        write_tables(tmp_path / name, user_visit_action=actions)
        for name, actions in loads.items()
    )
    for source in (day_source, late_source, late_source):
        reach_df = category_reach_approx(spark, source, output)
    assert collect_sorted_rows(reach_df) == [
        (7, "2019-10-10", 52, 51),
        (7, "all", 52, 51),
    ]


def test_approx_audience_overlap_is_within_tolerance_for_every_pair(spark, tables):
    audiences = {0: range(20_000), 1: range(12_000, 30_000)} | {
        ad: range(ad, 2 * ad) for ad in range(2, 40)
    }
    source = tables(
        ad_click_log=[
            make_ad_click(user=user, ad=ad)
            for ad, users in audiences.items()
            for user in users
        ]
    )
    estimates = collect_sorted_rows(ad_audience_overlap_approx(spark, source))
    assert [row[:2] for row in estimates] == list(combinations(audiences, 2))
    for left_ad, right_ad, union_size, intersection_size in estimates:
        left_users = set(audiences[left_ad])
        right_users = set(audiences[right_ad])
        exact_sizes = len(left_users | right_users), len(left_users & right_users)
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=0.05 * exact_sizes[0]
        )


def test_finds_frequent_keywords_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    for part in range(3):
        keywords = (
            ["pot"] * 20 + ["pan"] * 19 + [f"rare {part} {i}" for i in range(9961)]
        )
        source = tables(
            user_visit_action=[
                make_action(search_keyword=keyword) for keyword in keywords
            ]
        )
    assert collect_sorted_rows(frequent_keywords_approx(spark, source)) == [
        ("pot", 60, 30_000)
    ]
