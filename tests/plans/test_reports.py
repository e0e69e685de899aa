"""Test reports on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, HOUR
from clickloom.plans.pages.navigation import top_page_paths
from clickloom.plans.products.conversion import product_conversion_rates
from clickloom.plans.products.orders import category_cross_sell_rules
from clickloom.plans.products.trends import trending_keywords
from clickloom.plans.sessions.archive import session_record_monthly_stat
from clickloom.plans.sessions.concurrency import session_concurrency_peaks
from clickloom.plans.sessions.rollup import session_profile_coverage
from clickloom.plans.users.value import user_value_grades
from clickloom.plans.warehouse.repair import action_filing_lag
from tests.support import make_action, at, make_profile, collect_sorted_rows

OCTOBER_10 = date(2019, 10, 10)


def test_profile_coverage_distinguishes_unmatched_sessions_from_join_fanout(
    spark, tables
):
    actions = [
        make_action("guest", user=-1),
        make_action("stranger", user=9),
        make_action("once", user=1),
        make_action("thrice", user=2),
    ]
    actions.append(make_action("once", DAY, user=-1))
    source = tables(
        user_visit_action=actions, user_info=[make_profile(1), *[make_profile(2)] * 3]
    )
    assert collect_sorted_rows(session_profile_coverage(spark, source)) == [
        (OCTOBER_10, 4, 1, 1, 1, 4)
    ]


def test_session_is_active_from_first_to_last_action_inclusive(spark, tables):
    spans = {
        "long": (0, HOUR + 5),
        "ends": (10, 20),
        "meets it": (20, 20),
        "alone": (21, 30),
        "late": (HOUR + 5,) * 2,
    }
    source = tables(
        user_visit_action=[
            make_action(session_id, second)
            for session_id, span in spans.items()
            for second in span
        ]
    )
    assert collect_sorted_rows(session_concurrency_peaks(spark, source)) == [
        (at(0), 4, 3, at(20)),
        (at(HOUR), 1, 2, at(HOUR + 5)),
    ]


def test_monthly_stats_count_distinct_valid_records_matching_task_filters(
    spark, tables
):
    def make_record(
        session_id: str, day: str, steps: int | str = 2, age: int = 30
    ) -> dict:
        fields = f"sessionid={session_id}|visitLength=5|stepLength={steps}|startTime={day}|age={age}"
        return {"session_id": session_id, "full_info": fields}

    july_records = [
        make_record("a", "20190701"),
        make_record("a", "20190701"),
        make_record("b", "20190731", steps=5),
    ]
    excluded_records = [
        make_record("old", "20190705", age=51),
        make_record("broken", "20190705", steps="many"),
        make_record("undated", ""),
    ]
    stats_df = session_record_monthly_stat(
        spark,
        tables(
            session_archive=[
                *july_records,
                *excluded_records,
                make_record("c", "20190801"),
            ]
        ),
    )
    assert collect_sorted_rows(
        stats_df.select(
            "month",
            "session_count",
            "visit_length_4s_6s_ratio",
            "step_length_1_3_ratio",
        )
    ) == [
        (date(2019, 7, 1), 2, 1.0, 0.5),
        (date(2019, 8, 1), 1, 1.0, 1.0),
    ]


def test_filing_lag_is_measured_from_start_of_partition_date(spark, tables):
    seconds = [-12 * HOUR, -12 * HOUR - 1, -2 * DAY, 12 * HOUR - 1, 12 * HOUR]
    actions = [make_action(second=second, date="2019-10-10") for second in seconds] + [
        make_action(date="2019/10/10")
    ]
    assert collect_sorted_rows(
        action_filing_lag(spark, tables(user_visit_action=actions))
    ) == [(OCTOBER_10, 6, 2, 1, 36 * HOUR)]


def test_page_paths_span_time_slices_and_collapse_consecutive_duplicates(spark, tables):
    slices = [[1, 2, 3, 4, 5], [5], [5, 1], [2, 2, 3, 4]]
    actions = [
        make_action("slow", n * HOUR + step, page=page)
        for n in range(4)
        for step, page in enumerate(slices[n])
    ]
    actions += [
        make_action("quick", step, page=page) for step, page in enumerate([3, 4, 5])
    ]
    assert collect_sorted_rows(
        top_page_paths(spark, tables(user_visit_action=actions), length=3)
    ) == [
        (1, "3,4,5", 2, 2),
        (2, "1,2,3", 1, 2),
        (3, "2,3,4", 1, 2),
        (4, "4,5,1", 1, 1),
        (5, "5,1,2", 1, 1),
    ]


def test_conversion_counts_only_orders_at_or_after_first_click(spark, tables):
    actions = [
        make_action(user=user, click_product_id=7) for user in (1, 1, 2, 3, 4, -1)
    ] + [
        make_action(second=0, user=1, order_product_ids="7,8"),
        make_action(second=9, user=1, pay_product_ids="7"),
        make_action(second=-1, user=2, order_product_ids="7"),
        make_action(second=DAY, user=3, order_product_ids="7"),
    ]
    rates = collect_sorted_rows(
        product_conversion_rates(spark, tables(user_visit_action=actions))
    )
    assert rates == [(7, 4, 2, 1, 0.5, pytest.approx(0.15, abs=0.001))]


def test_cross_sell_rules_report_confidence_and_lift(spark, tables):
    baskets = ["1,2", "2,1,1", "1", "1", "3", "3", "3", "3"]
    actions = [
        make_action(f"s{n}", order_category_ids=basket, order_product_ids="9")
        for n, basket in enumerate(baskets)
    ]
    rules_df = category_cross_sell_rules(
        spark, tables(user_visit_action=actions), min_orders=2
    )
    assert collect_sorted_rows(rules_df) == [
        ("1", 2, 2, 0.5, 2.0),
        ("2", 1, 2, 1.0, 2.0),
    ]


def test_users_with_tied_metrics_get_equal_grades(spark, tables):
    actions = [
        make_action(second=-day * DAY, user=user)
        for user in range(1, 6)
        for day in range(user)
    ]
    actions += [make_action(user=user, pay_product_ids="1") for user in (1, 1, 2)]
    grades_df = user_value_grades(spark, tables(user_visit_action=actions))
    assert collect_sorted_rows(
        grades_df.select("user_id", "recency_grade", "frequency_grade", "payment_grade")
    ) == [(1, 1, 1, 5), (2, 1, 2, 4), (3, 1, 3, 1), (4, 1, 4, 1), (5, 1, 5, 1)]


def test_constant_volume_keyword_does_not_trend_even_at_start_of_log(spark, tables):
    session_counts = {("steady", day): 40 for day in range(6)} | {
        ("rising", day): 3 for day in range(4)
    }
    session_counts |= {("rising", 4): 9, ("rare", 5): 2} | {
        ("stray", day): 3 for day in (-700, -3, -2, -1)
    }
    actions = [
        make_action(f"s{n}", day * DAY, search_keyword=keyword)
        for (keyword, day), count in session_counts.items()
        for n in range(count)
    ]
    trends_df = trending_keywords(spark, tables(user_visit_action=actions))
    assert collect_sorted_rows(
        trends_df.withColumn("search_date", F.day("search_date"))
    ) == [(14, "rising", 9, 3.0, 3.0, 1)]
