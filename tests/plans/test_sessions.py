"""Test session aggregation and statistics against hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from clickloom.functions.times import DAY, HOUR
from clickloom.plans.sessions.archive import parse_records, session_record_export
from clickloom.plans.sessions.behaviour import purchase_funnel, robot_sessions
from clickloom.plans.sessions.drift import compute_weekly_drift
from clickloom.plans.sessions.incremental import (
    SessionTable,
    session_table_incremental_merge,
)
from clickloom.plans.sessions.rollup import session_rollup
from clickloom.plans.tasks.selection import task_sessions
from clickloom.sources.frames import create_small_df
from clickloom.sources.tables import read_actions
from clickloom.sources.versioned import VersionedTable
from tests.events import recorded
from tests.support import (
    make_action,
    assert_matches_sql,
    at,
    make_profile,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)


def test_session_rollup_aggregates_user_times_keywords_and_categories(spark, tables):
    actions = [
        make_action(second=90, user=9, search_keyword="hot pot", click_category_id=44),
        make_action(second=0, user=-1, search_keyword="pot", click_category_id=-1),
        make_action(second=5, user=4, search_keyword="pot", click_category_id=5),
        make_action(
            user=4,
            action_time="2019-10-10 9:00:00",
            search_keyword="",
            click_category_id=44,
        ),
        make_action(user=1, action_time="yesterday", search_keyword="lost"),
        make_action("guest", user=-1),
        make_action(""),
        make_action(None),
    ]
    assert collect_sorted_rows(
        session_rollup(spark, tables(user_visit_action=actions))
    ) == [
        ("guest", -1, at(0), at(0), "20191010", 0, 1, "", ""),
        (
            "s",
            4,
            at(-3 * HOUR),
            at(90),
            "20191010",
            3 * HOUR + 90,
            4,
            "hot pot,pot",
            "5,44",
        ),
    ]


def test_merge_is_idempotent_after_crash_and_redelivery(spark, odd_source, output):
    with stopping_at(VersionedTable, "write", 5):
        session_table_incremental_merge(spark, odd_source, output=output)
    session_table_incremental_merge(spark, odd_source, output=output)
    table = SessionTable(spark, output)
    actions_df = read_actions(spark, odd_source)
    table.merge(actions_df)
    table.merge(actions_df.union(actions_df))
    assert_matches_sql(
        table.read(["2019-10-21", "2019-11-01"]),
        "session_table_incremental_merge",
        odd_source,
    )


def test_merge_handles_out_of_order_loads_and_new_rows_for_existing_dates(
    spark, tables, output
):
    for day, keyword in ((25, "pot"), (0, "pot"), (15, "pan"), (25, "lid")):
        source = tables(
            user_visit_action=[make_action(second=day * DAY, search_keyword=keyword)]
        )
        merged_df = session_table_incremental_merge(spark, source, output=output)
        assert_matches_sql(merged_df, "session_table_incremental_merge", source)
    assert collect_sorted_rows(merged_df) == [
        ("s", 1, at(0), at(25 * DAY), 25 * DAY, 4, 3, 0, 1, 3)
    ]
    start_dates = ["2019-10-21", "2019-11-01", "2019-11-03"]
    assert collect_sorted_rows(
        session_table_incremental_merge(spark, source, start_dates, output)
    )[0][5:] == (4, 3, 0, 1, 4)


def test_small_merge_avoids_full_scan_and_corrected_date_drops_stale_sessions(
    spark, tmp_path, output
):
    def merge_load(name: str, actions: list[dict]) -> None:
        table.merge(
            read_actions(
                spark, write_tables(tmp_path / name, user_visit_action=actions)
            )
        )

    table = SessionTable(spark, output)
    merge_load("history", [make_action(f"s{i}", -(i % 20) * DAY) for i in range(8000)])
    with recorded(spark) as stats:
        merge_load("small", [make_action("s7", DAY), make_action("mistake", DAY)])
    assert stats.scanned_rows < 8000 / 3
    merge_load("corrected", [make_action("s7", DAY)])
    assert collect_sorted_rows(table.read().groupBy("step_length").count()) == [
        (1, 7999),
        (2, 1),
    ]


def test_detects_robot_session_across_minute_boundary(spark, tables):
    fast_actions = [make_action("fast", second) for second in [-30] * 15 + [29] * 15]
    slow_actions = [make_action("slow", second) for second in [-30] * 15 + [30] * 15]
    assert collect_sorted_rows(
        robot_sessions(spark, tables(user_visit_action=fast_actions + slow_actions))
    ) == [("fast", 1, 30, 30, at(-30))]


def test_funnel_requires_stage_order_and_allows_equal_timestamps(spark, tables):
    actions = [
        make_action(
            "at once",
            search_keyword="pot",
            click_product_id=1,
            order_product_ids="1",
            pay_product_ids="1",
        ),
        make_action("early click", 0, click_product_id=1),
        make_action("early click", 1, search_keyword="pot"),
        make_action("early click", 2, order_product_ids="1"),
        make_action("idle"),
    ]
    assert collect_sorted_rows(
        purchase_funnel(spark, tables(user_visit_action=actions))
    ) == [(date(2019, 10, 10), 3, 2, 1, 1, 1)]


def test_session_records_round_trip_through_export_and_parse(spark, tables):
    source = tables(
        user_visit_action=[
            make_action(search_keyword="火锅", click_category_id=3),
            make_action(second=9, search_keyword="a b"),
        ],
        user_info=[make_profile(professional="cook", sex="female", city=None)],
    )
    assert collect_sorted_rows(parse_records(session_record_export(spark, source))) == [
        ("s", "a b,火锅", "3", 9, 2, date(2019, 10, 10), 30, "cook", "female", None)
    ]


def test_drift_is_zero_for_unchanged_week_and_reports_most_changed_bucket(spark):
    weekly_lengths = [[2] * 10 + [20] * 10, [2] * 10 + [20] * 10, [20] * 20]
    sessions = [
        (week * 7 * DAY, length, 2)
        for week, lengths in enumerate(weekly_lengths)
        for length in lengths
    ]
    drift_df = compute_weekly_drift(
        create_small_df(spark, sessions, "start int, visit_length int, step_length int")
    )
    unchanged_week, shifted_week = collect_sorted_rows(
        drift_df.filter("measure = 'visit'").select(
            "week", "stability_index", "most_changed_bucket"
        )
    )
    assert unchanged_week[1] == 0
    assert shifted_week[1:] == (pytest.approx(0.4 * math.log(41)), "1s_3s")
