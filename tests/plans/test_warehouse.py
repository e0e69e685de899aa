from __future__ import annotations

import uuid
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clickloom.plans.tasks.selection import task_sessions
from clickloom.plans.users.history import user_profile_history
from clickloom.plans.warehouse.erasure import deleted_user_erasure
from clickloom.plans.warehouse.repair import action_format_repair
from clickloom.sources.tables import read_actions, read_table
from tests.support import BASE_TIME, make_action, at, make_profile, collect_sorted_rows


def test_repair_normalizes_only_unambiguous_values(spark, tables, output):
    # These malformed values are synthetic test data.
    actions = [
        make_action(
            "a",
            date="2019/10/10",
            action_time="2019-10-10T7:00:00.25",
            pay_product_ids=" 1, 2,,3,",
        ),
        make_action(
            "b",
            date="20191010",
            action_time="2019-10-10 25:00:00",
            pay_product_ids=" ,",
        ),
        make_action("c", date="10/10/2019", action_time=None),
    ]
    action_format_repair(spark, tables(user_visit_action=actions), output)
    assert collect_sorted_rows(
        read_actions(spark, output).select(
            "session_id", "date", "action_time", "pay_product_ids"
        )
    ) == [
        ("a", "2019-10-10", "2019-10-10 07:00:00", "1,2,3"),
        ("b", "2019-10-10", "2019-10-10 25:00:00", " ,"),
        ("c", "10/10/2019", None, None),
    ]


def make_user_change(
    change_id: int,
    change_kind: str | None,
    user_id: int,
    second: int = 0,
    age: int | None = None,
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": BASE_TIME + timedelta(seconds=second),
        "change_kind": change_kind,
    }
    return metadata | make_profile(user_id, age)


@pytest.fixture
def changing(tables) -> str:
    return tables(
        user_info=[
            make_profile(1, 10),
            make_profile(1, 11),
            make_profile(2, 20),
            make_profile(3, 30),
            make_profile(3, 30),
        ],
        user_info_change=[
            make_user_change(1, "update", 1, second=9, age=12),
            make_user_change(2, "delete", 1, second=5),
            make_user_change(3, "insert", 2, age=21),
            make_user_change(4, "delete", 2),
            make_user_change(5, "DELETE", 3),
            make_user_change(6, "update", 4),
        ],
    )


def test_profile_history_has_gap_while_profile_is_deleted(spark, changing):
    assert collect_sorted_rows(
        user_profile_history(spark, changing).select(
            "user_id", "age", "valid_from", "valid_to"
        )
    ) == [
        (1, 10, None, at(5)),
        (1, 11, None, at(5)),
        (1, 12, at(9), None),
        (2, 20, None, at(0)),
        (3, 30, None, None),
        (4, None, at(0), None),
    ]


def test_erasure_anonymizes_only_currently_deleted_users_and_preserves_all_rows(
    spark, changing, tables, output
):
    tables(
        user_visit_action=[
            make_action(f"s{user}", user=user, search_keyword="pot")
            for user in (1, 2, 2, 3)
        ]
    )
    assert collect_sorted_rows(deleted_user_erasure(spark, changing, output)) == [
        ("2019-10-10", 1, 2, 2)
    ]
    assert collect_sorted_rows(
        read_actions(spark, output).select("session_id", "user_id", "search_keyword")
    ) == [("s1", 1, "pot"), ("s2", -1, None), ("s2", -1, None), ("s3", 3, "pot")]


def test_erasure_covers_pre_login_searches_and_rejects_retaining_earlier_versions(
    spark, changing, tables, output
):
    guest_actions = [
        make_action(session_id, user=-1, search_keyword="pot")
        for session_id in ("deleted", "kept", "")
    ]
    tables(
        user_visit_action=[
            *guest_actions,
            make_action("deleted", 5, user=2),
            make_action("kept", 5, user=1),
            make_action("", user=2),
        ]
    )
    assert collect_sorted_rows(deleted_user_erasure(spark, changing, output)) == [
        ("2019-10-10", 1, 2, 1)
    ]
    searches_df = read_actions(spark, output).filter("search_keyword IS NOT NULL")
    assert collect_sorted_rows(searches_df.select("session_id")) == [("",), ("kept",)]
    with pytest.raises(ValueError, match="earlier versions"):
        deleted_user_erasure(spark, f"{output},{changing}", output)
