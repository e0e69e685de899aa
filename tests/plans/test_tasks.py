"""Test task parameters and filter criteria. A task must select the same sessions individually and in a batch."""

from __future__ import annotations

import pytest
from clickloom.plans.sessions.rollup import session_full_info
from clickloom.plans.tasks.parameters import InvalidTask, Task
from clickloom.plans.tasks.selection import task_sessions
from tests.support import make_action, configured, make_profile, make_task_json

PROFILE_ROWS = [
    make_profile(1, 20, professional="cook", city="x|y=z", sex="female"),
    make_profile(2, 50, professional="nurse,cook", city=" x", sex="Female"),
    make_profile(3, 51, professional="-1", city="", sex="male"),
    make_profile(4, None),
]
ACTION_ROWS = [
    make_action("a", user=1, search_keyword="hot pot", click_category_id=23),
    make_action("b", user=2, search_keyword="pot,pan", click_category_id=-1),
    make_action("c", user=3, search_keyword="-1", click_category_id=2),
    make_action("d", user=4, search_keyword="-1"),
    make_action("d", user=4, search_keyword="it's"),
]

# Pairs of (task filter criteria, expected session IDs).
SELECTION_CASES = [
    ({}, "abcd"),
    (
        {
            "startAge": "",
            "endAge": None,
            "professionals": "",
            "cities": "",
            "sex": "",
            "keywords": "",
        },
        "abcd",
    ),
    ({"startAge": 20, "endAge": "50"}, "ab"),
    ({"startAge": 45}, "abcd"),
    ({"startAge": 50, "endAge": 20}, ""),
    ({"startAge": 0, "endAge": 20}, "a"),
    ({"professionals": "cook,"}, "ab"),
    ({"professionals": "-1,Cook"}, ""),
    ({"cities": "x|y=z,x"}, "a"),
    ({"cities": ","}, ""),
    ({"sex": "female"}, "a"),
    ({"keywords": "pot,it's"}, "bd"),
    ({"keywords": "-1"}, "d"),
    ({"keywords": ","}, ""),
    ({"categoryIds": "023,2,-1,x,99999999999999999999"}, "c"),
    (
        {"startAge": 20, "endAge": 60, "professionals": "cook", "categoryIds": "23,2"},
        "a",
    ),
]


def test_parses_default_task_from_spark_conf_with_unquoted_keys(spark):
    text = '{startDate:"2019-10-01", endDate:"2019-10-02", startAge:1, endAge:"2", targetPageFlow:"3, 4,x,3,", x:[]}'
    with configured(spark, {"spark.clickloom.task.parameters": text}):
        assert Task.parse(spark) == Task(
            "default", "2019-10-01", "2019-10-02", age=(1, 2), page_flow=(3, 3)
        )


# These invalid parameters are synthetic test data.
@pytest.mark.parametrize(
    ("text", "status"),
    [
        ('{startDate:"2019-10-01", endDat', "bad_json"),
        ("", "bad_json"),
        ('{startDate:"2019-10-01"}', "bad_dates"),
        (make_task_json(endDate="2019-10-31' OR '1'='1"), "bad_dates"),
        (make_task_json(startAge="twenty"), "bad_age"),
    ],
)
def test_rejects_invalid_parameters(spark, text, status):
    with pytest.raises(InvalidTask, match=status):
        Task.parse(spark, parameters=text)
