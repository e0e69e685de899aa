"""Small edge-case input tables with many ties, duplicates, hot keys and invalid values.

All rows, including the corrupted strings, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

START = datetime(2019, 10, 30, 22, tzinfo=UTC)
USERS = [-1, -7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 3_000_000_001, 3_000_000_002]

BAD_TIMES = [
    None,
    "",
    "unknown",
    "2019-10-31",
    "2019-10-31 24:00:00",
    "2019-02-29 10:00:00",
    "2019-10-31T10:00:00",
    "2019-10-31 10:00:60",
    " 2019-10-31 10:00:00",
    "2019-10-31 10:00:00\n",
    "2019-10-31 10:00:00.5",
    "2019-10-1 10:00:00",
]
KEYWORDS = [
    "pot",
    "hot pot",
    "Pot",
    " pot",
    "a,b",
    "b",
    "x|y",
    "k=v",
    "-1",
    "é",
    "é",
    "火锅",
    "🎁",
    "￮",
    "a\nb",
    "",
]
ID_LISTS = [
    "1",
    "2",
    "1,2",
    "2,1,2",
    "1,2,3",
    "1,2,3,4,5",
    "003,4",
    "1,,2",
    " 1,2",
    "-1",
    "null",
    "9" * 19 + ",5",
    ",",
    "",
]
PRODUCT_DETAILS = [
    '{"product_status": 1}',
    '{"product_status": 0, "x": [1]}',
    '{"product_status": "1"}',
    '{"product_status": 1.5}',
    '{"product_status": 1, "cut',
    '{"product_status": 1} tail',
    '{"old": {"product_status": 1}}',
    "{product_status: 1}",
    '[{"product_status": 1}]',
    '{"product_status": -3}',
    '{"Product_Status": 1}',
    "{}",
    "null",
    "",
    None,
]
TASKS = [
    '{startDate:"2017-10-20", endDate:"2019-10-31", startAge:20, endAge:50, targetPageFlow:"1,2,3,4,5,6,7"}',
    '{"startDate":"2019-10-31", "endDate":"2019-10-31", "startAge":"45", "targetPageFlow":"1,1,2, 3,x,1,"}',
    '{startDate:"2019-10-31", endDate:"2019-11-01", keywords:"-1,b", targetPageFlow:"2,3"}',
    '{startDate:"2019-10-31", endDate:"2019-11-01", keywords:",", sex:null, targetPageFlow:"3"}',
    '{startDate:"2019-01-01", endDate:"2020-01-01", professionals:"-1,cook,", cities:"b"}',
    '{startDate:"2019-01-01", endDate:"2020-01-01", sex:"female", categoryIds:"-1,02,3", keywords:"pot"}',
    '{startDate:"2019-11-02", endDate:"2019-10-01", targetPageFlow:"1,2"}',
    '{startDate:"2019-10-01", endDate:"2019-11-30", startAge:-1, endAge:50}',
    '{startdate:"2019-10-01", endDate:"2019-11-30"}',
    '{startDate:"2019-10-01", endDate:"2019-11-30"} tail',
    '{startDate:"2019-10-01", endDate:"2019-11-30", sex',
    '[{"startDate":"2019-10-01", "endDate":"2019-11-30"}]',
    "{}",
    "7",
    "",
    None,
]
ARCHIVE_RECORDS = [
    "sessionid=a|searchKeywords=x,y|clickCategoryIds=1|visitLength=5|stepLength=2|startTime=20190701|age=3|city=c",
    "age=|age=x=y|age=7==|age=8",
    "city|city=|City=a|xcity=b|city=c=d|",
    "professional==a|sex= m |age=-1|visitLength=007",
    "startTime=20190230|stepLength=1234567890|city=null",
    "startTime=2019071|searchKeywords=a\nb",
    "|",
    "=",
    "",
    None,
]
BAD_MESSAGES = [
    None,
    "",
    "1 2 3 4",
    "1 2 3 4 5 6",
    "1 2 3 4 5 ",
    "1  2 3 4 5",
    "1 -2 3 4 5",
    "1 2 3 4 5\n",
    "1" * 14 + " 2 3 4 5",
]

EXTREME_IDS = [-(2**63), 2**63 - 1, -2]
EXTREME_INSTANTS = [
    datetime(year, 12, 31, 22, 59, 59, 999_999, tzinfo=UTC)
    for year in (1500, 1969, 9998)
]
EXTREMES = {
    **dict.fromkeys(
        ["user_id", "page_id", "click_category_id", "click_product_id", "product_id"],
        EXTREME_IDS,
    ),
    **dict.fromkeys(
        ["order_category_ids", "order_product_ids", "pay_product_ids"],
        ["9" * 18, "0," + "9" * 18],
    ),
    **dict.fromkeys(["changed_at", "received_at"], EXTREME_INSTANTS),
    "date": [
        "0001-01-01",
        "9999-12-31",
        "2019-10-30 ",
        "2019-10-3%",
        "..",
        "__HIVE_DEFAULT_PARTITION__",
        "日" * 300,
    ],
    "session_id": [" ", "🎁", "￮", "s1\0", "x" * 5000],
    "action_time": [
        "0001-01-01 0:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ],
    "search_keyword": ["\0", "," * 50, "a" * 20_000],
    "age": [-(2**31), 2**31 - 1],
    "message": ["0 0 0 0 0", " ".join(["9" * 13] + ["9" * 18] * 4)],
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "user_visit_action": _make_actions(rng),
        "user_info": [_make_profile(rng, rng.choice(USERS[:-1])) for _ in range(16)]
        + [_make_profile(rng, 7) | {"age": 20}] * 2,
        "user_info_change": [
            _make_profile(rng, rng.choice(USERS))
            | {
                "change_id": change_id,
                "changed_at": START
                + timedelta(
                    hours=rng.randrange(0, 60, 6), microseconds=rng.choice([0, 0, 1])
                ),
                "change_kind": rng.choice(
                    ["insert", "update", "update", "delete", "DELETE", None]
                ),
            }
            for change_id in rng.sample(range(100), 25)
        ],
        "product_info": [
            {
                "product_id": i % 16,
                "product_name": rng.choice(["b", "a", "É", None]),
                "extend_info": details,
            }
            for i, details in enumerate(PRODUCT_DETAILS + PRODUCT_DETAILS[:4])
        ],
        "city_info": [_make_city(city_id) for city_id in range(4)],
        "ad_click_log": _make_messages(rng),
        "session_archive": [
            {"session_id": "a", "full_info": record} for record in ARCHIVE_RECORDS * 2
        ],
        "analysis_task": [
            {"taskid": f"t{i}", "task_param": task_param}
            for i, task_param in enumerate(TASKS)
        ],
    }


def _make_actions(rng: random.Random) -> list[dict]:
    rows = []
    sessions = [("crawler", 700), (None, 20), ("", 20)]
    sessions += [(f"s{n}", rng.choice([1, 1, 3, 5, 8, 20, 45])) for n in range(120)]
    for session_id, action_count in sessions:
        user_id = 7 if session_id == "crawler" else rng.choice(USERS)
        event_time = START + timedelta(hours=rng.randrange(0, 48, 3))
        page_id = rng.choice([0, 1, 1])
        gap_seconds = rng.choice(
            [[0, 0, 1], [0, 1, 2, 59, 60], [0, 5, 600, 1800, 1801], [1, 30, 86400]]
        )
        for _ in range(action_count):
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 0, 1, 1, 2, 900] if session_id == "crawler" else gap_seconds
                )
            )
            row = _make_action(rng, event_time) | {
                "session_id": session_id,
                "page_id": page_id,
            }
            row["user_id"] = (
                user_id if rng.random() < 0.99 else rng.choice([-1, -1, *USERS[:5]])
            )
            rows += [row] * rng.choice([1] * 12 + [2, 4])
            page_id = page_id % 7 + 1 if rng.random() < 0.75 else rng.randrange(9)
    rng.shuffle(rows)
    return rows


def _make_action(rng: random.Random, event_time: datetime) -> dict:
    def sample_or_none(probability: float, values):
        return rng.choice(values) if rng.random() < probability else None

    partition_date = event_time + timedelta(days=rng.random() < 0.1)
    formatted_time = rng.choice(
        [
            f"{event_time:%Y-%m-%d %H:%M:%S}",
            f"{event_time:%Y-%m-%d} {event_time.hour}:{event_time:%M:%S}",
        ]
    )
    return {
        "date": (
            rng.choice([f"{partition_date:%Y/%m/%d}", "2019-10-32", ""])
            if rng.random() < 0.02
            else f"{partition_date:%Y-%m-%d}"
        ),
        "action_time": rng.choice(BAD_TIMES) if rng.random() < 0.04 else formatted_time,
        "search_keyword": sample_or_none(0.25, KEYWORDS),
        "click_category_id": sample_or_none(0.5, range(-1, 14)),
        "click_product_id": sample_or_none(
            0.6, [-1, *range(8), *range(8), *range(8), rng.randrange(20)]
        ),
        "order_category_ids": sample_or_none(0.15, ID_LISTS),
        "order_product_ids": sample_or_none(0.15, ID_LISTS),
        "pay_category_ids": sample_or_none(0.08, ID_LISTS),
        "pay_product_ids": sample_or_none(0.05, ID_LISTS),
        "city_id": rng.randrange(-1, 5),
    }


def _make_profile(rng: random.Random, user_id: int) -> dict:
    return {
        "user_id": user_id,
        "username": rng.choice(["u", "o'brien", "", None]),
        "name": rng.choice(["Zoë", "x" * 40_000, None]),
        "age": rng.choice([None, -1, 19, 20, 35, 35, 50, 51]),
        "professional": rng.choice(["cook", "Cook", "a,cook", "-1", "p=q|r", "", None]),
        "city": rng.choice(["a,b", "b", " b", "*", "", None]),
        "sex": rng.choice(["female", "female", "male", "female ", "Female", "", None]),
    }


def _make_city(city_id: int) -> dict:
    province = {"province_id": city_id // 2, "province_name": f"p{city_id}"}
    return {
        "city_id": city_id,
        "city_name": f"c{city_id % 3}",
        **province,
        "area": "ab"[city_id % 2],
    }


def _make_messages(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(700):
        event_time = START + timedelta(
            minutes=rng.randrange(0, 3000, 10), milliseconds=rng.choice([0, 0, 1, -1])
        )
        user_id, ad_id = rng.choice(
            [(7, 1), (2, rng.randrange(2)), (rng.randrange(12), rng.randrange(6))]
        )
        millis = (
            round(event_time.timestamp() * 1000)
            if rng.random() < 0.98
            else rng.randrange(10**6)
        )
        payload = f"{millis} {rng.randrange(3)} {rng.randrange(5)} {user_id} {ad_id}"
        for variant in [payload, payload, payload.replace(" ", " 00")][
            : rng.choice([1, 1, 1, 2, 3])
        ]:
            delay = timedelta(seconds=rng.choice([-5, 0, 1, 3600, 3601, 90_000]))
            messages.append(
                (
                    event_time + delay,
                    rng.choice(BAD_MESSAGES) if rng.random() < 0.04 else variant,
                )
            )
    rng.shuffle(messages)
    return [
        {"message_id": i, "received_at": received_at, "message": payload}
        for i, (received_at, payload) in enumerate(messages)
    ]


def make_extreme_tables(seed: int = 3) -> dict[str, list[dict]]:
    """Return the edge-case tables with about 10% of each ``EXTREMES`` column replaced by boundary values."""
    rng = random.Random(seed)
    tables = make_edge_case_tables(seed)

    def inject_extreme_values(row: dict) -> dict:
        return row | {
            column: rng.choice(EXTREMES[column])
            for column in row
            if column in EXTREMES and rng.random() < 0.1
        }

    return {
        name: rows if name == "city_info" else list(map(inject_extreme_values, rows))
        for name, rows in tables.items()
    }
