from __future__ import annotations

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from clickloom.functions.times import (
    date_key,
    format_date,
    format_time,
    hour_key,
    is_after,
    is_before,
    is_valid_time,
    minute_key,
    parse_date,
    parse_date_key,
    parse_time,
    seconds_between,
    week_of,
)
from tests.odd_tables import BAD_TIMES
from tests.support import evaluate


def strictly_parsed(text: str) -> int | None:
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d?):(\d\d):(\d\d)", text, re.ASCII)
    try:
        return match and int(
            datetime(*map(int, match.groups()), tzinfo=UTC).timestamp()
        )
    except ValueError:
        return None


def test_parse_time_uses_utc_and_accepts_unpadded_hours(spark):
    # The third timestamp falls in a DST gap in the session time zone.
    texts = [
        "2019-10-10 07:05:09",
        "2019-10-10 7:05:09",
        "2019-03-10 02:30:00",
        "2020-02-29 0:00:00",
    ]
    assert evaluate(spark, parse_time, texts) == [
        1570691109,
        1570691109,
        1552185000,
        1582934400,
    ]


def test_malformed_times_parse_to_null(spark):
    assert set(evaluate(spark, parse_time, BAD_TIMES)) == {None}
    assert set(evaluate(spark, is_valid_time, BAD_TIMES)) == {False}


def test_parse_time_matches_python_reference_on_single_character_edits(spark):
    # Generate synthetic corrupted inputs by inserting, deleting or replacing one character.
    texts = [
        valid[:position] + character + valid[position + n_removed :]
        for valid in (
            "2019-02-28 23:59:59",
            "2000-12-31 4:00:00",
            "0001-01-01 00:00:00",
        )
        for position in range(len(valid) + 1)
        for character in ["", *"0123469 -:+.TZ\n٣"]
        for n_removed in (0, 1)
    ]
    assert evaluate(spark, parse_time, texts) == list(map(strictly_parsed, texts))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (format_time, ["2019-10-10 07:05:09", "1969-12-31 23:59:59"]),
        (format_date, ["2019-10-10", "1969-12-31"]),
        (date_key, ["20191010", "19691231"]),
        (hour_key, ["2019-10-10_07", "1969-12-31_23"]),
        (minute_key, ["201910100705", "196912312359"]),
        (week_of, [date(2019, 10, 7), date(1969, 12, 29)]),
    ],
)
def test_keys_are_padded_and_in_utc(spark, function, expected):
    assert evaluate(spark, function, [1570691109, -1, None], "bigint") == [
        *expected,
        None,
    ]


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    expected = [date(2020, 2, 29), None, None, None, None]
    assert (
        evaluate(
            spark,
            parse_date,
            ["2020-02-29", "2019-02-29", "2020-2-29", "2020-02-29 ", None],
        )
        == expected
    )
    assert (
        evaluate(
            spark,
            parse_date_key,
            ["20200229", "20190229", "2020229", "202002290", None],
        )
        == expected
    )


def test_times_compare_chronologically_not_lexicographically(spark):
    texts = ["2019-10-10 9:59:58", "2019-10-10 10:00:00", "2019-10-11 0:00:00", "soon"]
    reference = "2019-10-10 10:00:00"
    assert evaluate(
        spark, lambda text: seconds_between(text, lit(reference)), texts
    ) == [-2, 0, 50400, None]
    assert evaluate(spark, lambda text: is_before(text, lit(reference)), texts) == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, lambda text: is_after(text, lit(reference)), texts) == [
        False,
        False,
        True,
        None,
    ]
