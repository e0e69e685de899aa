"""Tests for parsing and formatting lists, records, messages and JSON. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, to_json

from clickloom.functions.documents import parse_json_object
from clickloom.functions.messages import parse_click_fields, format_click, is_click
from clickloom.functions.records import (
    count_fields,
    format_record,
    get_field,
    set_fields,
)
from clickloom.functions.text import (
    comma_list,
    has_any_token,
    id_set,
    is_empty,
    pad_two_digits,
    small_number,
    trim_commas,
)
from clickloom.sources.frames import create_small_df
from tests.odd_tables import BAD_MESSAGES
from tests.support import evaluate, collect_sorted_rows


def assert_maps(spark, function, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected)), strict=True))
        == expected
    )


def test_id_set_accepts_only_numeric_tokens_of_up_to_18_digits(spark):
    expected = {
        "10,9,10": (9, 10),
        "007,7": (7,),
        ",1,,2,": (1, 2),
        " 1,2 ,-1,+3,null,4.0,٣,5\n": (),
        f"{'9' * 18},{'9' * 19}": (10**18 - 1,),
        "": (),
        None: (),
    }
    assert_maps(spark, id_set, expected)


def test_comma_lists_sort_numbers_by_value_and_text_by_code_point(spark):
    assert evaluate(spark, comma_list, [[10, 9], []], "array<bigint>") == ["9,10", ""]
    assert evaluate(spark, comma_list, [["🎁", "a", "￮", "B"]], "array<string>") == [
        "B,a,￮,🎁"
    ]


def test_has_any_token_requires_exact_match(spark):
    expected = {
        "pot": True,
        "a,pan": True,
        "hot pot": False,
        "a, pot": False,
        "Pot": False,
        "": False,
        None: None,
    }
    assert_maps(spark, lambda text: has_any_token(text, ["pot", "pan"]), expected)
    assert_maps(spark, lambda text: has_any_token(text, []), {"pot": False, "": False})


def test_string_helpers(spark):
    assert_maps(
        spark,
        small_number,
        {"007": 7, "999999999": 999999999, "1234567890": None, "-1": None, "1 ": None},
    )
    assert_maps(spark, trim_commas, {",a,,b,,": "a,,b", "a": "a", ",": ""})
    assert_maps(spark, pad_two_digits, {"7": "07", "12": "12", "123": "123"})
    assert_maps(spark, is_empty, {None: True, "": True, " ": False})


def test_get_field_returns_first_well_formed_match(spark):
    expected = {
        "age=3|age=4": "3",
        "age=|age=x=y|age=7==": "7",
        "page=1|Age=2|age =3": None,
        "sex=m|age= 4\n": " 4\n",
        "age=null": "null",
        None: None,
    }
    assert_maps(spark, lambda record: get_field(record, "age"), expected)


def test_set_fields_preserves_other_fields(spark):
    expected = {
        "a=1||city=x=y|xcity=2|city|": r"a=1||city=$1\|xcity=2|city=$1\|",
        "a=1": "a=1",
        None: None,
    }
    assert_maps(spark, lambda record: set_fields(record, {"city": "$1\\"}), expected)
    assert evaluate(
        spark, lambda record: count_fields(record, ["city"]), list(expected)
    ) == [2, 0, 0]
    with pytest.raises(ValueError, match="would split"):
        set_fields(lit(""), {"city": "a|b"})


def test_format_record_prevents_field_injection(spark):
    expected = {"x|age=9": "city=x age 9|age=3", None: "city=|age=3"}
    assert_maps(
        spark, lambda city: format_record({"city": city, "age": lit(3)}), expected
    )


def test_click_message_requires_exactly_five_numeric_fields(spark):
    assert set(evaluate(spark, is_click, BAD_MESSAGES)) == {False}
    messages = create_small_df(
        spark, [("1572220800000 01 2 3000000001 0",)], "message string"
    )
    clicks = messages.filter(is_click(col("message"))).withColumns(
        parse_click_fields(col("message"))
    )
    assert collect_sorted_rows(clicks.select("user_id", format_click())) == [
        (3000000001, "1572220800000 1 2 3000000001 0")
    ]


def test_parse_json_object_requires_exactly_one_object(spark):
    def round_trip(text):
        return to_json(parse_json_object(text, "a int"))

    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{}]',
        '[{"a": 1}]',
        "{a: 1}",
        "null",
        "",
        None,
    ]
    assert_maps(
        spark,
        round_trip,
        {' {"b": [], "a": 1}\n': '{"a":1}', "{}": "{}", **dict.fromkeys(invalid)},
    )
