"""Timestamp parsing, comparison and formatting.

The library represents times as epoch seconds (since 1970-01-01 00:00 UTC). These functions are independent of the
session and system time zones.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    substring,
    translate,
    unix_timestamp,
    weekday,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Milliseconds and microseconds per second.
MILLIS = 1000
MICROS = 1_000_000

_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d?:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_start_seconds(day: str) -> int:
    """Return midnight UTC of a ``yyyy-MM-dd`` date in epoch seconds, as a Python int."""
    return int(datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=UTC).timestamp())


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` to epoch seconds, or null if invalid. Single-digit hours are allowed."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), unix_timestamp(text.try_cast("timestamp_ntz"))
    )


def is_valid_time(text: Column) -> Column:
    """Check whether :func:`parse_time` can parse the string. Never returns null."""
    return parse_time(text).isNotNull()


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` to a date, or null if invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_date_key(text: Column) -> Column:
    """Strictly parse ``yyyyMMdd`` to a date, or null if invalid."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(F.length(text) == 8, parse_date(iso_date))


def seconds_between(left: Column, right: Column) -> Column:
    """Return ``left - right`` in seconds for two timestamp strings, or null if either is invalid."""
    return parse_time(left) - parse_time(right)


def is_before(left: Column, right: Column) -> Column:
    """Check whether the left timestamp string is earlier. String comparison would misorder single-digit hours."""
    return seconds_between(left, right) < 0


def is_after(left: Column, right: Column) -> Column:
    """Check whether the left timestamp string is later."""
    return seconds_between(left, right) > 0


def period_index(time: Column, length: int) -> Column:
    """Return the index of the fixed-length period containing the time, counted from the epoch."""
    return floor(time / length)


def to_utc_date(time: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def week_of(time: Column) -> Column:
    """Return the Monday of the week containing the time."""
    day = to_utc_date(time)
    return date_sub(day, weekday(day))


def format_time(time: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (expr(_EPOCH) + time.cast("interval second")).cast("string")


def format_date(time: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd``."""
    return to_utc_date(time).cast("string")


def date_key(time: Column) -> Column:
    """Format epoch seconds as ``yyyyMMdd``."""
    return translate(format_date(time), "-", "")


def hour_key(time: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd_HH``."""
    return translate(substring(format_time(time), 1, 13), " ", "_")


def minute_key(time: Column) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmm``."""
    return translate(substring(format_time(time), 1, 16), "-: ", "")
