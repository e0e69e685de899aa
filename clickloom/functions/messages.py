"""Ad-click message format: ``epoch_millis province city user ad``, five integers separated by single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, get, split

CLICK_FIELDS = ("click_ms", "province_id", "city_id", "user_id", "ad_id")


def is_click(message: Column) -> Column:
    """Check whether a message matches the five-integer format exactly, without trimming. Never returns null."""
    return message.isNotNull() & message.rlike(r"\A[0-9]{1,13}(?: [0-9]{1,18}){4}\z")


def parse_click_fields(message: Column) -> dict[str, Column]:
    """Parse a message validated by :func:`is_click` into five named columns. A null message yields null fields."""
    tokens = split(message, " ")
    return {
        name: get(tokens, index).try_cast("bigint")
        for index, name in enumerate(CLICK_FIELDS)
    }


def format_click() -> Column:
    """Serialize the five click columns as a message."""
    return concat_ws(" ", *CLICK_FIELDS)
