"""Normalization of non-standard client dates, timestamps and ID lists, and metrics for late-arriving actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    split,
    transform,
    translate,
    trim,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.text import null_if_empty, pad_two_digits, trim_commas
from clickloom.functions.times import (
    is_after,
    is_before,
    is_valid_time,
    parse_date,
    parse_date_key,
    seconds_between,
)
from clickloom.operators.parsing import with_parsed
from clickloom.plans.actions import has_time
from clickloom.sources.schemas import ACTIONS, ID_LISTS
from clickloom.sources.scratch import resolve_output_folder
from clickloom.sources.tables import read_actions
from clickloom.sources.versioned import VersionedTable

_LENIENT_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)[ T](\d\d?)(:\d\d:\d\d)(?:\.\d+)?\z"


def parse_filing_date() -> Column:
    """Parse an action's filing date (the ``date`` column) from dash-separated, slash-separated or date key format."""
    return coalesce(
        parse_date(translate("date", "/", "-")), parse_date_key(col("date"))
    )


def build_normalized_columns() -> dict[str, Column]:
    """Return a normalization expression for each repairable column. Ambiguous values are left unchanged.

    Most values are already well formed, so cheap separator checks let them skip regex matching.
    """
    date = col("date")
    raw_time = col("action_time")
    day, hour, minute_second = (
        regexp_extract(raw_time, _LENIENT_TIME_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_time = concat(day, lit(" "), pad_two_digits(hour), minute_second)
    is_nonstandard = (
        octet_length(raw_time) != len("yyyy-MM-dd HH:mm:ss")
    ) | raw_time.contains("T")
    return {
        "date": coalesce(
            when(
                date.contains("/") | ~date.contains("-"),
                parse_filing_date().cast("string"),
            ),
            date,
        ),
        "action_time": when(
            is_nonstandard & is_valid_time(normalized_time), normalized_time
        ).otherwise(raw_time),
        **{name: _normalize_list(col(name)) for name in ID_LISTS},
    }


def action_format_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the actions to ``output`` with normalized dates, timestamps and ID lists; return repair counts per column.

    Tasks compare dates as strings and skip timestamps with a ``T`` separator or fractional seconds, so normalization
    recovers actions that they would otherwise drop.
    """
    actions = read_actions(spark, source)
    exprs = build_normalized_columns()
    VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'repaired')}/{ACTIONS}"
    ).replace(actions.withColumns(exprs))
    repair_counts = actions.agg(
        count("*").alias("row_count"),
        *(count_if(expr != col(name)).alias(name) for name, expr in exprs.items()),
    )
    return repair_counts.unpivot(
        "row_count", list(exprs), "column_name", "repaired_count"
    ).select("column_name", "row_count", "repaired_count")


def action_filing_lag(spark: SparkSession, source: str) -> DataFrame:
    """Return late and early action counts and the maximum delay for each filing date.

    An action is late if its event time is before its filing date, and early if it is after. Tasks filter by filing
    date, so the delay indicates how long a period's statistics can still change after it ends.
    """
    day = col("filed_on").cast("string")
    event_time = col("action_time")
    day_start = concat(day, lit(" 00:00:00"))
    day_end = concat(day, lit(" 23:59:59"))
    counts_by_time = (
        read_actions(spark, source)
        .filter(has_time())
        .groupBy("date", "action_time")
        .count()
    )
    return (
        with_parsed(counts_by_time, "filed_on", parse_filing_date())
        .groupBy("filed_on")
        .agg(
            F.sum("count").alias("action_count"),
            total(col("count"), is_before(event_time, day_start)).alias("late_count"),
            total(col("count"), is_after(event_time, day_end)).alias("early_count"),
            greatest(F.max(seconds_between(day_start, event_time)), lit(0)).alias(
                "max_delay_seconds"
            ),
        )
    )


def _normalize_list(text: Column) -> Column:
    """Trim the tokens of a comma-separated list and drop empty ones.

    If no tokens remain, keep the original value because it still indicates an order.
    """
    tokens = array_remove(transform(split(text, ","), lambda token: trim(token)), "")
    cleaned = when(
        text.contains(" ") | text.contains(",,"), array_join(tokens, ",")
    ).otherwise(trim_commas(text))
    return coalesce(null_if_empty(cleaned), text)
