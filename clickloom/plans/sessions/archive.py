"""Session records in the ``name=value|...`` text format used by legacy systems."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trunc

from clickloom.functions.records import (
    count_fields,
    format_record,
    get_field,
    set_fields,
)
from clickloom.functions.text import MISSING_ID, has_any_token, small_number
from clickloom.functions.times import parse_date_key
from clickloom.operators.parsing import with_parsed
from clickloom.plans.sessions.lengths import as_ratios, length_counts
from clickloom.plans.sessions.rollup import session_full_info
from clickloom.plans.tasks.criteria import build_profile_predicates, build_task_array
from clickloom.plans.tasks.parameters import Task
from clickloom.sources.schemas import SESSION_ARCHIVE
from clickloom.sources.tables import read_table

# Maps column names to record field names, in serialization order.
FIELDS = {
    "session_id": "sessionid",
    "search_keywords": "searchKeywords",
    "click_category_ids": "clickCategoryIds",
    "visit_length": "visitLength",
    "step_length": "stepLength",
    "start_date_key": "startTime",
    "age": "age",
    "professional": "professional",
    "sex": "sex",
    "city": "city",
}


def parse_records(archive: DataFrame) -> DataFrame:
    """Parse each record into typed columns. Missing or malformed fields become null."""
    record = col("full_info")
    raw_fields = [
        get_field(record, name).alias(column)
        for column, name in FIELDS.items()
        if column != "session_id"
    ]
    typed_columns = {
        "visit_length": small_number(col("visit_length")).cast("bigint"),
        "step_length": small_number(col("step_length")).cast("bigint"),
        "start_date_key": parse_date_key(col("start_date_key")),
        "age": small_number(col("age")),
    }
    parsed = with_parsed(archive, "fields", struct(*raw_fields)).select(
        "session_id", "fields.*"
    )
    return parsed.withColumns(typed_columns).withColumnRenamed(
        "start_date_key", "start_date"
    )


def filter_records(records: DataFrame, task: Task) -> DataFrame:
    """Filter parsed records by a task's six criteria, ignoring its date range."""
    predicates = list(build_profile_predicates().values())
    for column, tokens in (
        ("search_keywords", task.keywords),
        ("click_category_ids", task.category_ids),
    ):
        if tokens is not None:
            predicates.append(
                (col(column) != str(MISSING_ID)) & has_any_token(col(column), tokens)
            )
    return (
        records.withColumn("task", build_task_array([task])[0])
        .filter(reduce(and_, predicates))
        .drop("task")
    )


def session_record_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse the archived session records into typed columns."""
    return parse_records(read_table(spark, source, SESSION_ARCHIVE))


def session_record_set_field(
    spark: SparkSession,
    source: str,
    fields: Sequence[str] = ("professional", "city"),
    value: str = "hidden",
) -> DataFrame:
    """Overwrite fields in the archived records. By default, mask occupation and city so the records can be shared."""
    record = col("full_info")
    return read_table(spark, source, SESSION_ARCHIVE).select(
        "session_id",
        set_fields(record, dict.fromkeys(fields, value)).alias("full_info"),
        count_fields(record, fields).alias("fields_set"),
    )


def session_record_export(spark: SparkSession, source: str) -> DataFrame:
    """Serialize the current sessions and their user profiles as records for the archive and its consumers."""
    record = format_record({name: col(column) for column, name in FIELDS.items()})
    return session_full_info(spark, source).select(
        "session_id", record.alias("full_info")
    )


def session_record_monthly_stat(
    spark: SparkSession, source: str, parameters: str | None = None
) -> DataFrame:
    """Report monthly session statistics for archived records matching a task's criteria, to backfill current metrics.

    Records are deduplicated on their parsed fields. Those missing a start date or either length are excluded.
    """
    records = parse_records(read_table(spark, source, SESSION_ARCHIVE)).distinct()
    matching_records = filter_records(records, Task.parse(spark, parameters=parameters))
    valid_records = matching_records.filter(
        "start_date IS NOT NULL AND visit_length IS NOT NULL AND step_length > 0"
    )
    month = trunc("start_date", "month").alias("month")
    return as_ratios(valid_records.groupBy(month).agg(*length_counts()))
