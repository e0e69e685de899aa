"""Parse and validate JSON task parameters."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from clickloom import settings
from clickloom.functions.documents import parse_json_object
from clickloom.functions.text import ID_TOKEN_PATTERN
from clickloom.sources.frames import create_small_df
from clickloom.sources.schemas import TASKS, get_schema_ddl
from clickloom.sources.tables import read_table

log = logging.getLogger(__name__)

# The task that runs when none is given or configured.
DEFAULT_TASKID = "default"
DEFAULT_PARAMETERS = (
    '{"startDate": "2017-10-20", "endDate": "2019-10-31", "startAge": 20, "endAge": 50,'
    ' "targetPageFlow": "1,2,3,4,5,6,7"}'
)

# Maps task JSON keys to column names.
PARAMETER_COLUMNS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "target_page_flow",
}

# Tasks are hand-written configuration embedded in the query plan, so a larger table is treated as an error.
MAX_TASKS = 10_000

_STATUS_SQL = r"""
    CASE
        WHEN members IS NULL THEN 'bad_json'
        WHEN (start_date RLIKE r'\A\d{4}-\d\d-\d\d\z' AND end_date RLIKE r'\A\d{4}-\d\d-\d\d\z') IS NOT TRUE
            THEN 'bad_dates'
        WHEN start_age NOT RLIKE r'\A\d{1,9}\z' OR end_age NOT RLIKE r'\A\d{1,9}\z' THEN 'bad_age'
        ELSE 'ok'
    END
"""
_ERROR_MESSAGES = {
    "bad_json": "the parameters are not one complete JSON object",
    "bad_dates": "startDate and endDate are required, written yyyy-MM-dd",
    "bad_age": "startAge and endAge must be whole numbers",
}


class InvalidTask(ValueError):
    """Raised when task parameters fail validation."""


@dataclass(frozen=True)
class Task:
    """A validated task. A criterion set to None is disabled; an empty tuple is active and matches nothing."""

    taskid: str
    start_date: str
    end_date: str
    age: tuple[int, int] | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[str, ...] | None = None
    page_flow: tuple[int, ...] = ()

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        taskid: str = DEFAULT_TASKID,
        parameters: str | None = None,
    ) -> Task:
        """Parse a task from a JSON string, using the same validation rules as the task table.

        If ``parameters`` is None, fall back to the ``task.parameters`` setting, then to ``DEFAULT_PARAMETERS``.
        """
        if not taskid:
            raise InvalidTask("a task needs an id")
        if parameters is None:
            parameters = settings.get_setting(
                spark, settings.TASK_PARAMETERS, DEFAULT_PARAMETERS
            )
        [row] = parse_parameters(
            create_small_df(spark, [(taskid, parameters)], get_schema_ddl(TASKS))
        ).collect()
        return cls.from_row(row)

    @classmethod
    def from_row(cls, row: Row) -> Task:
        """Build a task from a row returned by :func:`parse_parameters`."""
        if row.status != "ok":
            raise InvalidTask(
                f"task {row.taskid} is {row.status}: {_ERROR_MESSAGES[row.status]}"
            )
        return cls(
            taskid=row.taskid,
            start_date=row.start_date,
            end_date=row.end_date,
            age=(
                (int(row.start_age), int(row.end_age))
                if row.start_age and row.end_age
                else None
            ),
            professionals=_split_tokens(row.professionals),
            cities=_split_tokens(row.cities),
            sex=row.sex,
            keywords=_split_tokens(row.keywords),
            category_ids=_split_tokens(row.category_ids),
            page_flow=tuple(
                map(int, re.findall(ID_TOKEN_PATTERN, row.target_page_flow or ""))
            ),
        )

    def is_active(self, criterion: str) -> bool:
        """Return whether the task sets this criterion."""
        return getattr(self, criterion) is not None

    def covers_date(self) -> Column:
        """Check whether an action's ``date`` is in the task's range. Sessions that cross a boundary are truncated."""
        return col("date").between(self.start_date, self.end_date)


def parse_parameters(tasks: DataFrame) -> DataFrame:
    """Parse each task into a validation status and ten string parameters, null where missing or empty.

    Keys may be unquoted. The status is ``ok`` or the first error among ``bad_json``, ``bad_dates`` and ``bad_age``.
    """
    params_struct = parse_json_object(
        col("task_param"),
        ", ".join(f"{name} string" for name in PARAMETER_COLUMNS),
        unquoted_keys=True,
    )
    columns = [
        f"nullif(members.{name}, '') AS {column}"
        for name, column in PARAMETER_COLUMNS.items()
    ]
    parsed = tasks.withColumn("members", params_struct).selectExpr(
        "taskid", "members", *columns
    )
    return parsed.selectExpr(
        "taskid", f"{_STATUS_SQL} AS status", *PARAMETER_COLUMNS.values()
    )


def task_params_parse(spark: SparkSession, source: str) -> DataFrame:
    """Read and validate the JSON parameters of every submitted task."""
    return parse_parameters(read_table(spark, source, TASKS))


def load_tasks(spark: SparkSession, source: str) -> list[Task]:
    """Load the valid tasks from the task table, sorted by ID."""
    return build_valid_tasks(load_task_rows(spark, source))


def load_task_rows(spark: SparkSession, source: str) -> list[Row]:
    """Collect all parsed task rows, valid or not. Raise ``InvalidTask`` if they exceed the ``task.limit`` setting."""
    max_tasks = int(settings.get_setting(spark, settings.TASK_LIMIT, str(MAX_TASKS)))
    rows = task_params_parse(spark, source).take(max_tasks + 1)
    if len(rows) > max_tasks:
        raise InvalidTask(
            f"more than {max_tasks} tasks were submitted; split them or raise {settings.TASK_LIMIT}"
        )
    return rows


def build_valid_tasks(rows: list[Row]) -> list[Task]:
    """Build tasks from parsed rows, sorted by ID. Invalid rows are logged with their status and skipped."""
    tasks = []
    for row in rows:
        try:
            tasks.append(Task.from_row(row))
        except InvalidTask as exc:
            log.warning("skipped: %s", exc)
    return sorted(tasks, key=lambda task: task.taskid)


def _split_tokens(text: str | None) -> tuple[str, ...] | None:
    return None if text is None else tuple(token for token in text.split(",") if token)
