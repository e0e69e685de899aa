"""Test helpers for building small input tables and comparing results with reference SQL."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.definitions import load_sql_definition
from clickloom.sources.frames import create_small_df
from clickloom.sources.schemas import TABLE_COLUMNS

BASE_TIME = datetime(2019, 10, 10, 12, tzinfo=UTC)

_message_ids = count()
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_action(
    session_id: str | None = "s",
    second: int = 0,
    user: int = 1,
    page: int = 0,
    **columns,
) -> dict:
    """Build an action row timestamped ``second`` seconds after ``BASE_TIME``."""
    event_time = BASE_TIME + timedelta(seconds=second)
    row = {
        "date": f"{event_time:%Y-%m-%d}",
        "action_time": f"{event_time:%Y-%m-%d %H:%M:%S}",
        "city_id": 0,
    }
    return row | {"session_id": session_id, "user_id": user, "page_id": page} | columns


def make_profile(user: int = 1, age: int | None = 30, **columns) -> dict:
    return {"user_id": user, "age": age} | columns


def make_task_json(**overrides) -> str:
    """Return JSON task parameters covering all of 2019, with the given fields added or overridden."""
    return json.dumps({"startDate": "2019-01-01", "endDate": "2019-12-31"} | overrides)


def make_ad_click(
    second: float = 0, user: int = 1, ad: int = 1, delay: float = 0
) -> dict:
    """Build a log row for an ad click ``second`` seconds after ``BASE_TIME``, received ``delay`` seconds later."""
    event_time = BASE_TIME + timedelta(seconds=second)
    message = f"{round(event_time.timestamp() * 1000)} 0 0 {user} {ad}"
    return {
        "message_id": next(_message_ids),
        "received_at": event_time + timedelta(seconds=delay),
        "message": message,
    }


def at(second: float) -> datetime:
    """Return ``BASE_TIME`` plus ``second`` seconds as a naive UTC datetime, matching :func:`collect_sorted_rows`."""
    return (BASE_TIME + timedelta(seconds=second)).replace(tzinfo=None)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    kind: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_df(spark, enumerate(values), f"place int, value {kind}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.repartition(1).select("place", column_fn(col("value")))
        )
    ]


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table].items()}
        ),
    )


def write_tables(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to every input table (empty unless rows are given) and return the source path."""
    for table in TABLE_COLUMNS:
        table_dir = source_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Spark ignores underscore-prefixed files, so write then rename to keep a running stream from reading a partial file.
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), table_dir / f"_{file_name}"
        )
        (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(source_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the source."""
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = Path(source) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_query(source: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Run SQL in DuckDB over the input tables, their cleaned views (e.g. ``session_actions``) and named DataFrames."""
    connection = connect_duckdb(source)
    for name in ("session_actions", "user_actions", "ad_clicks", "page_moves"):
        connection.execute(f"CREATE VIEW {name} AS {load_sql_definition(name)}")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps and floats rounded to 12 significant digits."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)),
        key=_sort_key,
    )


def assert_matches_sql(df: DataFrame, name: str, source: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the named SQL definition, ignoring row order."""
    expected = connect_duckdb(source).sql(load_sql_definition(name))
    expected_dtypes = list(
        zip(expected.columns, map(_to_spark_type, expected.types), strict=True)
    )
    assert df.dtypes == expected_dtypes, f"{df.dtypes} should be {expected_dtypes}"
    actual_rows = Counter(collect_sorted_rows(df))
    expected_rows = Counter(
        tuple(map(_normalize_value, row)) for row in expected.fetchall()
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected[:3]}, missing rows: {missing[:3]}"


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner: object, name: str, call: int) -> Iterator[None]:
    """Patch a function to crash on the given call (1-based) and assert that the block raises that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **options):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield


def _to_spark_type(kind) -> str:
    type_name = str(kind).lower()
    return {"varchar": "string", "integer": "int", "bigint[]": "array<bigint>"}.get(
        type_name, type_name
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
