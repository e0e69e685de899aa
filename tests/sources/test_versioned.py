from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from clickloom.cli import stored_table
from clickloom.sources.frames import create_small_df
from clickloom.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, output):
    return VersionedTable(spark, output, ["key"], SCHEMA)


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, table, output):
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, output).read()


def test_write_upserts_by_key_and_keeps_earlier_versions_readable(table, rows):
    table.write(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.write(rows(("a", 9), (None, 6)), clear=rows(("c", 0)).select("key"))
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 9), ("b", 3)]
    assert collect_sorted_rows(table.read(before=1, where=col("key") == "a")) == [
        ("a", 1),
        ("a", 2),
    ]
    assert collect_sorted_rows(
        table.read(among=rows(("a", 0), ("a", 0), ("c", 0)).select("key"))
    ) == [("a", 9)]


def test_table_can_be_read_without_specifying_key_columns(spark, table, rows, output):
    table.write(rows(("a", 1), ("b", 2)))
    table.write(rows(("a", 3)))
    table.write(rows())
    assert collect_sorted_rows(stored_table(spark, output)) == [("a", 3), ("b", 2)]


def test_write_with_explicit_version_is_idempotent(spark, rows, output):
    log_table = VersionedTable(spark, output)
    log_table.write(rows(("a", 1)), version=3)
    assert collect_sorted_rows(log_table.write(rows(("a", 2)), version=3)) == [("a", 1)]
    log_table.write(rows(("a", 1)), version=4)
    assert collect_sorted_rows(log_table.read()) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="moved past"):
        log_table.write(rows(("a", 1)), version=2)


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = (
        rows(("a", 2), ("b", 0))
        .repartition(2)
        .selectExpr("key", "int(4 / value) AS value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(rows(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_compaction_preserves_rows_and_deletes_only_current_writer_directories(
    spark, table, rows, output
):
    VersionedTable(spark, output, ["key"]).write(rows(("old", 0)))
    [other_writer_dir] = Path(output).iterdir()
    for value in range(6):
        table.write(rows(("a", value), (f"k{value}", value)))
        table.compact(max_commits=2)
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        *((f"k{value}", value) for value in range(6)),
        ("old", 0),
    ]
    assert str(other_writer_dir) in table.superseded()
    assert len(list(Path(output).iterdir())) == 5


def test_compaction_skips_large_base_commit_and_preserves_deletes(spark, table, rows):
    table.write(spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value"))
    [base_commit_dir] = table.folders()
    for value in range(4):
        table.write(rows(("0", value)), clear=rows((f"{value + 1}", 0)).select("key"))
        table.compact(max_commits=2)
    assert table.folders()[:-1] == [base_commit_dir]
    assert collect_sorted_rows(table.read().filter("value < 6")) == [("0", 3), ("5", 5)]
