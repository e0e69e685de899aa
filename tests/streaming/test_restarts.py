"""Test that streaming jobs match the full-input result regardless of micro-batch boundaries or crash points."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest

from clickloom.jobs import JOBS
from clickloom.sources.schemas import ACTIONS, AD_CLICK_LOG
from clickloom.sources.versioned import VersionedTable
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, configured, stopping_at


@pytest.fixture
def deliveries(tables) -> Iterator[str]:
    """On each iteration, append a third of the edge-case events, out of event-time order, and yield the source path."""
    rows_by_table = make_edge_case_tables(seed=2)
    stream_rows = {table: rows_by_table.pop(table) for table in (ACTIONS, AD_CLICK_LOG)}
    tables(**rows_by_table)
    return (
        tables(**{table: stream_rows[table][part::3] for table in stream_rows})
        for part in range(3)
    )


def drop_last_batch_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    last_commit = max(Path(output).glob("*_checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", ["session_histogram_stream", "page_flow_conversion_stream"]
)
def test_processes_backlog_with_compaction_between_micro_batches(
    spark, deliveries, output, monkeypatch, name
):
    *_, source = deliveries
    original_compact = VersionedTable.compact
    monkeypatch.setattr(
        VersionedTable,
        "compact",
        lambda table, before: original_compact(table, 2, before),
    )
    with configured(spark, {"spark.clickloom.stream.bytes": "1"}):
        assert_matches_sql(JOBS[name](spark, source, output), name, source)
    assert len(list(Path(output).glob("*_checkpoint/commits/[0-9]*"))) == 4


@pytest.mark.parametrize("name", ["finished_visits_stream"])
def test_out_of_order_backlog_matches_batch_result_after_crashes(
    spark, deliveries, output, name
):
    *_, source = deliveries
    with configured(spark, {"spark.clickloom.stream.bytes": "1"}):
        # Crash during the third batch, before writing the cutoff, and between writing the cutoff and the final rows.
        for method, call_number in (("write", 6), ("replace", 1), ("write", 1)):
            with stopping_at(VersionedTable, method, call_number):
                JOBS[name](spark, source, output)
        drop_last_batch_commit(output)
        finalized_df = JOBS[name](spark, source, output)
    assert not finalized_df.isEmpty()
    assert_matches_sql(finalized_df, name, source)
    [late_table_path] = Path(output).glob("*_late")
    assert VersionedTable.open(spark, str(late_table_path)).read().isEmpty()
