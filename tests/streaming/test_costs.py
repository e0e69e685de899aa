"""Test that I/O per micro-batch, including compaction, does not grow with the number of stored days."""

from __future__ import annotations

import random
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.functions.times import DAY
from clickloom.jobs import JOBS
from clickloom.sources.versioned import VersionedTable
from tests.events import recorded
from tests.support import make_action, assert_matches_sql, make_ad_click, write_tables

USERS_PER_DAY = 300


def make_traffic(
    days: range, users_per_day: int = USERS_PER_DAY
) -> dict[str, list[dict]]:
    rng = random.Random(users_per_day)
    visits = [
        (day * DAY + rng.randrange(9999), rng.randrange(10**12))
        for day in days
        for _ in range(users_per_day)
    ]
    return {
        "user_visit_action": [
            make_action(f"s{user}", second, user, 1, order_product_ids="1")
            for second, user in visits
        ],
        "ad_click_log": [make_ad_click(second, user) for second, user in visits],
    }


@pytest.mark.parametrize(
    "name",
    [
        "ad_audience_stream",
        "ad_order_attribution_stream",
        "page_flow_conversion_stream",
        "session_histogram_stream",
    ],
)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(
        VersionedTable, "compact", partialmethod(VersionedTable.compact, 2)
    )

    def measure_batch_io(history_days: int) -> int:
        source_dir = tmp_path / f"source{history_days}"
        output_dir = tmp_path / f"output{history_days}"
        for rows_by_table in (
            make_traffic(range(1 - history_days, 1)),
            make_traffic(range(1), 3),
            make_traffic(range(1), 4),
        ):
            JOBS[name](
                spark, write_tables(source_dir, **rows_by_table), str(output_dir)
            )
        source = write_tables(source_dir, **make_traffic(range(1), 5))
        with recorded(spark) as stats:
            result_df = JOBS[name](spark, source, str(output_dir))
        assert list(
            output_dir.glob("*/*-since1-*")
        ), "the batch compacted the two before it"
        assert_matches_sql(result_df, name, source)
        return stats.scanned_rows + stats.written_rows

    assert measure_batch_io(30) < measure_batch_io(3) + USERS_PER_DAY / 3


@pytest.mark.parametrize("name", ["finished_visits_stream"])
def test_unchanged_open_rows_are_not_rewritten(spark, tables, output, name):
    def run_and_list_files(ids: range) -> set[Path]:
        actions = [make_action(user=user) for user in ids]
        clicks = [make_ad_click(ad=ad) for ad in ids]
        assert JOBS[name](
            spark, tables(user_visit_action=actions, ad_click_log=clicks), output
        ).isEmpty()
        return set(Path(output).rglob("*.parquet"))

    existing_files = run_and_list_files(range(1, 301))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in run_and_list_files(range(1, 2)) - existing_files
        )
        <= 2
    )
