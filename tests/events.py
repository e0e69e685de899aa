"""Capture query plans and task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionStats:
    """Executed physical plans and their task metrics."""

    plans: list[str] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    @property
    def scanned_rows(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    @property
    def written_rows(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    @property
    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def largest_shuffle_read(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    @property
    def largest_task_memory(self) -> int:
        return max(task["Peak Execution Memory"] for task in self.tasks)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Yield execution stats for the ``with`` block, populated when the block exits."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    stats = ExecutionStats()
    yield stats
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event":"SparkListenerTaskEnd"')
                and b'"Reason":"Success"' in line
            ):
                stats.tasks.append(json.loads(line)["Task Metrics"])
            elif b"SparkListenerSQLExecutionStart" in line[:100]:
                stats.plans.append(json.loads(line)["physicalPlanDescription"])
