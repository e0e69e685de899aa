"""Append-only streaming output: each row is written once, when the watermark finalizes its time range.

Spark's built-in watermark advances after every micro-batch, so it silently drops older rows when an out-of-order
backlog spans several batches. Here the watermark advances only after the job has caught up with its input, and late
rows are stored.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from clickloom.functions.times import DAY, MICROS, period_index
from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import IterationState, resolve_output_folder
from clickloom.sources.versioned import VersionedTable
from clickloom.streaming.runner import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinalizationRule:
    """Defines how input rows are aggregated and finalized. All times are Unix epoch seconds.

    ``summarize`` computes one partial aggregate per value of the ``key`` column and per period, which ends at
    ``until``. ``merge`` combines partials into rows that carry their earliest ``until`` and, in ``closes``, the
    watermark that finalizes them. ``clock`` derives the stream's current event time from those rows. An input row is
    late once the watermark has reached its ``deadline``, which is no later than the end of its period.
    """

    key: str
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    clock: Callable[[DataFrame], int | None]
    deadline: Column


class _WatermarkCutoff(NamedTuple):
    """A watermark and a lower bound on ``until`` for the partial aggregates of rows it has not yet finalized."""

    watermark: int = -(2**63)
    open_from: int = -(2**63)


class FinalizationJob:
    """Maintains ``<name>`` (finalized rows), ``<name>_parts`` (partial aggregates) and ``<name>_late`` (late input).

    Partial aggregates cover all accepted input and live in Spark's state store; a micro-batch writes only those it
    changed. Late rows never reach that state, so a finalized row cannot change, and the newly finalized rows are
    simply those between two watermarks.
    """

    def __init__(
        self,
        stream: DataFrame,
        rule: FinalizationRule,
        name: str,
        output: str | None,
        delay: str,
    ):
        self._spark = spark = stream.sparkSession
        self._stream = stream
        self._rule = rule
        self._delay = round(_interval_to_seconds(spark, delay))
        folder = resolve_output_folder(spark, output, "stream")
        parts_schema = ", ".join(map(" ".join, rule.summarize(stream).dtypes))
        self._job = StreamJob(spark, folder)
        self._parts = self._job.table(
            f"{name}_parts",
            f"{parts_schema}, day bigint",
            ["day", "until", rule.key],
            "day",
        )
        self._late = self._job.table(
            f"{name}_late", ", ".join(map(" ".join, stream.dtypes))
        )
        self._cut_offs = VersionedTable(
            spark,
            f"{folder}/{name}_cut_off",
            schema="watermark bigint, open_from bigint",
        )
        self._final = VersionedTable(spark, f"{folder}/{name}")
        self._scratch = IterationState()

    def run(self, interval: str | None = None) -> DataFrame:
        """Process available input and return all finalized rows, or repeat indefinitely if ``interval`` is set.

        Each pass runs a separate query: a processing-time trigger does not indicate which micro-batch ends a backlog,
        and a running query cannot update the watermark it uses to filter its input.
        """
        while True:
            self._catch_up()
            self._close()
            if interval is None:
                return self._final.read()
            time.sleep(_interval_to_seconds(self._spark, interval))

    def _catch_up(self) -> None:
        is_late = coalesce(self._rule.deadline <= self._cut_off().watermark, lit(False))
        partials = self._rule.summarize(self._stream.filter(~is_late)).withColumn(
            "day", period_index(col("until"), DAY)
        )
        late_rows = self._stream.filter(is_late).select(struct("*").alias("late"))
        combined = partials.select(struct("*").alias("part")).unionByName(
            late_rows, allowMissingColumns=True
        )

        def write_batch(df: DataFrame, batch_id: int) -> None:
            df = self._scratch.advance(df)
            if late_count := self._late.write(
                df.filter("late IS NOT NULL").select("late.*"), version=batch_id
            ).count():
                log.warning(
                    "%d rows came too late and are kept in %s",
                    late_count,
                    self._late.path,
                )
            self._parts.write(
                df.filter("part IS NOT NULL").select("part.*"), version=batch_id
            )

        self._job.for_each_batch(self._parts, combined, write_batch)

    def _close(self) -> None:
        # Finalized rows share their cutoff's version. If the job stops before writing them, the next cutoff covers them.
        version = self._final.latest_version()
        committed = (
            _WatermarkCutoff() if version is None else self._cut_off(before=version + 1)
        )
        partials = self._parts.read(
            where=col("day") >= committed.open_from // DAY
        ).drop("day")
        pending = self._scratch.advance(
            self._rule.merge(partials).filter(col("closes") > committed.watermark)
        )

        watermark = self._cut_off().watermark
        if (event_time := self._rule.clock(pending)) is not None:
            watermark = max(watermark, event_time - self._delay)
        is_final = col("closes") <= watermark
        [open_from] = (
            pending.filter(~is_final).agg(least(F.min("until"), lit(watermark))).first()
        )
        self._cut_offs.replace(
            create_small_df(
                self._spark, [(watermark, open_from)], self._cut_offs.schema
            )
        )
        self._final.compact()
        self._final.write(
            pending.filter(is_final).drop("until", "closes"),
            version=self._cut_offs.latest_version(),
        )

    def _cut_off(self, before: int | None = None) -> _WatermarkCutoff:
        return _WatermarkCutoff(*(self._cut_offs.read(before).first() or ()))


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    """Convert an interval string such as ``10 minutes`` to seconds."""
    micros = unix_micros(timestamp_micros(lit(0)) + lit(interval).try_cast("interval"))
    [duration_micros] = spark.range(1, numPartitions=1).select(micros).first()
    if duration_micros is None:
        raise ValueError(f"not an interval: {interval!r}")
    return duration_micros / MICROS
