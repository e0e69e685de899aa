"""Write streams to tables with exactly-once semantics across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickloom.settings import session_defaults
from clickloom.sources.scratch import resolve_output_folder, is_local_mode
from clickloom.sources.versioned import VersionedTable

# Most jobs never drop late data, so their state can outgrow the heap. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Jobs may share a session across threads and must not revert each other's temporary config defaults.
_start_lock = threading.Lock()


class StreamJob:
    """Manages a streaming job's checkpoint and tables, which must stay together in one folder."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        interval: str | None = None,
    ):
        self._spark = spark
        self._folder = resolve_output_folder(spark, output, "stream")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._tables: list[VersionedTable] = []

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> VersionedTable:
        """Register and return a table for this job. Writes are versioned by batch ID, so replays are idempotent."""
        self._tables.append(
            VersionedTable(
                self._spark, f"{self._folder}/{name}", key, schema, partition_by
            )
        )
        return self._tables[-1]

    def maintain(
        self,
        table: VersionedTable,
        stream: DataFrame,
        after_write: Callable[[DataFrame, int], object] | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write each micro-batch's new and updated rows to the table.

        ``prepare`` may aggregate or enrich them first. ``after_write`` receives the stored rows and the batch ID so
        that it can update derived tables.
        """

        def write_batch(df: DataFrame, batch_id: int) -> None:
            if table.latest_version() == batch_id:
                # The write below will be skipped, but Spark advances its state only if the batch is computed.
                df.write.format("noop").mode("append").save()
            changed = table.write(prepare(df) if prepare else df, version=batch_id)
            if after_write is not None:
                after_write(changed, batch_id)

        self.for_each_batch(table, stream, write_batch)

    def for_each_batch(
        self,
        table: VersionedTable,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The checkpoint is stored next to the table."""

        def process_batch(df: DataFrame, batch_id: int) -> None:
            for job_table in self._tables:
                job_table.compact(before=batch_id)
            handler(df, batch_id)

        self._run(
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            table.path,
        )

    def append(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the stream to a plain Parquet table with Spark's file sink, and return that table."""
        path = f"{self._folder}/{name}"
        self._run(
            stream.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path),
            path,
        )
        return self._spark.read.schema(stream.schema).parquet(path)

    def _run(self, writer: DataStreamWriter, table_path: str) -> None:
        options = dict(STATE_STORE_DEFAULTS)
        if is_local_mode(self._spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
            options["spark.sql.shuffle.partitions"] = str(
                self._spark.sparkContext.defaultParallelism
            )
        with _start_lock, session_defaults(self._spark, options):
            query = writer.trigger(**self._trigger).start(
                checkpointLocation=f"{table_path}_checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
