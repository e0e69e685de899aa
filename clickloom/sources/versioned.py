"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes existing data before writing, so a failure in between loses the table. Here each write
creates a new numbered folder, which becomes visible only once Spark has written its ``_SUCCESS`` marker. A ``full``
folder is a complete snapshot; a ``changes`` folder contains only the rows of one write, so write cost depends only on
the size of that write. A ``since<version>`` folder is a compaction of multiple ``changes`` folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom.sources.files import (
    ManagedFolder,
    list_completed_folders,
    get_folder_size,
)
from clickloom.sources.frames import create_small_df

MAX_OPEN_COMMITS = 32

_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"
_COMMIT, _CLEARED = "_commit", "_cleared"


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str

    @property
    def first(self) -> int:
        """The earliest version that this commit covers, or -1 for a full snapshot."""
        return (
            -1
            if self.kind == _FULL
            else (
                self.version if self.kind == _CHANGES else int(self.kind[len(_SINCE) :])
            )
        )


class VersionedTable:
    """A versioned Parquet table stored under ``path``.

    With a ``key``, writes are upserts that replace all existing rows with matching keys. Without one, writes append.
    A ``schema`` (DDL string) allows the table to be read before its first write, and filters on the ``partition_by``
    column prune partitions.

    A writer that may retry, such as a restarted stream, passes ``version`` to make its writes idempotent: a version
    that is already committed is skipped. Explicitly versioned writes and :meth:`compact` assume a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.partition_by = partition_by
        self._written: list[ManagedFolder] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table, restoring its key columns from the stored metadata."""
        table = cls(spark, path)
        if not (commits := table._commits()):
            raise FileNotFoundError(f"no table has been written to {path}")
        return cls(spark, path, table._scan(commits).schema[_COMMIT].metadata["key"])

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``where`` (a predicate) and ``among`` (a DataFrame to semi-join on all its columns) filter rows before commits
        are merged. For a keyed table, they must reference only key columns.
        """
        commits = self._commits(before)
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_small_df(self.spark, [], self.schema)
        return _filter_live_rows(self._merge(commits, where, among))

    def write(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert or append ``df`` and return the committed rows. Existing rows for keys in ``clear`` are deleted."""
        return self._commit(df, _CHANGES, version, clear)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` as a full snapshot and return the committed rows."""
        return self._commit(df, _FULL, version)

    def compact(
        self, max_commits: int = MAX_OPEN_COMMITS, before: int | None = None
    ) -> None:
        """Compact recent commits preceding version ``before`` if a read would merge more than ``max_commits``.

        Compaction starts at the oldest commit that is no larger than all later commits combined. The bulk of the table
        is therefore untouched until an equal amount of new data has been written, and each row is rewritten only a
        logarithmic number of times.
        """
        commits = self._commits(before)
        if len(commits) <= max_commits:
            return
        sizes = [
            get_folder_size(self.spark, f"{self.path}/{commit.name}")
            for commit in commits
        ]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes),
        )
        start = min(start, len(commits) - 2)
        merged = self._merge(commits[start:]).drop(_COMMIT)
        kind = f"{_SINCE}{commits[start].first}" if start else _FULL
        self._store(
            merged if start else merged.filter(~col(_CLEARED)),
            kind,
            commits[-1].version,
        )

    def folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return [f"{self.path}/{commit.name}" for commit in self._commits()]

    def superseded(self) -> list[str]:
        """Return the folders that are no longer part of the current snapshot, for a retention job to delete."""
        return sorted(
            {f"{self.path}/{commit.name}" for commit in self._history()}
            - set(self.folders())
        )

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        clear: DataFrame | None = None,
    ) -> DataFrame:
        history = self._history()
        next_version = history[-1].version + 1 if history else 0
        if version is None or version >= next_version:
            flagged = df.withColumn(_CLEARED, lit(False))
            if clear is not None:
                flagged = flagged.unionByName(
                    clear.withColumn(_CLEARED, lit(True)), allowMissingColumns=True
                )
            commit = self._store(
                flagged, kind, next_version if version is None else version
            )
        else:
            commit = next(
                (commit for commit in history if commit[:2] == (version, kind)), None
            )
            if commit is None:
                raise ValueError(
                    f"{self.path} has already moved past version {version}"
                )
        return _filter_live_rows(self._load([commit], df.schema))

    def _store(self, flagged: DataFrame, kind: str, version: int) -> _Commit:
        if kind != _CHANGES:
            self._remove_own_superseded()
        folder = ManagedFolder(self.spark, self.path, f"{version:012d}-{kind}")
        df = flagged.select(
            "*", lit(folder.name).alias(_COMMIT, metadata={"key": self.key})
        )
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder.path, partitionBy=self.partition_by)
        self._written.append(folder)
        return _Commit(version, kind, folder.name)

    def _remove_own_superseded(self) -> None:
        """Delete superseded folders written by this instance.

        Cleanup lags by one overwrite or compaction, which gives in-flight readers time to finish.
        """
        superseded = self.superseded() if self._written else []
        for folder in [folder for folder in self._written if folder.path in superseded]:
            folder.remove()
            self._written.remove(folder)

    def _history(self) -> list[_Commit]:
        parsed_names = [
            (name.split("-"), name)
            for name in list_completed_folders(self.spark, self.path)
        ]
        commits = (
            _Commit(int(parts[0]), parts[1], name) for parts, name in parsed_names
        )
        return sorted(commits, key=lambda commit: (commit.version, -commit.first))

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """Return the commits that have not been superseded by a later snapshot or compaction."""
        active_commits: list[_Commit] = []
        for commit in self._history():
            if before is None or commit.version < before:
                while (
                    commit.kind != _CHANGES
                    and active_commits
                    and active_commits[-1].version >= commit.first
                ):
                    active_commits.pop()
                active_commits.append(commit)
        return active_commits

    def _merge(
        self,
        commits: Sequence[_Commit],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the commits, keeping each key's rows from the latest commit that contains it."""
        df = self._scan(commits, where, among)
        if not self.key or len(commits) == 1:
            return df
        latest_commits = (
            self._scan(commits[1:], where, among)
            .groupBy(*self.key)
            .agg(F.max(_COMMIT).alias(_COMMIT))
        )
        join_conditions = [
            col(f"row.{name}").eqNullSafe(col(f"newest.{name}")) for name in self.key
        ]
        join_conditions.append(col(f"row.{_COMMIT}") < col(f"newest.{_COMMIT}"))
        return df.alias("row").join(
            latest_commits.alias("newest"), join_conditions, "left_anti"
        )

    def _scan(
        self,
        commits: Sequence[_Commit],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        df = self._load(
            commits, StructType.fromDDL(self.schema) if self.schema else None
        )
        if where is not None:
            df = df.filter(where)
        return (
            df
            if among is None
            else df.join(among, among.columns, "left_semi").select(*df.columns)
        )

    def _load(self, commits: Sequence[_Commit], schema: StructType | None) -> DataFrame:
        # Without this option, Spark fails when reading multiple partitioned folders at once.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        if schema is not None:
            reader = reader.schema(
                StructType(list(schema)).add(_CLEARED, "boolean").add(_COMMIT, "string")
            )
        df = reader.parquet(*(f"{self.path}/{commit.name}" for commit in commits))
        return (
            df.select(*schema.names, _CLEARED, _COMMIT)
            if schema and self.partition_by
            else df
        )


def _filter_live_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_CLEARED)).drop(_CLEARED, _COMMIT)
