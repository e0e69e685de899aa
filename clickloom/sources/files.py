"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """The type (file or folder) and modification time of a path."""

    is_folder: bool
    modified_ms: int


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def get_file_status(spark: SparkSession, location: str) -> FileStatus | None:
    """Return the status of a file or folder, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    status = file_system.getFileStatus(path)
    return FileStatus(status.isDirectory(), status.getModificationTime())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def is_partitioned_by(spark: SparkSession, folder: str, column: str) -> bool:
    """Return whether the folder has Hive-style ``<column>=<value>`` partitions."""
    return len(_glob(spark, f"{folder}/{column}=*")) > 0


def is_empty_result(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains only a ``_SUCCESS`` marker, as it does after an empty partitioned write."""
    return (
        len(_glob(spark, f"{folder}/*")) == 1
        and get_file_status(spark, f"{folder}/_SUCCESS") is not None
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``parent`` that contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.getPath().getParent().getName()
        for marker in _glob(spark, f"{parent}/*/_SUCCESS")
    )


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
