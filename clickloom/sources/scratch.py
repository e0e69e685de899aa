"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate tables are written there rather than cached on executors, so they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import ManagedFolder

_application_folders: WeakKeyDictionary = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder that is accessible to all executors and deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        app_folder = ManagedFolder(spark, _get_scratch_root(spark), "clickloom")
        app_folder.remove_on_exit()
        _application_folders[sc] = app_folder.path
    return ManagedFolder(spark, _application_folders[sc], prefix)


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if provided, otherwise the path of a scratch folder for a trial run."""
    return output or create_scratch_folder(spark, prefix).path


def materialize(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed only once.

    This truncates its lineage and lets Spark plan downstream joins from actual file sizes instead of estimates.
    """
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "step")).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationState:
    """Materializes the state of each loop iteration and keeps only the latest on disk."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state. The DataFrame returned by the previous call can no longer be read."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, "iteration"
        )
        materialized = materialize(df, self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
