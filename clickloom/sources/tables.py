"""Batch and streaming readers for the input tables, using their declared schemas.

A *source* is a folder or ``catalog:<database>``. In a folder, a table is either ``<table>.parquet`` (a single file, a
folder of files, or a folder of ``date=...`` partitions) or, as a fallback, a versioned table ``<table>`` written by a
job. A source may be prefixed with comma-separated override folders, which take precedence for the tables they contain.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom import settings
from clickloom.sources.files import (
    FileStatus,
    get_file_status,
    is_empty_result,
    is_partitioned_by,
)
from clickloom.sources.schemas import (
    ACTIONS,
    TABLE_COLUMNS,
    USERS,
    validate_schema,
    get_schema_ddl,
)
from clickloom.sources.versioned import VersionedTable

CATALOG_PREFIX = "catalog:"
BYTES_PER_BATCH = 256 * 2**30

# Partition column of the warehouse actions table: ``date`` if it is a valid yyyy-MM-dd date, otherwise null.
FILED_UNDER = "filed_under"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table's declared columns, raising ``SchemaMismatch`` if any is missing or has the wrong type."""
    source = _resolve_table_source(spark, source, table)
    path = f"{source}/{table}.parquet"
    in_catalog = source.startswith(CATALOG_PREFIX)
    if not in_catalog and (status := get_file_status(spark, path)):
        _validate_file_schema(spark, path, status, table)
        return (
            spark.read.schema(get_schema_ddl(table))
            .parquet(path)
            .selectExpr(*TABLE_COLUMNS[table])
        )
    folder = (
        _get_catalog_location(spark, source, table)
        if in_catalog
        else _open_versioned_table(spark, source, table).folders()[-1]
    )
    if table == ACTIONS and folder and _is_partitioned_by_day(spark, folder):
        df = _read_partitioned_actions(spark, folder)
    elif in_catalog:
        df = spark.table(_get_catalog_table_name(source, table))
    else:
        df = VersionedTable.open(spark, f"{source}/{table}").read()
    validate_schema(table, dict(df.dtypes))
    return df.selectExpr(*TABLE_COLUMNS[table])


def read_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the page actions table."""
    return read_table(spark, source, ACTIONS)


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the user profiles table. An account may have zero, one or multiple rows."""
    return read_table(spark, source, USERS)


def stream_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added.

    The ``stream.bytes`` setting splits a backlog into multiple micro-batches, limiting the work lost on failure.
    A table written by a job can be streamed only if no later run has overwritten it, as that would duplicate its rows.
    """
    source = _resolve_table_source(spark, source, table)
    max_batch_bytes = settings.get_setting(
        spark, settings.STREAM_BYTES, str(BYTES_PER_BATCH)
    )
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    if source.startswith(CATALOG_PREFIX):
        return reader.table(_get_catalog_table_name(source, table))
    status = get_file_status(spark, f"{source}/{table}.parquet")
    if status is None:
        versioned = _open_versioned_table(spark, source, table)
        if versioned.latest_version() > 0:
            raise ValueError(
                f"{versioned.path} has been rewritten; a stream needs a folder that was written once"
            )
        return reader.schema(get_schema_ddl(table)).parquet(
            *versioned.folders(), recursiveFileLookup=True
        )
    # Spark can stream a single file only if its path is a glob pattern.
    pattern = f"{table}.parquet" if status.is_folder else f"{{{table}.parquet}}"
    return reader.schema(get_schema_ddl(table)).parquet(f"{source}/{pattern}")


def _resolve_table_source(spark: SparkSession, source: str, table: str) -> str:
    """Return the first override folder that contains the table, falling back to the base source."""
    *overrides, base_source = source.split(",")
    for folder in overrides:
        if get_file_status(spark, f"{folder}/{table}.parquet") or get_file_status(
            spark, f"{folder}/{table}"
        ):
            return folder
    return base_source


@lru_cache(maxsize=64)
def _validate_file_schema(
    spark: SparkSession, path: str, status: FileStatus, table: str
) -> None:
    """Validate the Parquet schema against the declared schema. Cached per file status because it runs a Spark job."""
    # The declared schema reads timestamps without a time zone as UTC, and partition values as strings.
    actual_types = {
        name: dtype.removesuffix("_ntz")
        for name, dtype in spark.read.parquet(path).dtypes
    }
    if status.is_folder and is_partitioned_by(spark, path, "date"):
        actual_types["date"] = "string"
    validate_schema(table, actual_types)


def _get_catalog_table_name(source: str, table: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"


def _get_catalog_location(spark: SparkSession, source: str, table: str) -> str | None:
    """Return the storage location of a catalog table, or None for a view."""
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)",
        {"name": _get_catalog_table_name(source, table)},
    )
    return {row.col_name: row.data_type for row in metadata.collect()}.get("Location")


def _open_versioned_table(
    spark: SparkSession, source: str, table: str
) -> VersionedTable:
    versioned = VersionedTable(spark, f"{source}/{table}")
    if versioned.latest_version() is None:
        raise FileNotFoundError(f"{source} holds no table {table}")
    return versioned


def _is_partitioned_by_day(spark: SparkSession, folder: str) -> bool:
    return is_partitioned_by(spark, folder, FILED_UNDER) or is_empty_result(
        spark, folder
    )


def _read_partitioned_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the warehouse actions, deriving ``date`` from the partition column so filters on it prune partitions."""
    df = spark.read.schema(f"{get_schema_ddl(ACTIONS)}, {FILED_UNDER} string").parquet(
        folder
    )
    day = col(FILED_UNDER)
    return (
        df.filter(day.isNotNull())
        .withColumn("date", day)
        .unionByName(df.filter(day.isNull()))
    )
