"""Spark helpers shared by the operators: input columns, chunked Arrow processing and intermediate table storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.texts import Texts
from clickloom.settings import session_defaults
from clickloom.sources.scratch import materialize, create_scratch_folder

MB = 2**20
MAX_ID = 2**63 - 1

# Struct column that holds the caller's passthrough columns while an operator runs.
PASSTHROUGH_COL = "carried"


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def doc_order_key() -> Column:
    """Return the sort key that determines document precedence: ``doc_id`` ascending, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("seniority")


def hash128(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the columns. A 64-bit hash would collide at a few billion rows."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(salt), *columns)), 16, "0") for salt in (0, 1))
        )
    )


def row_key() -> Column:
    """Return a join key that tolerates duplicate and null IDs. Only rows with the same ID and text share a key."""
    return hash128(doc_order_key(), sanitize_text()).alias("row_key")


def total_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row so that empty documents still count."""
    return (
        docs_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )


def pack_passthrough(keep: Sequence[str], id_col: str = "doc_id") -> Column:
    """Pack the ID and ``keep`` columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(*(col(f"`{name}`") for name in dict.fromkeys([id_col, *keep]))).alias(
        PASSTHROUGH_COL
    )


def passthrough_schema(df: DataFrame, result_ddl: str) -> StructType:
    """Build an output schema from the DataFrame's passthrough struct followed by the ``result_ddl`` fields."""
    return StructType([df.schema[PASSTHROUGH_COL], *StructType.fromDDL(result_ddl)])


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Flatten the passthrough struct into columns, dropping any that share a name with a result column."""
    result_cols = [name for name in df.columns if name != PASSTHROUGH_COL]
    passthrough_cols = [
        name
        for name in df.schema[PASSTHROUGH_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(PASSTHROUGH_COL)[name].alias(name) for name in passthrough_cols),
        *result_cols,
    )


def make_table_builder(schema: str | StructType) -> Callable[[Sequence], pa.Table]:
    """Return a function for tasks that builds an Arrow table with this schema from NumPy, Arrow or Python columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 4 * MB, row_bytes: int = 64
) -> Iterator[pa.Table]:
    """Rebatch a partition into Arrow tables, each ending with the row that reaches ``chunk_bytes``.

    A row's size is the byte length of its ``text`` plus ``row_bytes``. Memory use therefore scales with the chunk size
    or the longest document, and chunk boundaries do not depend on how Spark batches the rows.
    """
    pending, threshold = [], chunk_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_bytes
        )
        start = 0
        while (end := int(np.searchsorted(cumulative_bytes, threshold)) + 1) <= len(
            cumulative_bytes
        ):
            yield pa.Table.from_batches([*pending, batch[start:end]])
            pending = []
            start = end
            threshold = cumulative_bytes[end - 1] + chunk_bytes
        if start < len(cumulative_bytes):
            pending.append(batch[start:])
        threshold -= cumulative_bytes[-1] if len(cumulative_bytes) else 0
    if pending:
        yield pa.Table.from_batches(pending)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], Sequence],
    schema: str | StructType,
    **chunk_options: int,
) -> DataFrame:
    """Map each chunk of rows to the columns returned by ``func``. ``chunk_options`` go to :func:`iter_chunks`."""
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, **chunk_options):
            yield from build_table(func(chunk)).to_batches()

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame,
    func: Callable[[Texts], Sequence],
    result_ddl: str,
    keep: Sequence[str] = (),
    **chunk_options: int,
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns and the columns ``func`` computes from the texts, without a shuffle."""
    input_df = df.select(pack_passthrough(keep), sanitize_text())

    def annotate_chunk(chunk: pa.Table) -> list:
        return [chunk[PASSTHROUGH_COL], *func(Texts(chunk["text"]))]

    return unpack_passthrough(
        map_chunks(
            input_df,
            annotate_chunk,
            passthrough_schema(input_df, result_ddl),
            **chunk_options,
        )
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes an intermediate DataFrame to the shared checkpoint folder and reads it back.

    Shuffle files are cleaned up as soon as their step is written, and the tables are deleted when the context exits.
    A multi-step job therefore needs disk space for its largest step rather than for all steps, and losing an executor
    only requires recomputing part of one step.
    """
    folders = []

    def checkpoint(df: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(spark, "step"))
        return materialize(df, folders[-1])

    try:
        with session_defaults(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield checkpoint
    finally:
        for folder in folders:
            folder.remove()
