"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.definitions import load_sql_definition
from clickloom.llm.texts import Texts
from clickloom.sources.frames import create_small_df
from tests.support import collect_sorted_rows

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "carried row row_key seniority score spans items kept kept_text n_words n_bytes shard bucket range node bag "
    "class_id start end digest length offset label languages readable title point is_query rank places"
).split()


def generate_prose(
    seed: int, n_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu é ß"
) -> str:
    """Generate sentences of random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + ("." if i % 9 == 8 else "")
        for i in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long text, duplicate rows and IDs, extreme IDs and unusual characters."""
    shared_text = generate_prose(100, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "?!"),
        (5, shared_text),
        (5, shared_text),
        (6, f"{generate_prose(101, 30)}\n{shared_text}\n{generate_prose(102, 30)}"),
        (6, generate_prose(103, 40)),
        (None, shared_text.upper()),
        (None, None),
        (-(2**63), generate_prose(104, 20)),
        (2**63 - 2, generate_prose(104, 20)),
        (7, generate_prose(105, 40_000)),
        (8, "a" * 30_000),
        (9, "a" * 70 + " la" * 500),
        (
            10,
            "\x00\x00 nul 日本語のテキスト。\U0001f600 nbsp “quoted” İstanbul <|endoftext|> "
            * 3,
        ),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions in operators."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def make_texts(*values: str) -> Texts:
    return Texts(pa.array(values, pa.string()))


def remove_spans(data: bytes, spans: Iterable[dict]) -> bytes:
    """Return ``data`` with the given byte spans removed."""
    removed_offsets = {
        offset for span in spans for offset in range(span["start"], span["end"])
    }
    return bytes(
        byte for offset, byte in enumerate(data) if offset not in removed_offsets
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_corpus_sql(df: DataFrame, name: str, source: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(source) / table}.parquet'"
        )
    expected = connection.sql(load_sql_definition(name))
    assert df.columns == expected.columns
    assert collect_sorted_rows(df) == sorted(expected.fetchall())
