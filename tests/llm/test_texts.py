"""Tests for the array and chunking utilities shared by all text operators."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from clickloom.llm.corpus import annotate, iter_chunks, workspace
from clickloom.llm.texts import WORD_PATTERN, Words
from clickloom.sources.files import get_file_status
from tests.llm.support import make_documents_df, collect_records, make_texts

TEXTS = st.lists(
    st.text("aZ9 .\n_'é É“。日\xa0\x00", max_size=30), min_size=1, max_size=5
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_word_pattern(values):
    assert to_word_lists(Words(make_texts(*values))) == [
        re.findall(WORD_PATTERN, value.lower()) for value in values
    ]


def test_ascii_tokenization_preserves_non_ascii_case_and_punctuation():
    assert to_word_lists(Words(make_texts("Él DIJO “no”_x", "y"), ascii_only=True)) == [
        ["Él", "dijo", "“no”", "x"],
        ["y"],
    ]


def test_spans_merge_within_but_not_across_documents():
    spans, remaining_texts = make_texts("abcdef", "", "ghij").remove(
        np.array([6, 1, 2, 5, 9]), np.array([7, 2, 4, 6, 10])
    )
    assert remaining_texts == [b"ae", b"", b"hi"]
    assert [
        [tuple(span.values()) for span in doc_spans] for doc_spans in spans.to_pylist()
    ] == [
        [(1, 4), (5, 6)],
        [],
        [(0, 1), (3, 4)],
    ]


def test_chunk_boundaries_are_independent_of_batch_size():
    table = pa.table({"text": ["x" * size for size in (5, 0, 40, 3, 3, 3, 3, 9, 1)]})
    for batch_size in (1, 2, 4, 9):
        chunks = iter_chunks(table.to_batches(batch_size), chunk_bytes=10, row_bytes=1)
        assert [len(chunk) for chunk in chunks] == [3, 3, 2, 1]


def test_annotate_keeps_passthrough_columns_unless_shadowed_by_output(spark):
    docs_df = make_documents_df(spark, [(1, "abc"), (None, None)]).withColumn(
        "a.b", lit(7)
    )
    result_df = annotate(
        docs_df,
        lambda texts: [texts.sizes],
        "length bigint",
        keep=["text", "length", "carried", "a.b"],
    )
    assert collect_records(result_df) == [
        {"doc_id": 1, "text": "abc", "carried": "clash", "a.b": 7, "length": 3},
        {"doc_id": None, "text": None, "carried": "clash", "a.b": 7, "length": 0},
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61E2")).cast("string").alias("text")
    )
    assert (
        collect_records(annotate(docs_df, lambda texts: [[texts.data]], "data binary"))[
            0
        ]["data"]
        == "a\ufffd".encode()
    )


def test_workspace_deletes_tables_and_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with workspace(spark) as materialize:
        [path] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_file_status(spark, path)
    assert get_file_status(spark, path) is None
    assert spark.conf.getAll == original_conf
