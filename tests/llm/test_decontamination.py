"""Tests for the FM-index and benchmark decontamination against brute-force search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.decontamination import decontaminate
from clickloom.llm.fm_index import FMIndex
from clickloom.llm.queries import benchmark_contamination
from clickloom.sources.frames import create_small_df
from tests.llm.support import (
    assert_matches_corpus_sql,
    remove_spans,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        length = min(13, len(item_words := split(item_text)))
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if length else 0):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    sorted_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, np.int64), sample_rate=4)
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    [first], [count] = index.search(symbols, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(first + np.arange(count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 400}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    question = generate_prose(1, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (9, "la la"),
        (3, generate_prose(100, 14)),
    ]
    items += [
        (3, generate_prose(100, 14)),
        (None, "nul"),
        (4, None),
        (5, "..."),
        (6, "absent"),
    ]
    rows = make_edge_case_documents() + [
        (20, f"{generate_prose(2, 50)} {', '.join(question).replace('k', 'K')}!"),
        (21, " ".join(question[:12])),
        (22, " ".join(question[12:])),
        (23, " ".join(question[:13]) + " " + generate_prose(3, 247)),
        (24, " ".join(question[:13]) + " " + generate_prose(4, 248)),
    ]
    results = collect_records(
        decontaminate(
            make_documents_df(spark, rows).coalesce(2),
            make_benchmark_df(spark, items),
            keep=["text"],
            **sizes,
        )
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["items"]),
            row["contaminated"],
        )
        for row in results
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    assert {
        (23, 260, 13, ("10",), True),
        (24, 261, 13, ("10",), False),
        (20, 80, 30, ("10", "9"), True),
    } < set(actual)
    for row in results:
        assert row["kept_text"].encode() == remove_spans(
            (row["text"] or "").encode(), row["spans"]
        )
        assert len(split(row["kept_text"])) == row["n_words"] - row["n_hit"]


def test_adjacent_matches_merge_into_one_span(spark):
    docs = make_documents_df(spark, [(1, "So: red, GREEN; blue sky. Not red")])
    [row] = collect_records(
        decontaminate(docs, make_benchmark_df(spark, [(1, "red green"), (2, "blue")]))
    )
    assert (row["spans"], row["kept_text"]) == (
        [{"start": 4, "end": 20}],
        "So:  sky. Not red",
    )


def test_empty_inputs(spark):
    assert decontaminate(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    [row] = collect_records(
        decontaminate(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )


def test_job_matches_reference_sql(spark, sample_source):
    assert_matches_corpus_sql(
        benchmark_contamination(spark, sample_source),
        "benchmark_contamination",
        sample_source,
    )
