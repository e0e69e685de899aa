"""Tests for hash-based suffix sorting and substring deduplication against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.queries import repeated_substring_removal
from clickloom.llm.suffix_dedup import remove_repeated_substrings
from clickloom.llm.suffix_sort import HASH_BASES, PrefixHashes, sort_suffixes
from tests.llm.support import (
    assert_matches_corpus_sql,
    remove_spans,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)

BYTES = st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=200).map(bytes)


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank: dict[bytes, float] = {}
    results = Counter()
    for rank, doc_id, data in sorted(ranked_docs, key=lambda row: row[0]):
        starts = range(len(data) - length + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_seen_rank.setdefault(data[start : start + length], rank) < rank
        ]
        results[
            doc_id,
            remove_spans(
                data,
                ({"start": start, "end": start + length} for start in duplicate_starts),
            ),
        ] += 1
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int = 50, **options
) -> None:
    results = collect_records(
        remove_repeated_substrings(
            make_documents_df(spark, rows), length, keep=["text"], **options
        )
    )
    assert Counter(
        (row["doc_id"], row["kept"]) for row in results
    ) == brute_force_dedup(rows, length)
    for row in results:
        data, spans = (row["text"] or "").encode(), row["spans"]
        assert (row["n_bytes"], row["kept"]) == (len(data), remove_spans(data, spans))
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:], strict=False)
        )


@settings(deadline=None, database=None)
@given(BYTES, st.integers(1, 12), st.integers(1, 3))
def test_suffixes_are_sorted_within_each_key(data, depth, num_keys):
    suffixes = np.arange(len(data) - depth + 1)
    sorted_suffixes, is_run_start = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes % num_keys, depth
    )
    sort_keys = [
        (start % num_keys, data[start : start + depth]) for start in sorted_suffixes
    ]
    assert sorted(sorted_suffixes) == list(suffixes)
    assert sort_keys == sorted(sort_keys)
    assert list(is_run_start) == [
        i == 0 or sort_keys[i] != sort_keys[i - 1] for i in range(len(sort_keys))
    ]


def test_longest_common_extension():
    hashes = PrefixHashes(np.frombuffer(b"abcabdabcabd", np.uint8), HASH_BASES[0])
    assert list(
        hashes.common_extension(np.array([0, 0, 0, 1]), np.array([1, 3, 6, 4]), 6)
    ) == [0, 2, 6, 1]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 a hash is the sum of the bytes, so "bac" and "abc" collide.
    text = np.frombuffer(b"bacabc", np.uint8)
    suffixes = np.array([0, 3])
    keys = np.zeros(2)
    with pytest.raises(ArithmeticError):
        sort_suffixes(text, suffixes, keys, 3, bases=[1])
    sorted_suffixes, is_run_start = sort_suffixes(
        text, suffixes, keys, 3, bases=[1, HASH_BASES[0]]
    )
    assert (list(sorted_suffixes), list(is_run_start)) == ([3, 0], [True, True])


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 9000, "hot_anchor": 3}])
def test_edge_case_documents_match_brute_force_across_sharding_options(spark, options):
    passage = generate_prose(1, 40, "a b c d e f g h")
    rows = make_edge_case_documents() + [
        (20, passage),
        (21, f"X{passage[:49]}X"),
        (22, f"Y{passage[:50]}Y"),
        (23, passage[:25]),
        (24, passage[25:74]),
        (25, generate_prose(2, 30) * 3),
        (26, generate_prose(105, 40_000)[30_000:110_000]),
    ]
    assert_matches_brute_force(spark, rows, **options)


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(8, 1000), (13, 5), (40, 4), (300, 1000)]
)
def test_randomly_overlapping_texts_match_brute_force(spark, length, hot_anchor):
    rng = random.Random(length)
    base_text = "".join(rng.choices("abé", k=8 * length))
    starts = [[rng.randrange(len(base_text)) for _ in range(3)] for _ in range(80)]
    texts = [
        "".join(
            base_text[start : start + rng.randrange(2 * length)] for start in doc_starts
        )
        for doc_starts in starts
    ]
    assert_matches_brute_force(
        spark,
        [(rng.randrange(60), text) for text in texts],
        length,
        hot_anchor=hot_anchor,
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, "é" and "ũ" share their last byte, and "é" and "è" share their first.
    docs = make_documents_df(spark, [(1, "é12345678é"), (2, "<ũ12345678è>")])
    deduped_bytes = [
        collect_records(
            remove_repeated_substrings(
                docs, 8, whole_characters=whole_characters
            ).filter("doc_id = 2")
        )[0]["kept"]
        for whole_characters in (False, True)
    ]
    assert deduped_bytes == [b"<\xc5\xa8>", b"<>"]


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_source):
    result = repeated_substring_removal(spark, sample_source)
    assert_matches_corpus_sql(result, "repeated_substring_removal", sample_source)
