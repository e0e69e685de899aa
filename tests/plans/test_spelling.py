"""Test keyword spelling corrections against hand-computed results and a brute-force edit distance reference."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from clickloom.plans.products.spelling import (
    suggest_corrections,
    keyword_spelling_corrections,
)
from clickloom.sources.frames import create_small_df
from tests.support import make_action, collect_sorted_rows


def collect_corrections(
    spark, counts: dict[str, int], min_ratio: float = 5
) -> list[tuple]:
    return collect_sorted_rows(
        suggest_corrections(
            create_small_df(spark, counts.items(), "term string, session_count bigint"),
            min_ratio,
        )
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first != second and (
        first[1:] == second[1:] or first[1:] == second or first == second[1:]
    )


def test_corrections_use_distinct_session_counts_and_are_not_chained(spark, tables):
    # The misspellings are synthetic test data.
    counts = {
        " TEApot ": 25,
        "teapo": 5,
        "teap": 1,
        "teapots": 6,
        "éclair": 5,
        "Éclair": 1,
        "e\u0301clair": 1,
        " ": 1,
    }
    searches = [
        make_action(f"s{n}", search_keyword=keyword)
        for keyword, count in counts.items()
        for n in range(count)
    ]
    source = tables(
        user_visit_action=2 * searches + [make_action("", search_keyword="teap")]
    )
    assert collect_sorted_rows(keyword_spelling_corrections(spark, source)) == [
        ("teap", 1, "teapo", 5),
        ("teapo", 5, "teapot", 25),
        ("Éclair", 1, "éclair", 5),
    ]


def test_corrections_match_brute_force_for_many_similar_terms(spark):
    rng = random.Random(1)
    terms = (
        "".join(rng.choices("ab\n\uffee\U0001f375", k=rng.randint(1, 5)))
        for _ in range(700)
    )
    counts = {term: rng.choice([1, 1, 2, 5, 9, 25]) for term in terms}
    expected = []
    for term, term_count in sorted(counts.items()):
        if candidates := [
            (-count, other)
            for other, count in counts.items()
            if is_one_edit_apart(term, other)
        ]:
            _, best_match = min(candidates)
            expected += [(term, term_count, best_match, counts[best_match])] * (
                counts[best_match] >= 5 * term_count
            )
    assert collect_corrections(spark, counts) == expected


def test_corrects_very_long_term_without_truncation(spark):
    long_term = "ab" * 50_000
    corrections = collect_corrections(
        spark,
        {long_term: 5, long_term[:-1]: 1, f"{long_term}cc": 1, f"ba{long_term[2:]}": 1},
    )
    assert corrections == [(long_term[:-1], 1, long_term, 5)]


def test_rejects_min_ratio_that_allows_self_correction(spark):
    with pytest.raises(ValueError, match="ratio"):
        collect_corrections(spark, {"a": 1}, 1)
