"""Check pair counts, frequent itemsets and the similarity join against brute-force enumeration."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from clickloom.operators import similarity
from clickloom.operators.itemsets import frequent_itemsets
from clickloom.operators.pairs import count_sets, recurring_pairs, cooccurrence_weights
from clickloom.operators.similarity import similar_sets
from clickloom.sources.frames import create_small_df
from tests.events import recorded
from tests.support import collect_sorted_rows


def random_sets(seed: int, num_items: int) -> list[list[int]]:
    rng = random.Random(seed)
    sets = [
        sorted(rng.sample(range(num_items), rng.choice([0, 1, 2, 3, 3, 4, 4, 9])))
        for _ in range(50)
    ]
    return sets + sets[:5]


def make_weighted_sets_df(spark, sets):
    return count_sets(
        create_small_df(spark, [(items,) for items in sets], "items array<bigint>")
    )


def count_subsets(sets, size: int) -> Counter:
    return Counter(subset for items in sets for subset in combinations(items, size))


@pytest.mark.parametrize("block_size", [2, 64])
def test_cooccurrence_weights_count_each_pair_once(spark, block_size):
    sets = random_sets(1, 15)
    expected = sorted((*pair, count) for pair, count in count_subsets(sets, 2).items())
    assert (
        collect_sorted_rows(
            cooccurrence_weights(make_weighted_sets_df(spark, sets), block_size)
        )
        == expected
    )


@pytest.mark.parametrize(("items", "bulk_size"), [(12, 4), (40, 4), (40, 3), (40, 100)])
def test_recurring_pairs_are_exact_for_any_bulk_size(spark, items, bulk_size):
    sets = random_sets(2, items)
    expected = sorted(
        (*pair, count) for pair, count in count_subsets(sets, 2).items() if count > 1
    )
    assert (
        collect_sorted_rows(
            recurring_pairs(make_weighted_sets_df(spark, sets), bulk_size)
        )
        == expected
    )


def test_large_set_is_not_exploded_into_pairs(spark):
    with recorded(spark) as metrics:
        assert collect_sorted_rows(
            recurring_pairs(
                make_weighted_sets_df(spark, [list(range(5000)), [7, 4999], [1, 6000]])
            )
        ) == [(7, 4999, 2)]
    assert metrics.shuffled_rows < 50_000


def test_frequent_itemsets_match_brute_force(spark):
    sets = random_sets(3, 11)
    counts = sum((count_subsets(sets, size) for size in (1, 2, 3, 4)), Counter())
    expected = sorted((subset, count) for subset, count in counts.items() if count >= 4)
    assert max(len(subset) for subset, _ in expected) == 4
    assert (
        collect_sorted_rows(frequent_itemsets(make_weighted_sets_df(spark, sets), 4, 4))
        == expected
    )


@pytest.mark.parametrize(("threshold", "rows_per_tile"), [(0.8, 256), (0.5, 2)])
def test_similar_sets_finds_exactly_the_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold, rows_per_tile
):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", rows_per_tile)
    base_sets = random_sets(4, 25)
    sets = [
        set(items)
        for items in base_sets
        + [[*items, 99] for items in base_sets[:20]]
        + base_sets[:3]
    ]
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    expected = [
        (left_id, right_id, len(left & right), pytest.approx(jaccard))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and (jaccard := len(left & right) / len(left | right)) >= threshold
    ]
    assert (
        collect_sorted_rows(
            similar_sets(
                create_small_df(spark, memberships * 2, "set_id int, item int"),
                threshold,
                3,
            )
        )
        == expected
    )
