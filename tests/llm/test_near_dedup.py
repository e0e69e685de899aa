"""Tests for DartMinHash and near-duplicate clustering against exact pairwise similarity."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm.arrays import mix64
from clickloom.llm.darts import dart_minhash_signatures
from clickloom.llm.near_dedup import near_duplicate_classes, remove_near_duplicates
from clickloom.llm.queries import near_duplicates, read_corpus_table
from clickloom.llm.texts import WORD_PATTERN
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)


def brute_force_classes(rows: list[tuple]) -> dict[int, int]:
    """Map each document to its class ID using the exact weighted Jaccard similarity of pairs sharing a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = tuple(re.findall(WORD_PATTERN, text.lower()))
        shingle_counts[doc_id] = Counter(
            words[start : start + 5] or text for start in range(max(1, len(words) - 4))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersections = Counter()
    for shingle, doc_ids in inverted_index.items():
        for left_id, right_id in combinations(doc_ids, 2):
            intersections[left_id, right_id] += min(
                shingle_counts[left_id][shingle], shingle_counts[right_id][shingle]
            )
    weights, classes = {
        doc_id: counts.total() for doc_id, counts in shingle_counts.items()
    }, {doc_id: {doc_id} for doc_id in shingle_counts}
    for (left_id, right_id), intersection in intersections.items():
        if 5 * intersection >= 4 * (
            weights[left_id] + weights[right_id] - intersection
        ):
            merged = classes[left_id] | classes[right_id]
            classes |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in classes.items()}


def collect_classes(df) -> dict[int, int]:
    return {row["doc_id"]: row["class_id"] for row in collect_records(df)}


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.05, 1, 30])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    weights = np.random.default_rng(1).exponential(scale, (2, 40))
    elements = np.tile(mix64(np.arange(40, dtype=np.uint64)), 2)
    left_signature, right_signature = dart_minhash_signatures(
        elements, weights.ravel(), np.array([0, 40, 80]), 4096
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    elements = mix64(np.arange(200, dtype=np.uint64))
    weights = np.ones(200)
    batched = dart_minhash_signatures(elements, weights, np.arange(201), 16)
    unbatched = [
        dart_minhash_signatures(elements[[i]], weights[:1], np.array([0, 1]), 16)[0]
        for i in range(200)
    ]
    assert np.array_equal(batched, unbatched)
    assert len(np.unique(batched)) == batched.size


@pytest.mark.parametrize("tile_shingles", [250_000, 4000])
def test_classes_near_threshold_match_brute_force(spark, tile_shingles):
    rng, texts = random.Random(0), []
    for seed in range(4):
        variants = [generate_prose(seed, 100)]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng.choice(variants[: 1 + 10 * seed]), rng.randint(1, 4), rng
                )
            )
        texts += variants[1:]
    texts += [
        f"{generate_prose(9, 80)} {generate_prose(seed, rng.randrange(25))}"
        for seed in range(10, 50)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_classes(rows)
    assert 20 < len(set(expected.values())) < 150
    assert (
        collect_classes(
            near_duplicate_classes(
                make_documents_df(spark, rows), tile_shingles=tile_shingles
            )
        )
        == expected
    )


def test_similarity_is_count_weighted_and_threshold_is_inclusive(spark):
    rows = [
        (1, "la " * 84),
        (2, "la " * 104),
        (3, "la " * 130),
        (4, "Short, text"),
        (5, "short text!"),
        (6, "text"),
    ]
    assert collect_classes(near_duplicate_classes(make_documents_df(spark, rows))) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_edge_case_documents(spark):
    docs = make_documents_df(
        spark, [*make_edge_case_documents(), (None, "?!"), (11, "?")]
    )
    results = collect_records(near_duplicate_classes(docs))
    assert len(results) == len(make_edge_case_documents()) + 1
    duplicates = Counter(
        (row["doc_id"], row["class_id"], row["class_size"])
        for row in results
        if row["is_duplicate"]
    )
    assert duplicates == Counter(
        [(2, 1, 3), (None, 1, 3), (None, 4, 2), (2**63 - 2, -(2**63), 2)]
    )
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_records(deduped_df)) == Counter(
        row["doc_id"] for row in results if not row["is_duplicate"]
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_source):
    rows = [
        (row["doc_id"], row["text"])
        for row in collect_records(read_corpus_table(spark, sample_source, "documents"))
    ]
    assert collect_classes(
        near_duplicates(spark, sample_source)
    ) == brute_force_classes(rows)
