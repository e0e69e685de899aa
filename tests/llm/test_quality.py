"""Tests for the rule ensemble and the quality classifier."""

from __future__ import annotations

import numpy as np
import pytest

from clickloom.llm.learning import fit_logistic, sample_labelled_docs, sigmoid
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.queries import quality_scores, read_corpus_table
from clickloom.llm.rules import Condition, RuleEnsemble, fit_rules
from clickloom.sources.frames import create_small_df
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 8))
    labels = (rng.random(500) < sigmoid(2 * features[:, 0] - features[:, 1])).astype(
        float
    )
    intercept, *weights = fit_logistic(features, labels, ridge=1e-6, lasso=20)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - labels)
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert gradient[:2] == pytest.approx([-20, 20], abs=0.05)
    assert np.all(np.abs(gradient[2:]) <= 20)


def test_learns_conjunction_with_few_rules_and_scores_in_spark(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] < 0.5)
    model = fit_rules(
        dict(zip("abc", features[:2000].T, strict=True)),
        labels[:2000].astype(float),
        40,
        3,
        lasso=1,
    )
    assert len(model.weights) < 15
    held_out_df = create_small_df(
        spark, features[2000:].tolist(), "a double, b double, c double"
    )
    scores = held_out_df.select(model.score()).toArrow()[0].to_numpy()
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.99


@pytest.mark.parametrize(
    ("statistic", "value"),
    [
        ("n_words", 6),
        ("symbols_per_byte", 2 / 25),
        ("capitals_per_byte", 1 / 25),
        ("word_length", 16 / 6),
        ("distinct_word_share", 2 / 6),
        ("top_word_share", 4 / 6),
        ("echoed_word_share", 2 / 6),
        ("distinct_pair_share", 4 / 6),
    ],
)
def test_statistics_match_hand_computed_values(spark, statistic, value):
    rule = (
        Condition(statistic, True, value - 1e-9),
        Condition(statistic, False, value + 1e-9),
    )
    docs = make_documents_df(
        spark, [(0, "go"), (1, "Go go west ## go go west.")]
    ).coalesce(1)
    assert (
        collect_records(score_quality(docs, RuleEnsemble(-9.0, {rule: 18.0})))[1][
            "score"
        ]
        > 0.99
    )


def test_separates_corrupted_text_from_prose_and_scores_edge_cases(spark):
    # Synthetic text, deliberately corrupted for this test.
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:6] * 90,
    ]
    rows = [
        (100 + seed, transforms[seed % 6](generate_prose(seed, 50 + seed)))
        for seed in range(240)
    ]
    labels = [(doc_id, int((doc_id - 100) % 6 < 3)) for doc_id, _ in rows]
    docs = make_documents_df(spark, rows + make_edge_case_documents())
    model = fit_quality(
        docs,
        make_labels_df(
            spark,
            [*labels[:180], (1, None), (None, 1), (999, 0), (5, 1), (5, 0), (2, 7)],
        ),
    )
    results = collect_records(score_quality(docs, model))
    scores = {row["doc_id"]: row["score"] for row in results}
    assert [int(scores[doc_id] > 0.5) for doc_id, _ in labels[180:]] == [
        label for _, label in labels[180:]
    ]
    assert len(results) == len(rows) + len(make_edge_case_documents())
    assert all(0 <= row["score"] <= 1 for row in results)
    assert scores[1] == scores[2]
    assert fit_quality(
        docs.repartition(5), make_labels_df(spark, labels)
    ) == fit_quality(docs, make_labels_df(spark, labels[::-1]))


def test_sample_size_is_bounded(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)] * 2
    )
    assert (
        sample_labelled_docs(
            docs, make_labels_df(spark, [(doc_id, 1) for doc_id in range(50)]), 7
        ).count()
        == 7
    )


def test_empty_inputs_and_single_class_labels(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b c")])
    empty_df = make_documents_df(spark, [])
    model = fit_quality(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, model).isEmpty()
    assert [row["score"] for row in collect_records(score_quality(docs, model))] == [
        0.5,
        0.5,
    ]
    assert fit_quality(docs, make_labels_df(spark, [(1, 1), (2, 1)])).intercept > 1


def test_held_out_accuracy(spark, large_source):
    scored_df = quality_scores(spark, large_source).join(
        read_corpus_table(spark, large_source, "labels"), "doc_id"
    )
    held_out_rows = collect_records(scored_df.filter("held_out"))
    assert len(held_out_rows) > 500
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if row["quality"] == label
                ]
            )
            > 0.9
        )
