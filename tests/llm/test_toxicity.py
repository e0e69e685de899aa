"""Tests for the abusive-clause grammar and toxicity scoring. The abusive sentences are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from clickloom.llm import grammar
from clickloom.llm.queries import read_corpus_table, toxicity_scores
from clickloom.llm.toxicity import (
    PRIOR_INSULT,
    PRIOR_THREAT,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)

CLAUSE_SCORES = {
    "what a nice day": [],
    "that idiot": [PRIOR_INSULT],
    "You are an IDIOT": [PRIOR_INSULT * grammar.AIMED],
    "stupid idiot": [PRIOR_INSULT * (1 + grammar.PILED_UP)],
    "you aren’t an idiot": [PRIOR_INSULT * grammar.AIMED * grammar.NEGATED],
    "they called you an “idiot”": [PRIOR_INSULT * grammar.AIMED * grammar.REPORTED],
    "I never said. You? Idiot": [PRIOR_INSULT],
    "I will hurt you": [PRIOR_THREAT],
    "I will not hurt you": [PRIOR_THREAT * grammar.NEGATED],
    "smoking can kill you": [PRIOR_THREAT * grammar.UNINTENDED],
    "you should kill the process": [],
    "du bist kein Trottel\nidiotic, idiot": [
        PRIOR_INSULT * grammar.AIMED * grammar.NEGATED,
        PRIOR_INSULT,
    ],
}


def test_composed_grammar_matches_sequential_transducers():
    transducers = (
        grammar.target,
        grammar.insult,
        grammar.threat,
        grammar.negation,
        grammar.reported_speech,
    )
    composed = grammar.Grammar()
    rng = random.Random(0)
    long_clauses = [rng.choices(grammar.WORD_CLASSES, k=15) for _ in range(500)]
    for clause in [*product(grammar.WORD_CLASSES, repeat=4), *long_clauses]:
        symbols = list(clause)
        weights = [1.0] * len(clause)
        for transducer in transducers:
            state = 0
            for position, symbol in enumerate(symbols):
                state, symbols[position], factor = transducer(state, symbol)
                weights[position] *= factor
        outputs = zip(range(len(clause)), symbols, weights, strict=True)
        expected = [
            output
            for output in outputs
            if output[1] in (grammar.INSULT, grammar.THREAT)
        ]
        assert list(composed.matches(clause)) == expected


def test_clauses_are_scored_by_pattern(spark):
    rows = collect_records(
        score_toxicity(
            make_documents_df(spark, enumerate(CLAUSE_SCORES)),
            ToxicityModel(),
            keep=["text"],
        )
    )
    for row in rows:
        assert [clause["score"] for clause in row["clauses"]] == pytest.approx(
            CLAUSE_SCORES[row["text"]]
        ), row["text"]
    toxic_texts = {row["text"] for row in rows if row["score"] >= 0.5}
    assert toxic_texts == {
        "You are an IDIOT",
        "stupid idiot",
        "I will hurt you",
        "du bist kein Trottel\nidiotic, idiot",
    }


def test_detects_clause_at_end_of_long_text(spark):
    text = generate_prose(1, 50_000) + ". I will hurt you"
    [row] = collect_records(
        score_toxicity(make_documents_df(spark, [(1, text)]), ToxicityModel())
    )
    [clause] = row["clauses"]
    assert text.encode()[clause["start"] : clause["end"]] == b" I will hurt you"


def test_learns_stems_and_scores_edge_case_documents(spark):
    def make_text(seed: int) -> str:
        return generate_prose(seed, 80) + (
            f" grox{generate_prose(seed, 1)} {generate_prose(-seed, 9)} grox{seed}"
            if seed % 4 == 0
            else ""
        )

    docs_df = make_documents_df(
        spark,
        [(seed, make_text(seed)) for seed in range(100, 300)]
        + make_edge_case_documents(),
    )
    labels = [(seed, int(seed % 4 == 0)) for seed in range(100, 300)]
    model = fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [*labels[:120], (1, None), (None, 1), (999, 0), (2, 0), (2, 1)]
        ),
    )
    rows = collect_records(score_toxicity(docs_df, model))
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert "grox" in model.stems
    assert [(seed, int(scores[seed] >= 0.5)) for seed, _ in labels[120:]] == labels[
        120:
    ]
    assert len(rows) == 200 + len(make_edge_case_documents())
    assert all(0 <= scores[doc_id] < 0.5 for doc_id, _ in make_edge_case_documents())


def test_empty_tables(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model == ToxicityModel()
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, large_source):
    scored_df = toxicity_scores(spark, large_source).join(
        read_corpus_table(spark, large_source, "labels"), "doc_id"
    )
    held_out_rows = collect_records(scored_df.filter("held_out"))
    assert np.mean([row["predicted"] for row in held_out_rows if row["toxic"]]) > 0.9
    assert (
        np.mean([row["predicted"] for row in held_out_rows if not row["toxic"]]) < 0.02
    )
