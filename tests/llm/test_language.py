"""Tests for language identification on synthetic languages and the sample corpus."""

from __future__ import annotations

import numpy as np
import pytest

from clickloom.llm.language import fit_languages, identify_languages
from clickloom.llm.queries import document_languages, read_corpus_table
from clickloom.sources.frames import create_small_df
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ba ke li mo nu ra",
    "bb": "str ung ke ach li ein",
    "cc": "жи на то ро ка",
}


def generate_text(language: str, seed: int, size: int) -> str:
    return (
        generate_prose(seed, size, SYLLABLES[language])
        .encode()[:size]
        .decode(errors="ignore")
        + " "
    )


def make_training_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed, 2000), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return fit_languages(
        make_training_df(
            spark,
            [*rows, (None, "aa"), ("", "bb"), (generate_text("aa", 0, 9000), None)],
        )
    )


def test_language_shares_for_mixed_and_monolingual_documents(spark, model):
    texts = [
        generate_text("bb", 20, 3000).upper(),
        generate_text("aa", 21, 900) + generate_text("cc", 22, 2100),
        generate_text("aa", 23, 1500)
        + generate_text("bb", 24, 900)
        + generate_text("cc", 25, 600),
        generate_text("aa", 26, 1500) + "ach " + generate_text("aa", 27, 1500),
    ]
    results = collect_records(
        identify_languages(
            make_documents_df(spark, enumerate(texts)).coalesce(1), model
        )
    )
    shares = [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in results
    ]
    expected = [
        {"bb": 1},
        {"cc": 0.7, "aa": 0.3},
        {"aa": 0.5, "bb": 0.3, "cc": 0.2},
        {"aa": 1},
    ]
    assert shares == [pytest.approx(doc_shares, abs=0.03) for doc_shares in expected]
    assert [row["lang_pred"] for row in results] == ["bb", "cc", "aa", "aa"]
    assert [row["score"] for row in results] == pytest.approx(
        [1, 0.7, 0.5, 1], abs=0.03
    )
    assert results == collect_records(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )


def test_detects_up_to_all_trained_languages_in_one_document(spark):
    syllables = SYLLABLES | {
        "dd": "κα λο μη τε ψι",
        "ee": "wy qua xo pf dj",
        "ff": "さ く ら の み",
    }
    rows = [
        (generate_prose(seed, 300, lang_syllables), language)
        for language, lang_syllables in syllables.items()
        for seed in range(10)
    ]
    trained_model = fit_languages(make_training_df(spark, rows))
    passages = [
        generate_prose(20, 400, lang_syllables).encode()[:960].decode(errors="ignore")
        for lang_syllables in syllables.values()
    ]
    language_counts = [4, 1, 6, 2, 5, 3]
    docs = make_documents_df(
        spark, [(count, " ".join(passages[:count])) for count in language_counts]
    )
    results = collect_records(identify_languages(docs.coalesce(1), trained_model))
    for count, row in zip(language_counts, results, strict=True):
        shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert shares == pytest.approx(
            dict.fromkeys(list(syllables)[:count], 1 / count), abs=0.03
        )
        assert row["score"] == pytest.approx(1 / count, abs=0.03)
    assert results == collect_records(identify_languages(docs, trained_model))


def test_higher_penalty_detects_fewer_languages(spark, model):
    docs = make_documents_df(
        spark, [(1, generate_text("aa", 1, 2000) + generate_text("cc", 2, 100))]
    )
    language_counts = [
        len(
            collect_records(identify_languages(docs, model, penalty=penalty))[0][
                "languages"
            ]
        )
        for penalty in (4, 400)
    ]
    assert language_counts == [2, 1]


def test_edge_case_documents(spark, model):
    docs = make_documents_df(
        spark, [*make_edge_case_documents(), (11, "123 \U0001f600")]
    )
    results = collect_records(identify_languages(docs, model, keep=["text"]))
    assert len(results) == len(make_edge_case_documents()) + 1
    for row in results:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        make_training_df(spark, [("same words", "y"), ("same words", "x")])
    )
    [row] = collect_records(
        identify_languages(make_documents_df(spark, [(1, "same")]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("x", pytest.approx(0.5))


def test_empty_inputs_and_max_languages_limit(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    [row] = collect_records(
        identify_languages(
            make_documents_df(spark, [(1, "word")]),
            fit_languages(make_training_df(spark, [])),
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(
            make_training_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_held_out_accuracy(spark, sample_source):
    labels_df = read_corpus_table(spark, sample_source, "documents").select(
        "doc_id", "lang"
    )
    held_out_rows = collect_records(
        document_languages(spark, sample_source)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert len(held_out_rows) > 250
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out_rows]) > 0.97
