"""Tests for line, paragraph and sentence deduplication."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when

from clickloom.llm.line_dedup import remove_repeated_units
from clickloom.llm.queries import read_corpus_table, repeated_line_removal
from clickloom.llm.texts import WORD_PATTERN
from tests.llm.support import (
    remove_spans,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)

LINE = "The quick brown fox jumps over the lazy dog by the café door"


def kept(spark, rows, **options) -> dict:
    results = collect_records(
        remove_repeated_units(make_documents_df(spark, rows), **options)
    )
    return {row["doc_id"]: row["kept_text"] for row in results}


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    line_variant = LINE.upper().replace("É", "E\u0301").replace(" ", ",  ")
    docs = make_documents_df(
        spark, [(2, f"é\n{line_variant}\nOk\nend"), (1, f"Ok\n{LINE}\nmiddle\n{LINE}")]
    )
    first, second = collect_records(
        remove_repeated_units(docs, sentences=False).orderBy("doc_id")
    )
    assert first["kept_text"] == f"Ok\n{LINE}\nmiddle\n"
    assert second["kept_text"] == "é\nend"
    assert second["spans"] == [{"start": 3, "end": 3 + second["n_removed"]}]


@pytest.mark.parametrize("sentences", [True, False])
@pytest.mark.parametrize(("unit", "end"), [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_short_duplicates_and_keeps_units_without_words(
    spark, unit, end, sentences
):
    first = [generate_prose(1, 20), "Read more", "---", "x", generate_prose(2, 20)]
    second = [
        generate_prose(3, 20),
        "READ MORE!",
        generate_prose(4, 20),
        "---",
        generate_prose(5, 20),
        "x",
    ]
    actual = kept(
        spark,
        [(1, end.join(first)), (2, end.join(second))],
        unit=unit,
        sentences=sentences,
    )
    assert actual == {
        1: end.join(first),
        2: end.join(
            [
                generate_prose(3, 20),
                generate_prose(4, 20),
                "---",
                generate_prose(5, 20),
                "",
            ]
        ),
    }


def test_rank_takes_precedence_over_doc_id(spark):
    rank = when(col("doc_id") > 1, -col("doc_id"))
    assert kept(spark, [(1, LINE), (2, LINE), (3, LINE)], rank=rank) == {
        1: "",
        2: "",
        3: LINE,
    }


def test_paragraph_mode_compares_whole_paragraphs(spark):
    rows = [(1, f"{LINE}\none\n\nend"), (2, f"{LINE}\ntwo\n\n{LINE} one\n \n\nend")]
    assert kept(spark, rows, unit="paragraph", sentences=False)[2] == f"{LINE}\ntwo\n\n"
    with pytest.raises(ValueError, match="unit"):
        kept(spark, rows, unit="page")


def test_sentence_dedup_removes_repeated_passage_within_line(spark):
    passage = f"Yes. {LINE}. "
    rows = [
        (1, f"First one. {passage}Next."),
        (2, f"Second one. {passage}Other.\nThird. {LINE}.\nYes."),
    ]
    assert kept(spark, rows) == {1: rows[0][1], 2: "Second one. Other.\nThird. \nYes."}
    assert kept(spark, rows, sentences=False) == dict(rows)


def test_line_dedup_matches_brute_force(spark, sample_source):
    docs = read_corpus_table(spark, sample_source, "documents")
    seen = set()
    expected = {}
    for row in collect_records(docs.orderBy("doc_id")):
        expected[row["doc_id"]] = ""
        for line in re.findall(r"[^\n]*\n?", row["text"]):
            normalized = "".join(
                f"{word} " for word in re.findall(WORD_PATTERN, line.lower())
            )
            if not normalized or normalized not in seen:
                expected[row["doc_id"]] += line
            seen.add(normalized)
    results = collect_records(remove_repeated_units(docs, sentences=False))
    assert {row["doc_id"]: row["kept_text"] for row in results} == expected
    for row in collect_records(repeated_line_removal(spark, sample_source)):
        assert len(row["kept_text"]) <= len(expected[row["doc_id"]])


def test_edge_case_documents(spark):
    results = collect_records(
        remove_repeated_units(
            make_documents_df(spark, make_edge_case_documents()), keep=["text"]
        )
    )
    assert len(results) == len(make_edge_case_documents())
    for row in results:
        assert row["kept_text"].encode() == remove_spans(
            (row["text"] or "").encode(), row["spans"]
        )
    deduped_texts = {(row["doc_id"], row["text"]): row["kept_text"] for row in results}
    shared_text = generate_prose(100, 60)
    assert [row["kept_text"] for row in results if row["doc_id"] == 5] == [
        shared_text,
        shared_text,
    ]
    assert (
        deduped_texts[
            6, f"{generate_prose(101, 30)}\n{shared_text}\n{generate_prose(102, 30)}"
        ]
        == f"{generate_prose(101, 30)}\n{generate_prose(102, 30)}"
    )
    assert (
        deduped_texts[2**63 - 2, generate_prose(104, 20)]
        == deduped_texts[1, None]
        == deduped_texts[None, None]
        == ""
    )
    assert deduped_texts[7, generate_prose(105, 40_000)] == generate_prose(105, 40_000)


def test_null_doc_id_ranks_last(spark):
    assert kept(spark, [(None, LINE), (9, LINE)]) == {None: "", 9: LINE}


def test_empty_input(spark):
    assert kept(spark, []) == {}
