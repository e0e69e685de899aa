"""Tests for the corpus pipeline on synthetic documents with injected defects."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import char_length

from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_records,
)

PASSAGE = generate_prose(900, 60)
QUESTION = generate_prose(901, 30)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 150) for doc_id in range(200, 260)}
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(doc_id, 150).replace(" ", "### ")
    for doc_id in range(300, 330)
}
INJECTED_DOCS = {
    400: CLEAN_DOCS[200],
    401: CLEAN_DOCS[201].replace(CLEAN_DOCS[201].split()[70], "changed", 1),
    402: f"{generate_prose(402, 200)}({PASSAGE})",
    403: f"{generate_prose(403, 200)}[{PASSAGE}]",
    404: f"{generate_prose(404, 100)} {QUESTION}",
    405: CLEAN_DOCS[202][:300],
}


def write_source(spark, source_dir, rows, labels) -> str:
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", char_length("text").cast("bigint")
    )
    docs.write.parquet(f"{source_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def collect_stage_results(spark, source: str) -> list[list[dict]]:
    docs = spark.read.parquet(f"{source}/documents.parquet")
    results = []
    for name, stage in STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, source))
        assert name == "packing" or docs.dtypes == input_dtypes
        results.append(collect_records(docs))
    return results


def test_each_stage_removes_target_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    *stage_results, pieces = collect_stage_results(
        spark,
        write_source(
            spark,
            tmp_path,
            (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            labels,
        ),
    )
    quality_filtered, near_deduped, substring_deduped, decontaminated = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_results
    )
    assert quality_filtered == CLEAN_DOCS | INJECTED_DOCS
    assert quality_filtered.keys() - near_deduped.keys() == {400, 401}
    assert substring_deduped == CLEAN_DOCS | {
        402: INJECTED_DOCS[402],
        403: f"{generate_prose(403, 200)}[]",
        404: INJECTED_DOCS[404],
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "clash"
        for row in stage_results[-1]
    )
    assert decontaminated == {
        doc_id: text for doc_id, text in substring_deduped.items() if doc_id != 404
    }
    assert {piece["doc_id"] for piece in pieces} == decontaminated.keys()


def test_all_stages_handle_edge_case_documents(spark, tmp_path):
    source = write_source(spark, tmp_path, make_edge_case_documents(), [])
    quality_filtered, near_deduped, substring_deduped, decontaminated, pieces = (
        collect_stage_results(spark, source)
    )
    assert Counter((row["doc_id"], row["text"]) for row in quality_filtered) == Counter(
        make_edge_case_documents()
    )
    assert len(near_deduped) == len(quality_filtered) - 4
    assert [
        (row["text"], row["n_chars"]) for row in decontaminated if row["doc_id"] == 1
    ] == [(None, None)]
    assert (
        len(substring_deduped)
        == len(decontaminated)
        == sum(piece["start"] == 0 for piece in pieces)
        == len(near_deduped)
    )


@pytest.mark.parametrize("rows", [[], [(1, "one two")]])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    pieces = collect_records(run(spark, write_source(spark, tmp_path, rows, [])))
    assert [(piece["doc_id"], piece["length"]) for piece in pieces] == [(1, 3)] * len(
        rows
    )
