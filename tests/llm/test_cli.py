"""Tests for running corpus jobs from the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq

from clickloom import cli
from clickloom.llm.queries import JOBS


def test_corpus_job_saves_result(spark, sample_source, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    assert (
        cli.main(["page_texts", "--source", sample_source, "--save", output], JOBS) == 0
    )
    assert pq.read_table(output).column_names == ["page_id", "url", "title", "text"]
