"""Tests for tokenization and sequence packing, using round trips and a reference dynamic program."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.packing import DEFAULT_TOKENIZER, choose_cuts, pack_documents
from clickloom.llm.queries import packed_sequences, read_corpus_table
from clickloom.llm.tokens import ChunkTokenizer
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    collect_records,
    make_texts,
)

FRAGMENTS = [
    *" \n\t\r.,!?'<>|1aZé日\x00\x85\xa0\u2003\u3000\U0001f600",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def collect_sorted_pieces(pieces_df) -> list[dict]:
    return sorted(
        collect_records(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def sequence_lengths(pieces: list[dict]) -> list[int]:
    lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece["sequence_id"]):
        offsets, sizes = zip(
            *((piece["offset"], piece["length"]) for piece in sequence_pieces),
            strict=True,
        )
        assert offsets == (0, *accumulate(sizes))[:-1] and min(sizes) > 0
        lengths.append(sum(sizes))
    return lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_encoding_matches_per_text_encoding(name):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    chunk_tokenizer = ChunkTokenizer(read_tokenizer_definition(name))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = chunk_tokenizer.encode(make_texts(*texts))
        assert [[*token_ids[start:end], 1] for start, end in pairwise(offsets)] == [
            encode_text(reference_tokenizer, text) for text in texts
        ]

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=40,
    )
)
def test_choose_cuts_minimizes_total_cost(steps):
    positions = list(accumulate(step for step, _ in steps))
    penalties = dict(zip(positions, (cost for _, cost in steps), strict=True))
    min_cost = {0: 0}
    for end in positions:
        min_cost[end] = (
            min(
                cost + 10 - (end - start)
                for start, cost in min_cost.items()
                if end - start <= 10
            )
            + penalties[end]
        )
    cuts = choose_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (end - start) + penalties[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_edge_case_documents_round_trip_in_order(spark, tokenizer):
    rows = make_edge_case_documents()
    pieces = collect_sorted_pieces(
        pack_documents(make_documents_df(spark, rows), capacity=512, shard_bytes=20_000)
    )
    rows.sort(key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()))
    expected = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in rows]
    assert [
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist())
    ] == [
        (doc_id, len(token_ids), position, token)
        for doc_id, token_ids in expected
        for position, token in enumerate(token_ids)
    ]
    assert max(sequence_lengths(pieces)) <= 512


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    sentences = "one two three." * 10
    docs = make_documents_df(
        spark, [(1, sentences), (2, sentences), (3, sentences * 3)]
    )
    pieces = collect_sorted_pieces(pack_documents(docs, capacity=64))
    assert Counter(piece["doc_id"] for piece in pieces) == {1: 1, 2: 1, 3: 2}
    assert all(piece["start"] % 4 == 0 for piece in pieces)


def test_result_is_independent_of_partitioning(spark, sample_source):
    docs = read_corpus_table(spark, sample_source, "documents")
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(pack_documents(df, shard_bytes=37_500))
        for df in (docs, docs.repartition(7))
    )
    assert pieces == repartitioned_pieces
    assert [piece["doc_id"] for piece in pieces] == sorted(
        piece["doc_id"] for piece in pieces
    )
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 2


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()


def test_job_checksums_each_token_once_with_low_padding(
    spark, sample_source, tokenizer
):
    docs = collect_records(read_corpus_table(spark, sample_source, "documents"))
    token_ids_by_doc = {
        row["doc_id"]: np.array(encode_text(tokenizer, row["text"]), "<u4")
        for row in docs
    }
    pieces = collect_sorted_pieces(packed_sequences(spark, sample_source))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len(lengths)
    )
    assert max(lengths) <= 2048
