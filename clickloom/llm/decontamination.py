"""Benchmark decontamination with one FM-index per shard of the training corpus.

Each task splits its documents into shards and builds a word-level index for each. Benchmark phrases are found by
backward search, located through the sampled suffix array and merged into spans. The corpus is never shuffled, so
neither a hot source nor a heavily duplicated passage can cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, col, pmod, sort_array, xxhash64

from clickloom.llm.arrays import (
    to_list_array,
    parent_indices_at,
    sizes_to_parent_indices,
    concat_ranges,
    segmented_reduce,
)
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    MB,
    pack_passthrough,
    passthrough_schema,
    map_chunks,
    sanitize_text,
    total_bytes,
    unpack_passthrough,
)
from clickloom.llm.fm_index import FMIndex
from clickloom.llm.texts import SPANS_TYPE, Texts, Words
from clickloom.sources.scratch import IterationState

_MATCHES_SCHEMA = f"n_words bigint, n_hit bigint, items array<string>, new_items array<string>, spans {SPANS_TYPE}, text string"
_DOCUMENT_END, _FIRST_WORD = 1, 2


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_percent: float = 5,
    keep: Sequence[str] = (),
    shard_bytes: int = 4 * MB,
    block_bytes: int = 16 * MB,
) -> DataFrame:
    """Find and remove passages that documents share with ``benchmark_df`` (``item_id``, ``text``).

    A phrase is ``ngram_size`` consecutive words of a benchmark item, or the whole item if it is shorter. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. For each document, the result contains
    ``n_words``, ``n_hit`` (words covered by a matched phrase), ``items`` (IDs of the matched items, sorted as strings),
    ``spans``, ``kept_text`` (the text with the spans removed) and ``contaminated`` (true if at least one word and at
    least ``min_percent`` percent of the words match).

    Tasks receive about ``block_bytes`` of the benchmark at a time, so a larger benchmark takes one pass per block.

    Every input row produces one output row, including duplicates and rows with a null ID, and empty input produces
    none. Long texts are not truncated. Null or empty texts have no words and are never flagged, and an empty benchmark
    flags nothing. Items with the same ID count as one. Items with a null ID still match words but are omitted from
    ``items``. Other columns not listed in ``keep`` are ignored, regardless of name.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text()
    ).distinct()
    num_blocks = max(1, math.ceil(total_bytes(items_df) / block_bytes))
    df = docs_df.select(
        pack_passthrough(keep),
        sanitize_text(),
        array().cast("array<string>").alias("items"),
        array().cast(SPANS_TYPE).alias("spans"),
    )
    iteration_state = IterationState()
    for block in range(num_blocks):
        phrases = _Phrases(
            items_df.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow(),
            ngram_size,
        )
        search = partial(_search_shard, phrases=phrases, cut=block == num_blocks - 1)
        df = iteration_state.advance(df) if block else df
        df = map_chunks(
            df, search, passthrough_schema(df, _MATCHES_SCHEMA), chunk_bytes=shard_bytes
        )
        df = df.withColumn("items", sort_array(array_union("items", "new_items"))).drop(
            "new_items"
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return unpack_passthrough(
        df.withColumn("contaminated", is_contaminated).withColumnRenamed(
            "text", "kept_text"
        )
    )


class _Phrases:
    """N-grams of one benchmark block. Phrase ``i`` is ``lengths[i]`` words from ``starts[i]``, in item ``items[i]``."""

    def __init__(self, block: pa.Table, ngram_size: int):
        words = Words(Texts(block["text"]), ascii_only=True)
        phrase_counts = np.where(
            words.counts > 0, np.maximum(words.counts - ngram_size + 1, 1), 0
        )
        self.vocabulary = words.vocabulary
        self.words = words.ids
        self.item_ids = block["item_id"].combine_chunks()
        self.items = sizes_to_parent_indices(phrase_counts).astype(np.int32)
        self.starts = concat_ranges(words.offsets[:-1], phrase_counts).astype(np.int32)
        self.lengths = np.minimum(words.counts, ngram_size).astype(np.int32)[self.items]


def _search_shard(shard: pa.Table, phrases: _Phrases, cut: bool) -> list:
    """Search a shard for one block of phrases and merge with earlier matches. Remove matched text if ``cut`` is set."""
    texts = Texts(shard["text"])
    words = Words(texts, ascii_only=True)
    match_starts, lengths, matched_items = _find_occurrences(words, phrases)

    prev_starts, prev_ends = np.searchsorted(words.starts, texts.locate(shard["spans"]))
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[concat_ranges(match_starts, lengths)] = is_hit[
        concat_ranges(prev_starts, prev_ends - prev_starts)
    ] = True

    # Extend spans across the punctuation between consecutive matched words.
    continues_span = np.append(is_hit, False)
    continues_span[words.offsets] = False
    hit_idx = np.flatnonzero(is_hit)
    removal = texts.remove(
        words.starts[hit_idx], words.ends[hit_idx + continues_span[hit_idx + 1]]
    )

    sorted_items = matched_items.sort_by("document")
    item_offsets = np.searchsorted(
        sorted_items["document"].to_numpy(), np.arange(len(texts) + 1)
    )
    return [
        shard[PASSTHROUGH_COL],
        words.counts,
        segmented_reduce(np.add, is_hit, words.offsets),
        shard["items"],
        to_list_array(item_offsets, sorted_items["item_id"].combine_chunks()),
        removal.spans,
        removal.kept if cut else shard["text"],
    ]


def _find_occurrences(
    words: Words, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return each occurrence's starting word index and length, and the distinct (``document``, ``item_id``) pairs."""
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, row_counts = index.search(
        symbols[phrases.words], phrases.starts, phrases.lengths
    )

    # Identical phrases resolve to the same suffix array range, so deduplicate them and locate each once.
    matched_phrases = np.flatnonzero(row_counts)
    matches = np.stack([first_rows, row_counts, phrases.lengths])[:, matched_phrases]
    (first_rows, row_counts, lengths), inverse_idx = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_idx = sizes_to_parent_indices(row_counts)
    positions = index.locate(concat_ranges(first_rows, row_counts))
    doc_idx = parent_indices_at(
        words.offsets + np.arange(len(words.offsets)), positions
    )

    doc_matches = _distinct_table(match=match_idx, document=doc_idx)
    item_matches = _distinct_table(
        match=inverse_idx, item_id=phrases.item_ids.take(phrases.items[matched_phrases])
    ).drop_null()
    pairs = doc_matches.join(
        item_matches, "match", join_type="inner", use_threads=False
    )
    return (
        positions - doc_idx,
        lengths[match_idx],
        _distinct_table(document=pairs["document"], item_id=pairs["item_id"]),
    )


def _distinct_table(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
