"""Line and paragraph deduplication: hash each unit, group globally by digest and keep the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from clickloom.llm.arrays import sizes_to_offsets, parent_indices_at
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    pack_passthrough,
    passthrough_schema,
    map_chunks,
    row_key,
    doc_order_key,
    sanitize_text,
    unpack_passthrough,
    workspace,
)
from clickloom.llm.texts import SPANS_TYPE, Texts, Words
from clickloom.sources.scratch import materialize

# Delimiter patterns for each unit type and for sentences.
UNIT_ENDS = {"line": rb"\n", "paragraph": rb"\n(?:[ \t\r]*\n)+"}
SENTENCE_END = "[.!?] +|\n|。".encode()


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    sentences: bool = True,
    min_bytes: int = 50,
    rank: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate lines or paragraphs (``unit``) across the corpus, keeping the first occurrence of each.

    Units are compared by their words, ignoring case, punctuation, whitespace and Unicode representation. Any line or
    paragraph with at least one word is compared, regardless of length; those without words are kept. With
    ``sentences``, sentences are also treated as units, which catches passages pasted into the middle of a line. Short
    sentences repeat by chance, so each is extended with the following sentences until their words total at least
    ``min_bytes``, counting one space after each word.

    Occurrences are ordered by the optional ``rank`` (ascending, nulls last), then by ``doc_id`` (nulls last) and then
    by position, so duplicates within a document are removed too. For each document, the result has ``n_removed``
    (bytes), the merged ``spans`` as offsets into the original text, and ``kept_text``.

    Returns one row per input row, so empty input gives empty output. Rows with the same id and text count as one
    document and get the same result; other ties are broken by hash. Null text is treated as empty, and long text is
    not truncated. Columns not listed in ``keep`` are ignored, regardless of their names.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"the unit must be one of {', '.join(UNIT_ENDS)}")
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    ranked = docs.select(
        struct(*rank_cols, doc_order_key(), row_key()).alias(PASSTHROUGH_COL),
        sanitize_text(),
    )
    split_units = partial(
        _split_units,
        unit_end=UNIT_ENDS[unit],
        sentences=sentences,
        min_bytes=max(1, min_bytes),
    )
    order_key = struct(PASSTHROUGH_COL, "start")

    with workspace(docs.sparkSession) as store:
        units = store(
            map_chunks(
                ranked,
                split_units,
                passthrough_schema(ranked, "start bigint, end bigint, digest binary"),
            )
        )
        digests = units.groupBy("digest").agg(
            F.min(order_key).alias("earliest"), count("*").alias("occurrences")
        )
        duplicates = units.join(
            store(digests.filter("occurrences > 1")), "digest"
        ).filter(order_key > col("earliest"))
        spans = collect_set(struct("start", "end")).alias("spans")
        removals = materialize(
            duplicates.groupBy(f"{PASSTHROUGH_COL}.row_key").agg(spans)
        )

    df = docs.select(pack_passthrough(keep), sanitize_text(), row_key()).join(
        removals, "row_key", "left"
    )
    return unpack_passthrough(
        map_chunks(
            df,
            _remove_spans,
            passthrough_schema(
                df, f"n_removed bigint, spans {SPANS_TYPE}, kept_text string"
            ),
        )
    )


def _split_units(
    chunk: pa.Table, unit_end: bytes, sentences: bool, min_bytes: int
) -> list:
    """Return the document, span and word digest of each unit that contains at least one word."""
    texts = Texts(chunk["text"])
    words = Words(texts)
    cumulative_bytes = sizes_to_offsets(words.ends - words.starts + 1)

    cuts = texts.cuts(unit_end)
    has_word = np.diff(np.searchsorted(words.starts, cuts)) > 0
    spans = [(cuts[:-1][has_word], cuts[1:][has_word])]
    if sentences:
        cuts = texts.cuts(SENTENCE_END)
        spans.append(
            _sentence_runs(
                texts,
                cuts,
                cumulative_bytes[np.searchsorted(words.starts, cuts)],
                min_bytes,
            )
        )
    spans = np.concatenate(spans, axis=1)
    word_bounds = np.searchsorted(words.starts, spans)
    # If a sentence run covers a whole line, keep only the line's span so it is hashed once.
    unique_idx = np.unique(
        word_bounds[0] * len(cumulative_bytes) + word_bounds[1], return_index=True
    )[1]
    (starts, ends), hashes = spans[:, unique_idx], words.hashes().data
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in word_bounds.T[unique_idx].tolist()
    ]
    doc_idx = parent_indices_at(texts.offsets, starts)
    return [
        chunk[PASSTHROUGH_COL].take(doc_idx),
        starts - texts.offsets[doc_idx],
        ends - texts.offsets[doc_idx],
        digests,
    ]


def _sentence_runs(
    texts: Texts, cuts: np.ndarray, cumulative_bytes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest sentence run of at least ``min_bytes`` starting at each sentence that contains a word."""
    start_idx = np.flatnonzero(np.diff(cumulative_bytes) > 0)
    end_idx = np.searchsorted(cumulative_bytes, cumulative_bytes[start_idx] + min_bytes)
    starts = cuts[start_idx]
    ends = np.append(cuts, cuts[-1] + 1)[end_idx]
    within_doc = ends <= texts.offsets[parent_indices_at(texts.offsets, starts) + 1]
    starts = starts[within_doc]
    ends = ends[within_doc]
    # Exclude the trailing newline so that removing the end of a line does not merge it with the next.
    return starts, ends - (texts.codes[ends - 1] == ord("\n"))


def _remove_spans(chunk: pa.Table) -> list:
    texts = Texts(chunk["text"])
    spans, kept_texts = texts.remove(*texts.locate(chunk["spans"]))
    return [
        chunk[PASSTHROUGH_COL],
        texts.sizes - [len(text) for text in kept_texts],
        spans,
        kept_texts,
    ]
