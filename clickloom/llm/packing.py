"""Pack documents in order into training sequences, using dynamic programming to choose the cut points.

The corpus is shuffled once into id ranges with roughly equal amounts of text. Each range is tokenized and packed one
shard at a time, so cuts are optimal within a shard and only a shard's last sequence is forced to end early.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from clickloom.llm.arrays import parent_indices_at, concat_ranges, sorted_union
from clickloom.llm.corpus import (
    MB,
    iter_chunks,
    doc_order_key,
    make_table_builder,
    sanitize_text,
    total_bytes,
)
from clickloom.llm.texts import Texts
from clickloom.llm.tokens import ChunkTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Capping the range count bounds the number of ids sampled for range boundaries. Past the cap, ranges get larger.
MAX_RANGES, SAMPLES_PER_RANGE = 2**15, 64
SHARDS_PER_RANGE = 16

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SENTENCE_END = re.compile(r"""(?:[.!?。]["')\]]*|\n)\s*$""")


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens. Cuts between documents have no penalty."""

    between_sentences: int = 16
    inside_sentence: int = 96


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 4 * MB,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Cuts minimise padding plus penalties. They fall on document or sentence boundaries, or inside a sentence if it is
    longer than 1/16 of the capacity. The default tokenizer file is read from the ``TOKENIZER_DIR`` directory.

    Each result row is a piece of a document in one sequence: ``doc_id``, ``start`` (in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian uint32). Sequence ids
    increase with ``doc_id`` but are not consecutive. The result does not depend on the input's partitioning.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. Rows with the same id are all
    packed, ordered by text, and null ids sort last. Empty input gives empty output. Other columns are ignored.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    build_table = make_table_builder(_PIECES_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(tokenizer_json)
        num_sequences = 0
        is_sentence_end = np.array(
            [
                bool(_SENTENCE_END.search(token_text))
                for token_text in tokenizer.spellings
            ]
        )
        for shard in iter_chunks(batches, shard_bytes):
            token_ids, offsets = tokenizer.encode(Texts(shard["text"]))
            sentence_ends = (
                np.flatnonzero(
                    np.insert(is_sentence_end[token_ids], offsets[1:], False)
                )
                + 1
            )
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_offsets = offsets + np.arange(len(offsets))
            cuts = np.array(
                choose_cuts(
                    *_find_candidate_cuts(
                        doc_offsets, sentence_ends, capacity, penalties
                    ),
                    capacity,
                )
            )
            first_sequence_id = (shard["range"][0].as_py() << 32) + num_sequences
            yield from build_table(
                _pieces(
                    shard["doc_id"], token_ids, doc_offsets, cuts, first_sequence_id
                )
            ).to_batches(1024)
            num_sequences += len(cuts) - 1
            pa.default_memory_pool().release_unused()

    df = docs.select(col("doc_id").cast("bigint"), doc_order_key(), sanitize_text())
    partitioned = _partition_by_id_range(df, SHARDS_PER_RANGE * shard_bytes)
    return partitioned.sortWithinPartitions("seniority", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of ``positions``.

    ``positions`` must be ascending, with no gap larger than ``capacity``. Total padding is ``capacity`` per sequence
    minus the fixed token count, so each cut adds ``capacity`` plus its penalty to the cost of the cheapest cut within
    the preceding ``capacity`` tokens. A monotonic queue tracks this sliding-window minimum.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(positions, penalties, strict=True):
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, predecessors[position] = queue[0]
        cost = min_cost + capacity + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentences: np.ndarray,
    capacity: int,
    penalties: CutPenalties,
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties."""
    # Skip the boundary between a document's last sentence and its end token.
    boundaries = sorted_union(
        doc_offsets, sentences[~np.isin(sentences + 1, doc_offsets)]
    )
    lengths = np.diff(boundaries)
    step = max(1, capacity // 128)
    num_inner_cuts = np.where(lengths > capacity // 16, (lengths - 1) // step, 0)
    positions = sorted_union(
        boundaries,
        np.repeat(boundaries[:-1], num_inner_cuts)
        + step * concat_ranges(1, num_inner_cuts),
    )
    costs = np.full(len(positions), penalties.inside_sentence)
    costs[np.searchsorted(positions, boundaries)] = penalties.between_sentences
    costs[np.searchsorted(positions, doc_offsets)] = 0
    return positions[1:].tolist(), costs[1:].tolist()


def _pieces(
    doc_ids: pa.ChunkedArray,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> list:
    bounds = sorted_union(doc_offsets, cuts)
    starts = bounds[:-1]
    doc_idx = parent_indices_at(doc_offsets, starts)
    sequence_idx = parent_indices_at(cuts, starts)
    return [
        doc_ids.take(doc_idx),
        starts - doc_offsets[doc_idx],
        np.diff(bounds),
        np.diff(doc_offsets)[doc_idx],
        first_sequence_id + sequence_idx,
        starts - cuts[sequence_idx],
        [
            token_ids[start:end].astype("<u4").tobytes()
            for start, end in pairwise(bounds.tolist())
        ],
    ]


def _partition_by_id_range(df: DataFrame, range_bytes: int) -> DataFrame:
    """Repartition the documents into one partition per id ``range``.

    Spark's built-in range partitioning balances row counts rather than text size, and its bounds vary between runs.
    Instead, sample documents deterministically by id hash, with probability proportional to their size.
    """
    corpus_bytes = total_bytes(df)
    num_ranges = min(max(1, math.ceil(corpus_bytes / range_bytes)), MAX_RANGES)
    stride = max(1, corpus_bytes // (num_ranges * SAMPLES_PER_RANGE))
    sampled = df.filter(
        pmod(xxhash64("seniority"), stride) <= octet_length("text")
    ).select("seniority")
    sample_keys = np.sort(sampled.distinct().toArrow()[0].to_numpy())
    bounds = {
        float(part[0])
        for part in np.array_split(sample_keys, num_ranges)[1:]
        if len(part)
    }
    if not bounds:
        return df.withColumn("range", lit(0)).repartition(1)
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(bounds), math.inf],
        inputCol="seniority",
        outputCol="range",
    )
    bucketed = bucketizer.transform(df).withColumn("range", col("range").cast("int"))
    return bucketed.repartitionById(len(bounds) + 1, "range")
