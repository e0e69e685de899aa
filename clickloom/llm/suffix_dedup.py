"""Exact substring deduplication using a distributed suffix sort.

Two suffixes with the same first ``length`` bytes also have the same *anchor* (minimizer): the smallest hash of a short
substring within those bytes. The suffix array can therefore be partitioned by anchor into buckets that are sorted
independently. Consecutive suffixes with the same anchor are shuffled together as one *segment* of text.

Documents are shuffled once into shards, and each shard sends two rounds of requests to the buckets:

1. Find anchors that occur more than once. A suffix with a unique anchor has no duplicates, so most text is not
   shuffled again.
2. Find suffixes of the candidate segments that also occur in an earlier document. Each bucket sorts its suffixes and
   scans the runs of equal ones.

A request is one row of packed arrays per shard and bucket, and its response has one byte per entry, in the same order.
Shards deduplicate segments before sending them. To limit skew, suffixes with a hot anchor are partitioned by content
hash instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices_at,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sorted_union,
)
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    MB,
    pack_passthrough,
    passthrough_schema,
    doc_order_key,
    make_table_builder,
    sanitize_text,
    unpack_passthrough,
)
from clickloom.llm.suffix_sort import HASH_BASES, sort_suffixes
from clickloom.llm.texts import SPANS_TYPE, Texts
from clickloom.sources.scratch import materialize

_ANCHORS_SCHEMA = "shard int, bucket int, anchors binary, counts binary"
_SEGMENTS_SCHEMA = "shard int, bucket int, anchors binary, sizes binary, seniorities binary, text binary"
_RESPONSES_SCHEMA = "shard int, bucket int, answers binary"

_UNIQUE, _SHARED, _HOT = 0, 1, 2
_MAX_SEGMENT = 255
_CACHED_BYTES = 2**15
_SAMPLES_PER_SHARD = 16


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    keep: Sequence[str] = (),
    shard_bytes: int = 4 * MB,
    hot_anchor: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in an earlier document.

    Documents are ordered by ascending ``doc_id``, and substrings are matched against the original input. Each output
    row has ``n_bytes``, the maximal removed ``spans`` and the remaining bytes as ``kept``. A span may split a character
    unless ``whole_characters`` expands it to keep the output valid UTF-8. ``shard_bytes`` and ``hot_anchor`` (the
    occurrence count at which an anchor is treated as a hot key) affect performance only.

    Returns one row per input row, so empty input gives empty output. Rows with the same id, including duplicate rows,
    are not deduplicated against each other, and null ids sort last. Null text is treated as empty, text shorter than
    ``length`` is unchanged, and long text is processed in full. Extra columns not in ``keep`` are ignored, regardless
    of their names.
    """
    if length < 8:
        raise ValueError("repeated strings must be at least 8 bytes long")
    rows = docs.select(pack_passthrough(keep), doc_order_key(), sanitize_text())
    shards_df, num_shards = _partition_by_shard(rows, shard_bytes)
    layout = _Layout(length, buckets=2 * num_shards)

    anchors_df = _apply_grouped(
        shards_df.groupBy("shard"),
        partial(_build_anchor_requests, layout=layout),
        _ANCHORS_SCHEMA,
    )
    anchor_status_df = _apply_grouped(
        anchors_df.groupBy("bucket"),
        partial(_count_anchors, hot_anchor=hot_anchor),
        _RESPONSES_SCHEMA,
    )
    segments_df = _apply_cogrouped(
        shards_df,
        anchor_status_df,
        partial(_build_segment_requests, layout=layout),
        _SEGMENTS_SCHEMA,
    )
    duplicate_flags_df = _apply_grouped(
        segments_df.groupBy("bucket"),
        partial(_sort_bucket, length=length),
        _RESPONSES_SCHEMA,
    )

    responses_df = anchor_status_df.withColumn("sorted", lit(False)).unionByName(
        duplicate_flags_df.withColumn("sorted", lit(True))
    )
    remove_spans = partial(
        _remove_duplicate_spans, layout=layout, whole_characters=whole_characters
    )
    return unpack_passthrough(
        _apply_cogrouped(
            shards_df,
            responses_df,
            remove_spans,
            passthrough_schema(
                rows, f"n_bytes bigint, spans {SPANS_TYPE}, kept binary"
            ),
        )
    )


def _partition_by_shard(rows: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows repartitioned by a new ``shard`` column, and the number of shards.

    Rows are hash-partitioned on id and text, so heavily duplicated rows would cause skew. The pass that computes the
    total text size also samples for hot keys, whose rows are redistributed by row position instead. Those rows are
    materialized because ``monotonically_increasing_id`` is not deterministic across task retries.
    """
    key = xxhash64("seniority", "text")
    size = octet_length("text").cast("bigint") + 1
    sampled_key = when(rand() * shard_bytes < _SAMPLES_PER_SHARD * size, key)
    sample_groups = rows.select(sampled_key.alias("key"), size.alias("size")).groupBy(
        "key"
    )
    key_stats_df = materialize(
        sample_groups.agg(count("*").alias("draws"), F.sum("size").alias("size"))
    )
    is_hot_key = col("key").isNotNull() & (col("draws") > _SAMPLES_PER_SHARD // 4)
    total_bytes, num_hot_keys = key_stats_df.agg(
        F.sum("size"), count_if(is_hot_key)
    ).first()
    num_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    keyed_df = rows.withColumn("key", key)
    if num_hot_keys:
        hot_keys_df = materialize(key_stats_df.filter(is_hot_key).select("key"))
        rekeyed_df = keyed_df.join(hot_keys_df, "key", "left_semi").withColumn(
            "key", xxhash64(monotonically_increasing_id())
        )
        keyed_df = keyed_df.join(hot_keys_df, "key", "left_anti").unionByName(
            materialize(rekeyed_df)
        )
    shard = pmod("key", lit(num_shards)).cast("int").alias("shard")
    return keyed_df.select(*rows.columns, shard).repartition("shard"), num_shards


class _Layout(NamedTuple):
    length: int
    buckets: int


class _Segments(NamedTuple):
    """Runs of consecutive suffixes with the same anchor. Run ``i`` has ``sizes[i]`` suffixes from ``starts[i]``."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> _Segments:
        return _Segments(*(column[selection] for column in self))

    def split(self, max_sizes: np.ndarray) -> _Segments:
        """Split each segment ``i`` into chunks of at most ``max_sizes[i]`` suffixes."""
        chunk_counts = -(-self.sizes // max_sizes)
        parent_indices = sizes_to_parent_indices(chunk_counts)
        chunk_offsets = concat_ranges(0, chunk_counts) * max_sizes[parent_indices]
        sizes = np.minimum(
            self.sizes[parent_indices] - chunk_offsets, max_sizes[parent_indices]
        )
        return _Segments(
            self.starts[parent_indices] + chunk_offsets,
            sizes,
            self.anchors[parent_indices],
        )


class _Shard:
    """A shard's documents, sorted deterministically so that every stage and task retry builds the same requests."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("seniority", "ascending"), ("text", "ascending")])
        self.texts = Texts(self.rows["text"])
        self.length = length

        offsets = self.texts.offsets
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        change_positions, anchors = _find_anchor_changes(self.texts.data, length)
        bounds = sorted_union(change_positions, offsets, start_limits)
        fits_in_doc = bounds[:-1] < np.repeat(
            start_limits, np.diff(np.searchsorted(bounds, offsets))
        )
        starts = bounds[:-1][fits_in_doc]
        self.segments = _Segments(
            starts,
            np.diff(bounds)[fits_in_doc],
            mix64(anchors[parent_indices_at(change_positions, starts)]),
        )

    def seniority_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["seniority"].to_numpy()[
            parent_indices_at(self.texts.offsets, positions)
        ]

    def contents(self, segments: _Segments):
        ends = segments.starts + segments.sizes + self.length - 1
        return (
            self.texts.data[start:end]
            for start, end in zip(segments.starts.data, ends.data, strict=True)
        )

    def candidates(self, sharing: pa.Table) -> tuple[_Segments, _Segments, np.ndarray]:
        """Return the candidate segments, the distinct ones in request order, and each candidate's index into those."""
        status = _unpack_responses(sharing)[
            np.unique(self.segments.anchors, return_inverse=True)[1]
        ]
        is_shared = status != _UNIQUE
        segments = self.segments.take(is_shared).split(
            np.where(status[is_shared] == _HOT, 1, _MAX_SEGMENT)
        )

        seen: dict[bytes, int] = {}
        first_indices = (
            seen.setdefault(content, index)
            for index, content in enumerate(self.contents(segments))
        )
        distinct_indices, inverse_indices = np.unique(
            np.fromiter(first_indices, np.int64), return_inverse=True
        )
        distinct = segments.take(distinct_indices)
        is_hot = np.isin(distinct.anchors, self.segments.anchors[status == _HOT])
        distinct.anchors[is_hot] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.contents(distinct.take(is_hot))),
            np.uint64,
        )
        order = np.argsort(distinct.anchors, kind="stable")
        return segments, distinct.take(order), np.argsort(order)[inverse_indices]


def _find_anchor_changes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the anchor differs from the previous suffix's, and the anchors at those positions."""
    num_words = min(len(HASH_BASES), max(1, length // 16))
    window_size = length - 8 * num_words + 1
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _CACHED_BYTES):
        words = _uint64_windows(data[start : start + _CACHED_BYTES + length]).copy()
        num_hashes = len(words) - 8 * (num_words - 1)
        min_hashes = sum(
            words[8 * i : 8 * i + num_hashes] * HASH_BASES[i] for i in range(num_words)
        )
        span = 1
        while step := min(span, window_size - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        # Consecutive chunks overlap by one suffix, which is handled by the earlier chunk.
        change_indices = np.flatnonzero(run_start_mask(min_hashes))[1 if start else 0 :]
        positions.append(change_indices + start)
        anchors.append(min_hashes[change_indices])
    return np.concatenate(positions), np.concatenate(anchors)


def _build_anchor_requests(rows: pa.Table, layout: _Layout) -> list:
    anchors, counts = np.unique(
        _Shard(rows, layout.length).segments.anchors, return_counts=True
    )
    routing_cols, bounds = _route_to_buckets(rows, anchors, layout.buckets)
    return [
        *routing_cols,
        _pack(anchors.astype(np.uint32), bounds),
        _pack(counts.astype(np.uint32), bounds),
    ]


def _count_anchors(questions: pa.Table, hot_anchor: int) -> list:
    _, anchor_indices = np.unique(
        _unpack(questions["anchors"], np.uint32), return_inverse=True
    )
    occurrences = np.bincount(anchor_indices, _unpack(questions["counts"], np.uint32))[
        anchor_indices
    ]
    status = np.select(
        [occurrences == 1, occurrences < hot_anchor], [_UNIQUE, _SHARED], _HOT
    ).astype(np.uint8)
    bounds = sizes_to_offsets(pc.binary_length(questions["anchors"]).to_numpy() // 4)
    return [questions["shard"], questions["bucket"], _pack(status, bounds)]


def _build_segment_requests(rows: pa.Table, sharing: pa.Table, layout: _Layout) -> list:
    shard = _Shard(rows, layout.length)
    _, distinct, _ = shard.candidates(sharing)
    routing_cols, bounds = _route_to_buckets(rows, distinct.anchors, layout.buckets)
    columns = (
        distinct.anchors.astype(np.uint32),
        distinct.sizes.astype(np.uint8),
        shard.seniority_at(distinct.starts),
    )
    contents = list(shard.contents(distinct))
    texts = [b"".join(contents[start:end]) for start, end in pairwise(bounds)]
    return [*routing_cols, *(_pack(column, bounds) for column in columns), texts]


def _sort_bucket(questions: pa.Table, length: int) -> list:
    """Sort a bucket's suffixes and flag those whose first ``length`` bytes also occur in an earlier document."""
    text = _unpack(questions["text"], np.uint8)
    sizes = _unpack(questions["sizes"], np.uint8).astype(np.int64)
    suffixes = concat_ranges(sizes_to_offsets(sizes + length - 1)[:-1], sizes)
    # Equal suffixes share their anchor and leading bytes, so keying on both splits one large sort into many small ones.
    keys = (
        np.repeat(
            mix64(_unpack(questions["anchors"], np.uint32).astype(np.uint64)), sizes
        )
        ^ _uint64_windows(text)[suffixes]
    )
    sorted_suffixes, is_run_start = sort_suffixes(text, suffixes, keys, length)

    order_keys = np.repeat(
        _unpack(questions["seniorities"], np.int64), sizes + length - 1
    )[sorted_suffixes]
    min_order_keys = np.minimum.reduceat(order_keys, np.flatnonzero(is_run_start))
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[sorted_suffixes] = (
        order_keys > min_order_keys[np.cumsum(is_run_start) - 1]
    )
    bounds = sizes_to_offsets(sizes)[
        sizes_to_offsets(pc.binary_length(questions["sizes"]).to_numpy())
    ]
    return [
        questions["shard"],
        questions["bucket"],
        _pack(is_duplicate[suffixes], bounds),
    ]


def _remove_duplicate_spans(
    rows: pa.Table, answers: pa.Table, layout: _Layout, whole_characters: bool
) -> list:
    shard = _Shard(rows, layout.length)
    segments, distinct, inverse_indices = shard.candidates(
        answers.filter(pc.invert(answers["sorted"]))
    )
    duplicate_flags = _unpack_responses(answers.filter(answers["sorted"])).view(bool)
    is_local_duplicate = (
        shard.seniority_at(segments.starts)
        > shard.seniority_at(distinct.starts)[inverse_indices]
    )
    is_duplicate = duplicate_flags[
        concat_ranges(sizes_to_offsets(distinct.sizes)[inverse_indices], segments.sizes)
    ]
    starts = concat_ranges(segments.starts, segments.sizes)[
        is_duplicate | np.repeat(is_local_duplicate, segments.sizes)
    ]
    ends = starts + layout.length
    if whole_characters:
        is_continuation_byte = np.append(shard.texts.codes & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    return [
        shard.rows[PASSTHROUGH_COL],
        shard.texts.sizes,
        *shard.texts.remove(starts, ends),
    ]


def _route_to_buckets(
    rows: pa.Table, anchors: np.ndarray, num_buckets: int
) -> tuple[list, np.ndarray]:
    """Assign sorted anchors to buckets, returning the requests' shard and bucket columns and their entry offsets.

    The high 32 bits of an anchor select its bucket, and only the low 32 bits are sent. Anchors that collide after
    truncation are sorted together, which adds work but does not affect the result.
    """
    bucket_ids, sizes = np.unique(
        (anchors >> 32) * num_buckets >> 32, return_counts=True
    )
    return [
        np.full(len(bucket_ids), rows["shard"][0].as_py()),
        bucket_ids,
    ], sizes_to_offsets(sizes)


def _uint64_windows(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _pack(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _unpack_responses(rows: pa.Table) -> np.ndarray:
    return _unpack(rows.sort_by("bucket")["answers"], np.uint8)


def _apply_grouped(grouped, func: Callable[[pa.Table], list], schema: str) -> DataFrame:
    build_table = make_table_builder(schema)
    return grouped.applyInArrow(lambda rows: build_table(func(rows)), schema)


def _apply_cogrouped(
    shards_df: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, pa.Table], list],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup each shard with its responses and apply ``func``, reusing the shards' existing shuffle output."""
    build_table = make_table_builder(schema)
    cogrouped = shards_df.groupBy("shard").cogroup(
        answers.withColumn("addressee", col("shard")).groupBy("addressee")
    )
    return cogrouped.applyInArrow(
        lambda rows, responses: build_table(func(rows, responses)), schema
    )
