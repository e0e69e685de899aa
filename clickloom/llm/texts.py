"""Flat byte and word array representations of a batch of documents."""

from __future__ import annotations

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices_at,
    sorted_union,
    to_string_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Spark regex equivalent of the default word definition in :class:`Words`. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u207F\u3000-\u303F]+"

_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_WORD_SEPARATORS = bytes(byte for byte in range(256) if not _WORD_BYTE_MASK[byte])
_LOWER_CASE = bytes(range(256)).lower()


class RemovalResult(NamedTuple):
    """The maximal removed spans and the remaining bytes of each document."""

    spans: pa.ListArray
    kept: list[bytes]


class Texts:
    """The concatenated UTF-8 bytes of a batch of documents. Document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        values = column.cast(pa.large_binary()).to_pylist()
        self.data = b"".join(values)
        self.sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.offsets = sizes_to_offsets(self.sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def codes(self) -> np.ndarray:
        """A uint8 view of ``data``."""
        return np.frombuffer(self.data, np.uint8)

    def cuts(self, separator: bytes) -> np.ndarray:
        """Return sorted split offsets: the document boundaries and the end of each ``separator`` regex match."""
        find_matches = re.compile(separator).finditer
        ends = [
            match.end()
            for bounds in pairwise(self.offsets.tolist())
            for match in find_matches(self.data, *bounds)
        ]
        return sorted_union(np.array(ends, np.int64), self.offsets)

    def remove(self, starts: np.ndarray, ends: np.ndarray) -> RemovalResult:
        """Merge adjacent or overlapping spans of ``data`` within each document and remove them from its text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        is_boundary[np.searchsorted(starts, self.offsets)] = True
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        span_offsets = np.searchsorted(starts, self.offsets)
        retained_starts = np.insert(ends, span_offsets[:-1], self.offsets[:-1]).tolist()
        retained_ends = np.insert(starts, span_offsets[1:], self.offsets[1:]).tolist()
        fragments = [
            self.data[start:end]
            for start, end in zip(retained_starts, retained_ends, strict=True)
        ]
        bounds = (span_offsets + np.arange(len(span_offsets))).tolist()
        retained_texts = [
            b"".join(fragments[start:end]) for start, end in pairwise(bounds)
        ]

        doc_starts = self.offsets[parent_indices_at(self.offsets, starts)]
        return RemovalResult(
            to_list_array(
                span_offsets,
                pa.StructArray.from_arrays(
                    [starts - doc_starts, ends - doc_starts], ["start", "end"]
                ),
            ),
            retained_texts,
        )

    def locate(self, spans: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a column of document-relative spans to absolute start and end offsets in ``data``."""
        doc_starts = np.repeat(
            self.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        flat_spans = pc.list_flatten(spans)
        return (
            pc.struct_field(flat_spans, "start").to_numpy() + doc_starts,
            pc.struct_field(flat_spans, "end").to_numpy() + doc_starts,
        )


class Words:
    """The lowercased words of a batch of documents, split on whitespace, punctuation and ASCII symbols.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans ``starts[i]`` to ``ends[i]``; ``offsets`` delimit the documents.
    With ``ascii_only``, only A-Z are lowercased and every non-ASCII character is treated as a word character.
    """

    def __init__(self, texts: Texts, ascii_only: bool = False):
        data = texts.data if ascii_only else _blank_wide_punctuation(texts)
        is_word_byte = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

        word_bytes = data.translate(_LOWER_CASE, _WORD_SEPARATORS)
        encoded = to_string_array(
            sizes_to_offsets(self.ends - self.starts), word_bytes
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        if not ascii_only:
            lowercased = pc.utf8_lower(self.vocabulary).dictionary_encode()
            self.ids = lowercased.indices.to_numpy()[self.ids]
            self.vocabulary = lowercased.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each NFKD-normalized word, so equivalent Unicode forms hash identically."""
        normalized = (
            pc.utf8_normalize(self.vocabulary, "NFKD")
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
        )[self.ids]


def _blank_wide_punctuation(texts: Texts) -> bytes:
    """Replace U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F with spaces, preserving byte offsets."""
    codes = texts.codes.copy()
    starts_2byte = np.flatnonzero(codes == 0xC2)
    starts_3byte = np.flatnonzero((codes | 1) == 0xE3)
    starts_3byte = starts_3byte[
        (codes[starts_3byte + 1] == 0x80)
        | (codes[starts_3byte] == 0xE2) & (codes[starts_3byte + 1] == 0x81)
    ]
    codes[
        np.concatenate(
            [
                starts_2byte,
                starts_2byte + 1,
                starts_3byte,
                starts_3byte + 1,
                starts_3byte + 2,
            ]
        )
    ] = ord(" ")
    return codes.tobytes()
