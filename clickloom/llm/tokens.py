"""Batch tokenization that produces the same token ids as tokenizing each document separately."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.arrays import to_list_array, sizes_to_offsets, to_string_array
from clickloom.llm.texts import Texts

_PIECES_PER_TEXT = 512
_BYTES_PER_CALL = 2**18
_REMEMBERED_BYTES = 2**25

# Leading bytes of characters that are guaranteed not to be whitespace or ASCII punctuation.
_STARTS_WORD = bytes(
    chr(byte).isalnum() if byte < 0x80 else byte > 0xC2 and not 0xE1 <= byte <= 0xE3
    for byte in range(256)
)
# ASCII characters that terminate a word and cannot continue an added token.
_ENDS_WORD = bytes(
    byte < 0x80 and not re.fullmatch(r"[\w|/>]", chr(byte)) for byte in range(256)
)


class ChunkTokenizer:
    """A caching batch tokenizer built from a ``tokenizers`` JSON definition.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word. Texts are split at
    those boundaries and the token ids of recent pieces are cached, which is several times faster on prose. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        token_ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in token_ids]
        )
        self.spellings = self._tokenizer.decode_batch(
            [[token_id] for token_id in token_ids], skip_special_tokens=False
        )
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the document offsets into them."""
        if not self._splits_at_words:
            return self._encode_each(texts.offsets, texts.data)
        split_points = _find_safe_split_points(texts)
        pieces = to_string_array(split_points, texts.data).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)[pieces.indices.to_numpy()]
        encoded = self._known_ids.take(cache_indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_points, texts.offsets)],
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _learn(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces) + 1, -1, np.int32)
        cache_indices[pc.index_in(self._known, pieces).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses], pieces = len(self._known) + np.arange(
                len(misses)
            ), pieces.take(misses)
            self._known = pa.concat_arrays([self._known, pieces])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_distinct(pieces)]
            )
        return cache_indices[:-1]

    def _encode_distinct(self, pieces: pa.LargeStringArray) -> pa.ListArray:
        """Encode consecutive pieces as one text where safe, then split the ids per piece using token byte lengths."""
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(pieces) + 1)
        data = data.to_pybytes()
        is_boundary = ~_spaces_before_words(data)[offsets]
        is_boundary[::_PIECES_PER_TEXT] = is_boundary[-1] = True
        is_boundary[:-1] |= np.diff(offsets) < 2
        token_ids, _ = self._encode_each(offsets[is_boundary], data)
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )

    def _encode_each(
        self, offsets: np.ndarray, data: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_string_array(offsets, data).to_numpy(zero_copy_only=False)
        id_batches, lengths = [], []
        for batch in np.split(
            texts, np.flatnonzero(np.diff(offsets[:-1] // _BYTES_PER_CALL)) + 1
        ):
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch.tolist(), add_special_tokens=False
                )
            ]
            id_batches.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.extend(map(len, encoded))
        return np.concatenate(id_batches), sizes_to_offsets(lengths)


def _splits_at_words(config: dict) -> bool:
    """Return whether the standard ByteLevel pre-tokenizer gets unmodified text and no added token can span a split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_safe = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    has_no_affixes = not any(
        config["model"].get(key)
        for key in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    return bool(
        is_standard
        and added_tokens_safe
        and has_no_affixes
        and config["normalizer"] is None
    )


def _spaces_before_words(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space that directly precedes a word."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = np.frombuffer(data, np.uint8)[:-1] == ord(" ")
    mask[:-2] &= np.frombuffer(data.translate(_STARTS_WORD), bool)[1:]
    return mask


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return offsets at document boundaries, before a word's leading space, and between a word and punctuation."""
    is_split_point = _spaces_before_words(texts.data)
    in_word, ends_word = (
        np.frombuffer(texts.data.translate(table), bool)
        for table in (_STARTS_WORD, _ENDS_WORD)
    )
    is_split_point[1:-1] |= in_word[:-1] & ends_word[1:]
    is_split_point[texts.offsets] = True
    return np.flatnonzero(is_split_point)
