"""An FM-index over integer sequences with vectorised batch queries (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from clickloom.llm.arrays import sizes_to_offsets, run_start_mask


class FMIndex:
    """An FM-index over a sequence of positive integer ``symbols``. A *row* is an index into its suffix array.

    The Burrows-Wheeler transform is stored in a level-wise wavelet tree, least significant bit first. Each level is
    one pass of a stable radix sort, so following a symbol's bits down the tree maps a row to the number of smaller
    symbols plus the symbol's rank at that row. This is the LF mapping, which moves one position back in the text.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        num_bits = max(1, int(text.max()).bit_length())
        suffixes = suffix_array(text, num_bits)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(num_bits):
            is_set = (bwt & (1 << level)) != 0
            self._levels.append(_BitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each pattern ``symbols[start:start + length]`` by backward search.

        A negative symbol represents one that does not occur in the text.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - num_matched - 1]
            rows = bounds[:, active]
            for level, bit_vector in enumerate(self._levels):
                rows = bit_vector.descend(rows, (symbol >> level) & 1)
            bounds[:, active] = np.where(symbol < 0, 0, rows)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions


def suffix_array(text: np.ndarray, num_bits: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with a unique 0 sentinel."""
    size, prefix_len = len(text), 63 // num_bits
    padded = np.concatenate([text, np.zeros(prefix_len, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << num_bits | padded[shift : shift + size]

    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows = rows.compress(is_tied)
        tied = tied.compress(is_tied)
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        prefix_len *= 2
    return suffixes


class _BitVector:
    """A packed bit vector with cumulative popcounts per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Map each position to the next level, which stores this level's zeros followed by its ones."""
        ranks = self.rank(positions)
        return np.where(bit, self._zeros + ranks, positions - ranks)
