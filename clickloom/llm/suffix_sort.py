"""Suffix mergesort that uses prefix hashes for logarithmic-time comparisons."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.arrays import concat_ranges, run_start_mask

# Odd bases for polynomial hashes modulo 2**64. When a collision is detected, the sort retries with the next base.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xD6E8FEB86659FD93,
    0xCA5A826395121157,
    0xF1357AEA2E62A9C5,
)

_BYTES_PER_CHECK = 2**22


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, for constant-time substring equality checks."""

    def __init__(self, text: np.ndarray, base: int):
        self._text = text
        self._powers = np.cumprod(np.full(len(text), base, np.uint64))
        self._prefixes = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self._powers, out=self._prefixes[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the longest common prefix (LCP) length of each suffix pair by binary search, capped at ``depth``."""
        lengths = np.full(len(left), depth)
        mismatches = np.flatnonzero(~self._equality(left, right)(depth))
        prefixes_match = self._equality(left[mismatches], right[mismatches])
        lcp = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            probe = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(prefixes_match(probe), probe, lcp)
        lengths[mismatches] = lcp
        return lengths

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right one, comparing the first ``depth`` bytes."""
        compare_offsets = np.minimum(
            self.common_extension(left, right, depth), depth - 1
        )
        return self._text[left + compare_offsets] < self._text[right + compare_offsets]

    def _equality(self, left: np.ndarray, right: np.ndarray):
        """Return a predicate for prefix equality at given lengths. Cross-multiplying aligns the powers of the base."""
        prefixes = self._prefixes
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = prefixes[left] * left_scale - prefixes[right] * right_scale
        return (
            lambda lengths: prefixes[left + lengths] * left_scale
            - prefixes[right + lengths] * right_scale
            == start_diff
        )


def sort_suffixes(
    text: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    depth: int,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by key, then by their first ``depth`` bytes, and flag the start of each run of equal suffixes.

    Each suffix must have at least ``depth`` bytes. Adjacent results are verified byte by byte, so a hash collision
    can trigger a retry but never produces an incorrect result.
    """
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_group_start = run_start_mask(keys[order])
    for base in bases:
        sorted_suffixes = _mergesort(
            PrefixHashes(text, base), suffixes, is_group_start, depth
        )
        is_less, is_greater = _compare_neighbours(text, sorted_suffixes, depth)
        if not np.any(is_less & ~is_group_start):
            return sorted_suffixes, is_group_start | is_greater
    raise ArithmeticError("the suffixes collide under every hash base")


def _mergesort(
    hashes: PrefixHashes, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, inserting right-run elements by binary search."""
    suffixes = suffixes.copy()
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(suffixes))
    for level in range(int(sizes.max(initial=1) - 1).bit_length()):
        width = 1 << level
        group_starts = group_starts[sizes > width]
        sizes = sizes[sizes > width]
        merge_counts = (sizes + width - 1) // (2 * width)
        midpoints = np.repeat(
            group_starts + width, merge_counts
        ) + 2 * width * concat_ranges(0, merge_counts)
        lengths = np.minimum(
            np.repeat(group_starts + sizes, merge_counts) - midpoints, width
        )
        needs_merge = hashes.precedes(
            suffixes[midpoints], suffixes[midpoints - 1], depth
        )
        midpoints = midpoints[needs_merge]
        lengths = lengths[needs_merge]

        right_indices = concat_ranges(midpoints, lengths)
        left_starts = np.repeat(midpoints - width, lengths)
        right = suffixes[right_indices]
        insert_offsets = np.zeros(len(right_indices), np.int64)
        for step in [*(1 << bit for bit in reversed(range(level))), 1] if level else []:
            insert_offsets += step * ~hashes.precedes(
                right, suffixes[left_starts + insert_offsets + step - 1], depth
            )

        targets = right_indices - width + insert_offsets
        merge_indices = concat_ranges(midpoints - width, lengths + width)
        left = suffixes[
            concat_ranges(midpoints - width, np.full(len(midpoints), width))
        ]
        is_free = np.ones(len(suffixes), bool)
        is_free[targets] = False
        suffixes[targets], suffixes[merge_indices[is_free[merge_indices]]] = right, left
    return suffixes


def _compare_neighbours(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each suffix with its predecessor byte by byte and return less-than and greater-than masks."""
    is_less, is_greater = np.zeros((2, len(suffixes)), bool)
    batch_size = max(1, _BYTES_PER_CHECK // depth)
    for start in range(1, len(suffixes), batch_size):
        prefixes = (
            sliding_window_view(text, depth)[suffixes[start - 1 : start + batch_size]]
            .view(f"S{depth}")
            .ravel()
        )
        is_less[start : start + batch_size] = prefixes[1:] < prefixes[:-1]
        is_greater[start : start + batch_size] = prefixes[1:] > prefixes[:-1]
    return is_less, is_greater
