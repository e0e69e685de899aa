"""NumPy helpers for ragged arrays: many short sequences stored in one flat array and delimited by ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(sizes)), sizes)


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Merge sorted arrays into one sorted, deduplicated array."""
    merged = np.sort(np.concatenate(arrays), kind="stable")
    return merged[run_start_mask(merged)]


def segmented_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each integer sequence with a ufunc such as ``np.add`` or ``np.maximum``. Empty sequences yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    results = np.zeros(len(non_empty), np.int64)
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return results


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def derive_hashes(hashes: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each (hash, counter) pair."""
    return mix64(hashes + (counters.view(np.uint64) + 1) * 0x9E3779B97F4A7C15)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(offsets: np.ndarray, data: bytes) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from offsets and a UTF-8 buffer."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
