"""DartMinHash signatures of sparse weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a (weight, rank) plane in which hashing generates points, called darts, at an average density of one
per unit area. A dart hits a set if it lies below that element's weight in the set. Each dart maps to one signature
coordinate, which stores the minimum rank of its hits, so two sets agree on a coordinate with probability equal to their
weighted Jaccard similarity. A signature of ``k`` hashes costs the set's total weight plus ``k * log(k)`` darts, rather
than ``k`` per element.
"""

from __future__ import annotations

import math

import numpy as np

from clickloom.llm.arrays import derive_hashes, sizes_to_parent_indices, concat_ranges

# Inverse CDF lookup table that maps 16 random bits to the Poisson(1) number of darts in a unit cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def dart_minhash_signatures(
    hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one row of ``num_hashes`` 64-bit values per set of element ``hashes``. Each set needs positive weight."""
    num_sets = len(offsets) - 1
    set_ids = sizes_to_parent_indices(np.diff(offsets))
    # Split each element's region into strips of unit weight. The last strip may be narrower.
    strip_counts = np.ceil(weights).astype(np.int64)
    element_idx = sizes_to_parent_indices(strip_counts)
    levels = concat_ranges(0, strip_counts)
    strips = derive_hashes(hashes[element_idx], levels)
    coverage = weights[element_idx] - levels
    set_idx = set_ids[element_idx]

    # Split the rank axis into units too. One iteration covers enough of them to fill all coordinates for 95% of sets.
    depths = np.ceil(
        num_hashes
        * (math.log(num_hashes) + 3)
        / np.bincount(set_ids, weights, num_sets)
    ).astype(np.int64)
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    iteration = 0
    while len(strips):
        strip_idx = sizes_to_parent_indices(depths[set_idx])
        base_ranks = concat_ranges(iteration * depths[set_idx], depths[set_idx])
        cell_hashes = derive_hashes(strips[strip_idx], base_ranks)
        dart_counts = _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
        cell_idx = sizes_to_parent_indices(dart_counts)
        darts = derive_hashes(cell_hashes[cell_idx], concat_ranges(0, dart_counts))
        strip_idx = strip_idx[cell_idx]

        # Each dart hash uses 16 bits for the weight, 16 for the coordinate and 32 for the rank within the cell.
        is_hit = (darts & 0xFFFF) < coverage[strip_idx] * 2**16
        coordinates = ((darts >> 16 & 0xFFFF) * num_hashes >> 16).view(np.int64)
        ranks = np.where(is_hit, base_ranks[cell_idx] + (darts >> 32) / 2**32, np.inf)
        np.minimum.at(
            min_ranks.ravel(), set_idx[strip_idx] * num_hashes + coordinates, ranks
        )

        pending = np.isinf(min_ranks).any(axis=1)[set_idx]
        strips = strips[pending]
        coverage = coverage[pending]
        set_idx = set_idx[pending]
        iteration = iteration + 1
    return min_ranks.view(np.uint64)
