"""Sort keys from shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

import numpy as np

BITS = 8


def hilbert_keys(points: np.ndarray, num_bits: int = BITS) -> np.ndarray:
    """Return each point's Hilbert index as a row of bytes whose lexicographic order matches the numeric order.

    Each point is a row of non-negative integers below ``2 ** num_bits``. Follows Skilling, "Programming the Hilbert
    Curve" (2004): undo each level's reflections and swaps, then decode the interleaved bits as a Gray code.
    """
    axes = np.array(points.T, np.uint32, order="C")
    for level in range(num_bits - 1, 0, -1):
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(num_bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


def curve_keys(vectors: np.ndarray, radius: float, axes: int, seed: int) -> np.ndarray:
    """Return the Hilbert keys of vectors with norm at most ``radius``, on the curve determined by ``seed``.

    An extra coordinate maps every vector onto the sphere of that radius, where a larger inner product with a query
    of norm ``radius`` means a smaller distance. The sphere is projected onto ``axes`` random directions and randomly
    shifted within the curve's hypercube, so neighbours separated on one curve are likely to be close on another.
    """
    scaled = vectors / radius
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.sum(scaled**2, axis=1)))]
    )
    rng = np.random.default_rng(seed)
    num_dims = augmented.shape[1]
    directions, _ = np.linalg.qr(rng.standard_normal((num_dims, min(axes, num_dims))))
    # Scale so that +/- 3 standard deviations of a projection span half the hypercube's side.
    projected = np.clip(augmented @ directions * max(1, np.sqrt(num_dims) / 3), -1, 1)
    shifted = (projected + 1) / 4 + rng.random(directions.shape[1]) / 2
    return hilbert_keys((shifted * 2**BITS).astype(np.uint32))
