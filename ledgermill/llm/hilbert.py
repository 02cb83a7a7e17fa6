"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must all be below ``2**bits``.

    Consecutive keys map to adjacent cells. ``bits`` times the dimension count must be under 64.
    """
    axes = cells.T.astype(np.int64)
    # From coarse to fine, rotate and reflect the lower bits to match the curve in their subcube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
