"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate and at most 63 in total.

    Cells with consecutive keys share a face, so rows that are close in key order are close in space.
    """
    axes = cells.T.astype(np.int64)
    # From the coarsest level down, undo the reflection or axis swap that the curve applies in each subcube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
