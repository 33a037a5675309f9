"""SimHash arithmetic on whole arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each run of ``sizes[i]`` hashes; a run may be empty (then zero).

    A fingerprint's bit is set if more than half of the run's hashes set it. Bits are counted
    eight at a time in the bytes of 64-bit words, over stretches of at most 255 hashes, so
    that no byte overflows.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    result = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    n = sizes[full]
    starts = np.cumsum(n) - n
    pieces = -(-n // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        over = (2 * counts > n[:, None]).astype(np.uint8)
        result[full] |= np.ascontiguousarray(over).view("<u8").ravel() << np.uint64(shift)
    return result
