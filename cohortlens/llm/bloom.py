"""Bloom filters of a fixed size as numpy bitmaps."""

from __future__ import annotations

import numpy as np

_PROBES = 3


def empty(bits: int) -> np.ndarray:
    """A filter of 2**bits bits."""
    return np.zeros(1 << (bits - 3), np.uint8)


def places(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """The bit numbers of 64-bit hashes, one row a probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    mask = np.uint64(8 * bitmap.size - 1)
    return np.stack([(hashes + np.uint64(i) * step) & mask for i in range(_PROBES)]).astype(np.int64)


def add(bitmap: np.ndarray, bit_numbers: np.ndarray) -> None:
    flat = np.unique(bit_numbers)
    np.bitwise_or.at(bitmap, flat >> 3, np.left_shift(1, flat & 7).astype(np.uint8))


def holds(bitmap: np.ndarray, bit_numbers: np.ndarray) -> np.ndarray:
    """For each hash, whether all its bits are set: never false for one that was added."""
    return ((bitmap[bit_numbers >> 3] >> (bit_numbers & 7).astype(np.uint8)) & 1).all(0)
