"""Sliding-window hashes and minima over a single text. Results are deterministic across processes."""

import zlib
from collections.abc import Callable, Sequence

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> _HALF_WIDTH_BITS
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, or an empty array for shorter input."""
    return mix64(
        _reduce_sliding_windows(
            values.astype(np.uint64), width, lambda left, right: mix64(left) + right
        )
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, or an empty array for shorter input."""
    return _reduce_sliding_windows(values, width, np.minimum)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by combining smaller windows pairwise, in log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
