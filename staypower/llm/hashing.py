"""64-bit hashes of words and sliding windows that are deterministic across tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window. Return an empty array if there are fewer than `window_size` values."""
    return reduce_windows(
        values.astype(np.uint64, copy=False), window_size, _combine_hashes
    )


def reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window in log(window_size) passes by combining halves that may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # The mixing constants come from the SplitMix64 generator.
    mixed = first + np.uint64(0x9E3779B97F4A7C15)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed += second
    return mixed
