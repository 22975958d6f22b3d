"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014): rows from the same BWT keep their relative order, so only the
interleaving needs to be computed. As in Egidi and Manzini (2017), blocks of tied rows give the longest common
prefix (LCP) lengths, and resolved rows are skipped. This implementation doubles the depth on each iteration.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from staypower.llm.tasks import mark_run_starts, lengths_to_offsets

# Symbol 0 is the end-of-shard sentinel, and bytes are encoded as value + 1. Seven symbols fit in a sort key.
_SYMBOLS, _SYMBOLS_PER_KEY = 257, 7


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a shard, with one row per suffix (including the empty suffix) in sorted order."""

    symbols: np.ndarray  # symbol preceding each suffix
    positions: np.ndarray  # suffix array: start offset of each suffix


class MergedTransform(NamedTuple):
    """The rows of multiple BWTs in merged sort order."""

    interleave: (
        np.ndarray
    )  # row index into the concatenated BWTs for each merged position
    common: (
        np.ndarray
    )  # LCP length with the previous row, rounded down to an iteration's depth


def transform(shard: bytes) -> BurrowsWheelerTransform:
    """Compute a shard's BWT by prefix doubling, which takes few iterations unless the shard has long repeats."""
    size = len(shard) + 1
    symbols = np.zeros(size + _SYMBOLS_PER_KEY, np.int64)
    symbols[: size - 1] = np.frombuffer(shard, np.uint8).astype(np.int64) + 1
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys * _SYMBOLS + symbols[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    suffixes = np.arange(size)
    indices = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(suffixes):
        order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffixes[order]
        ranks[suffixes], is_tied = _find_equal_key_runs(keys[order], indices)
        suffixes = suffixes[is_tied]
        indices = indices[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return BurrowsWheelerTransform(
        symbols[suffix_array - 1].astype(np.uint16), suffix_array
    )


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Merge BWT symbol arrays, refining the interleave until rows are sorted by their first `depth` symbols."""
    offsets = lengths_to_offsets(map(len, transforms))
    size = offsets[-1]
    # The inverse last-to-first (LF) mapping points each row to the row of the suffix one symbol shorter.
    inverse_lf = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[inverse_lf]

    interleave = np.arange(size)
    lcp = np.zeros(size, np.int32)
    ranks = np.zeros(size, np.int64)
    rows = np.arange(size)
    indices = np.arange(size)
    lookahead = np.arange(size)
    sorted_depth = 0
    for bit in f"{depth:b}":
        keys = ranks[rows] * size + ranks[lookahead[rows]]
        lookahead = lookahead[lookahead]
        sorted_depth = 2 * sorted_depth
        if bit == "1":
            keys = keys * _SYMBOLS + first_symbols[lookahead[rows]]
            lookahead = inverse_lf[lookahead]
            sorted_depth = sorted_depth + 1
        # Keys are already sorted within each BWT, so the stable sort only merges one run per BWT.
        order = np.argsort(keys, kind="stable")
        interleave[indices] = merged_rows = rows[order]
        block_starts, is_tied = _find_equal_key_runs(keys[order], indices)
        ranks[merged_rows] = block_starts
        lcp[indices[block_starts != indices]] = sorted_depth
        is_unresolved = np.empty(len(rows), bool)
        is_unresolved[order] = is_tied
        rows = rows[is_unresolved]
        indices = indices[is_tied]
    return MergedTransform(interleave, lcp)


def _find_equal_key_runs(
    sorted_keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each key, return the start index of its run of equal keys and whether the run has multiple rows."""
    is_run_start = mark_run_starts(sorted_keys)
    return np.maximum.accumulate(indices * is_run_start), ~(
        is_run_start & np.roll(is_run_start, -1)
    )
