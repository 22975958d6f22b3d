"""Executor-side random forest training: building class histograms and choosing splits from them."""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32

# Sized so that a block stays in the CPU cache while it is processed for all trees.
BLOCK_ROWS = 24_000

# In these top levels, evaluating every split on all rows is cheaper than looking up the split for each row.
_SWEPT_LEVELS = 5

BLOCKS_SCHEMA = "task int, part int, block int, codes binary"
COUNTS_SCHEMA = "tree int, counts binary"
SPLITS_SCHEMA = (
    "tree int, node int, feature int, last_bin int, gain double, sides array<bigint>"
)

# Maps a random 16-bit value to a row's bootstrap count, which follows a Poisson distribution with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(np.searchsorted(_POISSON_LOOKUP, 1))


class TreeLevel(NamedTuple):
    """The splits chosen so far for all trees, and the candidate features for each node of the next level.

    Nodes are numbered from 1, and node n has children 2n (left) and 2n + 1 (right). A row goes left if its
    bin for `feature` is at most `last_bin`.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    candidates: np.ndarray
    seed: int


def pack(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's (point, churned) rows as blocks with one byte per feature: `2 * bin + label`."""
    encoded_batches = [_encode_bins(cuts, batch) for batch in batches if len(batch)]
    if not encoded_batches:
        return
    codes = np.hstack(encoded_batches)
    partition_id = TaskContext.get().partitionId()
    num_blocks = math.ceil(codes.shape[1] / BLOCK_ROWS)
    for block_id, block in enumerate(np.array_split(codes, num_blocks, axis=1)):
        ids = {
            "task": partition_id * num_blocks + block_id,
            "part": partition_id,
            "block": block_id,
        }
        columns = {name: np.int32([value]) for name, value in ids.items()}
        yield pa.record_batch({**columns, "codes": [block.tobytes()]})


def count_classes(
    level: TreeLevel, features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the rows of each tree's bootstrap sample by candidate feature, node in the level, bin and class."""
    num_trees, num_candidates, width = level.candidates.shape
    counts = np.zeros((num_trees, num_candidates, width * BINS * 2), np.int32)
    for block in (block for batch in batches for block in batch.to_pylist()):
        codes = np.frombuffer(block["codes"], np.uint8).reshape(features, -1)
        rng = np.random.default_rng([level.seed, block["part"], block["block"]])
        for tree in range(num_trees):
            rows, sample_counts = bootstrap(rng, codes.shape[1])
            node = _route_rows(
                codes, rows, level.feature[tree], 2 * level.last_bin[tree] + 1
            )
            node_offsets = node * (BINS * 2)
            for histogram, candidate_features in zip(
                counts[tree], level.candidates[tree], strict=True
            ):
                indices = _gather_codes(codes, rows, candidate_features, node).astype(
                    np.intp
                )
                indices += node_offsets
                np.add.at(histogram, indices, sample_counts)
    for tree in range(num_trees):
        yield pa.record_batch(
            {"tree": np.int32([tree]), "counts": [counts[tree].tobytes()]}
        )


def bootstrap(rng: np.random.Generator, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw one tree's Poisson bootstrap sample of a block, returning the sampled row indices and their counts."""
    draws = rng.bit_generator.random_raw(math.ceil(size / 4)).view(np.uint16)[:size]
    rows = np.flatnonzero(draws >= _FIRST_NONZERO_INDEX)
    return rows, _pick(_POISSON_LOOKUP, _pick(draws, rows)).astype(np.int32)


def choose_splits(level: TreeLevel, weights: np.ndarray, tallies: pa.Table) -> pa.Table:
    """Merge one tree's histograms from all tasks and return the highest-gain split of each node.

    The `sides` column holds the class counts of the left and right child.
    """
    tree = tallies["tree"][0].as_py()
    num_candidates, width = level.candidates[tree].shape
    counts = sum(
        np.frombuffer(task_counts.as_buffer(), np.int32).astype(np.int64)
        for task_counts in tallies["counts"]
    )
    left = (
        counts.reshape(num_candidates, width, BINS, 2)
        .cumsum(axis=2)
        .swapaxes(0, 1)
        .reshape(width, num_candidates * BINS, 2)
    )
    sides = np.stack([left, left[:, -1:] - left], axis=2)
    gains = _variance_gain(sides * weights)
    nodes = np.flatnonzero(gains.max(axis=1) > 0)
    best = gains.argmax(axis=1)[nodes]
    return pa.table(
        {
            "tree": np.full(len(nodes), tree, np.int32),
            "node": (width + nodes).astype(np.int32),
            "feature": level.candidates[tree, best // BINS, nodes].astype(np.int32),
            "last_bin": (best % BINS).astype(np.int32),
            "gain": gains[nodes, best],
            "sides": pa.ListArray.from_arrays(
                np.arange(len(nodes) + 1, dtype=np.int32) * 4,
                sides[nodes, best].ravel(),
            ),
        }
    )


def _encode_bins(cuts: Sequence[np.ndarray], batch: pa.RecordBatch) -> np.ndarray:
    points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(cuts, points.T, strict=True)
        ]
    )
    return (2 * bins + batch["churned"].to_numpy()).astype(np.uint8)


def _route_rows(
    codes: np.ndarray, rows: np.ndarray, feature: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Route `rows` through a tree's splits and return their zero-based node indices in the next level."""
    widths = [2**depth for depth in range(len(feature).bit_length() - 1)]
    if not (top_widths := widths[:_SWEPT_LEVELS]):
        return np.zeros(len(rows), np.intp)
    top_nodes = slice(2 * top_widths[-1])
    right_masks = (codes[feature[top_nodes]] > thresholds[top_nodes, None]).view(
        np.uint8
    )
    # Working bottom-up, each node inherits a row's destination from the child that the row would be routed to.
    destinations = right_masks[top_widths[-1] :]
    for width in reversed(top_widths[:-1]):
        left_destinations = destinations[::2]
        destinations = destinations[1::2] + np.uint8(top_widths[-1] // width)
        destinations -= left_destinations
        destinations *= right_masks[width : 2 * width]
        destinations += left_destinations
    node = _pick(destinations, rows).astype(np.intp)
    for width in widths[_SWEPT_LEVELS:]:
        is_right = _gather_codes(codes, rows, feature[width:], node) > _pick(
            thresholds[width:], node
        )
        node += node
        node += is_right
    return node


def _gather_codes(
    codes: np.ndarray, rows: np.ndarray, feature: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return each row's code for the `feature` of its `node`."""
    if len(feature) == 1:
        return _pick(codes[feature[0]], rows)
    indices = _pick(feature.astype(np.intp) * codes.shape[1], node)
    indices += rows
    return _pick(codes, indices)


def _variance_gain(sides: np.ndarray) -> np.ndarray:
    """Compute the label variance reduction from weighted class counts per child. It is 0 if either child is empty."""
    totals = sides[..., 0] + sides[..., 1]
    left, right = totals[..., 0], totals[..., 1]
    with np.errstate(invalid="ignore"):
        churn_rates = sides[..., 1] / totals
        return np.nan_to_num(
            left
            * right
            / (left + right) ** 2
            * (churn_rates[..., 0] - churn_rates[..., 1]) ** 2
        )


def _pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # The indices are always in range, and clip mode is the cheapest way to skip bounds checking.
    return values.take(indices, mode="clip")
