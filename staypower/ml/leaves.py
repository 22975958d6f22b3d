"""Task-local forest explanation: vectorized scoring of feature permutations to estimate Shapley values.

A forest has many nodes but few distinct thresholds. Each threshold is evaluated once on all points, producing a bitmask
with one bit per point. Trees are then traversed by combining bitmasks, processing 64 points per word operation.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64

# Chunk size at which one tree's bitmasks fit in the CPU cache.
_POINTS_AT_ONCE = 28_000
_CUSTOMER_BATCH_SIZE = 1_000


class MaskedForest:
    """A forest padded to perfect binary trees of equal depth. Padding nodes route every point left."""

    def __init__(self, nodes: pa.Table, features: int):
        feature, threshold, churn_rate = (
            nodes[name].to_numpy() for name in ("feature", "threshold", "share")
        )
        self._cuts = [
            np.unique(threshold[feature == feature_idx])
            for feature_idx in range(features)
        ]
        # Mask 0 is all zeros and is used for leaf nodes.
        mask_idx = np.zeros(len(nodes), np.intp)
        offset = 1
        for feature_idx, bin_edges in enumerate(self._cuts):
            mask_idx[feature == feature_idx] = offset + np.searchsorted(
                bin_edges, threshold[feature == feature_idx]
            )
            offset += len(bin_edges)

        roots, children = _index_roots_and_children(nodes)
        levels = [roots[:, None]]
        for _ in range(get_max_depth(nodes)):
            levels.append(children[levels[-1]].reshape(len(roots), -1))
        self._shares = churn_rate[levels.pop()] / len(roots)
        # Store splits in preorder: node, left subtree, right subtree.
        splits = np.empty((*self._shares.shape, 0), np.intp)
        for level in reversed(levels):
            splits = np.dstack(
                [mask_idx[level], splits.reshape(*level.shape, 2 * splits.shape[2])]
            )
        self._splits = splits[:, 0]

    def stretches(self, points: np.ndarray) -> np.ndarray:
        """Return the bin index of each feature value: the number of that feature's thresholds below it."""
        bins = [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(self._cuts, points.T, strict=True)
        ]
        return np.column_stack(bins).astype(
            np.min_scalar_type(max(map(len, self._cuts)))
        )

    def probabilities(self, binned_points: np.ndarray) -> np.ndarray:
        """Return each binned point's churn probability: its leaf's churn rate averaged over all trees."""
        chunks = np.array_split(
            binned_points, math.ceil(len(binned_points) / _POINTS_AT_ONCE)
        )
        return np.concatenate(
            [self._summed_shares(self._masks(chunk))[: len(chunk)] for chunk in chunks]
        )

    def _masks(self, binned_points: np.ndarray) -> np.ndarray:
        """Build one bitmask per threshold, marking the points routed to the right child."""
        columns = np.pad(
            binned_points, ((0, -len(binned_points) % _WORD_BITS), (0, 0))
        ).T.copy()
        masks = [np.zeros((1, columns.shape[1] // 8), np.uint8)]
        for bin_edges, values in zip(self._cuts, columns, strict=True):
            masks.append(
                np.packbits(
                    values > np.arange(len(bin_edges), dtype=values.dtype)[:, None],
                    axis=1,
                )
            )
        return np.concatenate(masks).view(np.uint64)

    def _summed_shares(self, masks: np.ndarray) -> np.ndarray:
        totals = np.zeros(masks.shape[1] * _WORD_BITS)
        buffer = np.empty((self._splits.shape[1], masks.shape[1]), np.uint64)
        for splits, values in zip(self._splits, self._shares, strict=True):
            totals += values.take(
                _find_leaf_indices(masks.take(splits, axis=0, out=buffer, mode="clip")),
                mode="clip",
            )
        return totals


def get_max_depth(nodes: pa.Table) -> int:
    """Return the maximum number of splits on any root-to-leaf path in the forest."""
    (level, children), is_split, depth = (
        _index_roots_and_children(nodes),
        nodes["left"].to_numpy() >= 0,
        0,
    )
    while len(level := children[level[is_split[level]]].ravel()):
        depth += 1
    return depth


def credit_features(
    forest: MaskedForest, background: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `point` and `lots` (the sort keys of each feature permutation) with a per-feature `contribution`."""
    baselines = forest.stretches(background)
    num_features = background.shape[1]
    for input_batch in batches:
        for start in range(0, len(input_batch), _CUSTOMER_BATCH_SIZE):
            batch = input_batch.slice(start, _CUSTOMER_BATCH_SIZE)
            inputs = forest.stretches(
                batch["point"].flatten().to_numpy().reshape(len(batch), num_features)
            )
            sort_keys = (
                batch["lots"].flatten().to_numpy().reshape(len(batch), *baselines.shape)
            )
            marginals = _compute_contributions(forest, baselines, inputs, sort_keys)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_features
            contributions = pa.ListArray.from_arrays(
                offsets, marginals.mean(axis=1).ravel()
            )
            yield batch.drop_columns(["point", "lots"]).append_column(
                "contribution", contributions
            )


def _compute_contributions(
    forest: MaskedForest, baselines: np.ndarray, inputs: np.ndarray, lots: np.ndarray
) -> np.ndarray:
    """Compute each feature's marginal contribution along the permutation path from each baseline to each input."""
    # No tree can distinguish two values in the same bin, so those features are skipped.
    same_bin = baselines == inputs[:, None]
    ranks = np.lexsort((lots, same_bin)).argsort(axis=2)
    steps = np.arange(1, lots.shape[2])
    row, base, step = np.nonzero(steps < (~same_bin).sum(axis=2, keepdims=True))
    rank_dtype = np.min_scalar_type(lots.shape[2])
    use_input = ranks.astype(rank_dtype)[row, base] <= step.astype(rank_dtype)[:, None]
    # Paths share their endpoints, so score those only once.
    probs = forest.probabilities(
        np.vstack(
            [baselines, inputs, np.where(use_input, inputs[row], baselines[base])]
        )
    )
    baseline_probs, input_probs, intermediate_probs = np.split(
        probs, [len(baselines), len(baselines) + len(inputs)]
    )
    path_probs = np.tile(
        input_probs[:, None, None], (1, len(baselines), lots.shape[2] + 1)
    )
    path_probs[:, :, 0], path_probs[row, base, step + 1] = (
        baseline_probs,
        intermediate_probs,
    )
    return np.take_along_axis(np.diff(path_probs), ranks, 2)


def _index_roots_and_children(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the roots and of each node's two children. Leaves point to themselves."""
    tree, left, right = (nodes[name].to_numpy() for name in ("tree", "left", "right"))
    root = np.searchsorted(tree, tree)
    return (
        np.unique(root),
        np.where(left >= 0, [root + left, root + right], np.arange(len(tree))).T,
    )


def _find_leaf_indices(masks: np.ndarray) -> np.ndarray:
    """Return each point's left-to-right leaf index from a perfect tree's split bitmasks. Modifies `masks` in place."""
    subtree = masks
    # For points routed right at the root, copy the right subtree's bits into the left, then descend into the left only.
    while half := len(subtree) // 2:
        left = subtree[1 : half + 1]
        right = subtree[half + 1 :]
        right ^= left
        right &= subtree[0]
        left ^= right
        subtree = left
    leaf_indices = np.zeros(masks.shape[1] * _WORD_BITS, np.min_scalar_type(len(masks)))
    for went_right in np.unpackbits(
        masks[: len(masks).bit_length()].view(np.uint8), axis=1
    ):
        leaf_indices += leaf_indices
        leaf_indices += went_right
    return leaf_indices
