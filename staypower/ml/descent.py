"""Executor-side random forest scoring: vectorized tree traversal over batches of rows."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a batch's nodes and points fit in the CPU cache.
_TREE_BATCH_SIZE = 10
_ROW_BATCH_SIZE = 1_000


class FlatForest:
    """A forest stored as flat arrays, built from a node table sorted by `tree` and `node`.

    Every node has two slots in each array. A row starts at the first slot and moves to the second if it goes left.
    Leaves point to themselves, so all rows can be traversed in the same number of steps.
    """

    def __init__(self, nodes: pa.Table):
        tree, left, right, feature, threshold, churn_rate = (
            nodes[name].to_numpy()
            for name in ("tree", "left", "right", "feature", "threshold", "share")
        )
        root = np.searchsorted(tree, tree)
        is_internal = left >= 0
        children = np.where(
            is_internal, [root + right, root + left], np.arange(len(tree))
        ).T
        self._roots = 2 * np.unique(root)
        self._next = 2 * children.ravel()
        self._feature = np.where(is_internal, feature, 0).astype(np.intp).repeat(2)
        self._threshold = threshold.repeat(2)
        self._share = churn_rate.repeat(2)
        self._depth, level_nodes = 0, np.unique(root)
        while len(
            level_nodes := children[level_nodes[is_internal[level_nodes]]].ravel()
        ):
            self._depth += 1

    def shares(self, points: pa.Array) -> pa.Array:
        """Return each point's leaf churn rate, averaged over all trees."""
        totals = np.zeros(len(points))
        for start in range(0, len(points), _ROW_BATCH_SIZE):
            totals[start : start + _ROW_BATCH_SIZE] = self._summed_shares(
                points.slice(start, _ROW_BATCH_SIZE)
            )
        return pa.array(totals / len(self._roots))

    def _summed_shares(self, points: pa.Array) -> np.ndarray:
        values = points.flatten().to_numpy()
        totals = np.zeros(len(points))
        row_offsets = np.arange(0, len(values), len(values) // len(points))
        for start in range(0, len(self._roots), _TREE_BATCH_SIZE):
            node = self._roots[start : start + _TREE_BATCH_SIZE, None].repeat(
                len(points), axis=1
            )
            for _ in range(self._depth):
                indices = self._feature.take(node, mode="clip")
                indices += row_offsets
                node += values.take(indices, mode="clip") <= self._threshold.take(
                    node, mode="clip"
                )
                node = self._next.take(node, mode="clip")
            # Sum one tree at a time to match Spark ML's floating-point rounding exactly.
            for tree_predictions in self._share.take(node, mode="clip"):
                totals += tree_predictions
        return totals
