"""Histogram-based random forest training for large datasets, without per-row, per-tree state.

Spark ML keeps each row's bootstrap count and current node for every tree, about 2 KB per row for 200 trees.
Here a row is stored as one byte per feature. Each level takes one pass, in which tasks regenerate the bootstrap
samples from their seeds and count the classes per node and bin. The counts are shuffled by tree, and only
the best splits are collected. The algorithm is the same as Spark ML's, but the random draws differ.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from staypower.functions.chance import random_fraction
from staypower.ml import histograms
from staypower.ml.histograms import BINS, TreeLevel
from staypower.ml.training_set import TrainingSet
from staypower.ml.tree_tables import write_forest
from staypower.session import materialize
from staypower.settings import Training

# A task holds the histograms for one level of all trees, about 130 MB for this many leaves.
MAX_LEAVES = 2**18
MAX_TASK_ROWS = 2_000_000

# As in Spark ML, bin edges are estimated from a sample of about this many rows. The histograms still use all rows.
_EDGE_SAMPLE_ROWS = 10_000


def train_forest(data: TrainingSet, config: Training = Training()) -> str:
    """Train a random forest and return the path of the saved model.

    Each tree has its own bootstrap sample of all rows, and each split considers sqrt(feature count) features.
    """
    spark = data.points.sparkSession
    num_trees = config.trees
    seed = config.seed % 2**64
    edges = _compute_bin_edges(data, config.seed)
    cores = spark.sparkContext.defaultParallelism
    df = data.points.select("point", "churned").mapInArrow(
        partial(histograms.pack, edges), histograms.BLOCKS_SCHEMA
    )
    blocks_df = materialize(
        df.repartitionById(
            cores * math.ceil(data.count / MAX_TASK_ROWS / cores), "task"
        )
    )
    class_weights = np.array(
        [data.count / (2 * max(data.sizes[label], 1)) for label in (0, 1)]
    )

    shape = (num_trees, 2 ** (config.max_depth + 1))
    feature = np.zeros(shape, np.int16)
    last_bin = np.full(shape, BINS - 1, np.uint8)
    gain = np.zeros(shape)
    counts = np.zeros((*shape, 2), np.int64)
    counts[:, 1] = data.sizes[0], data.sizes[1]
    rng = np.random.default_rng(seed).spawn(1)[0]
    for width in (2**depth for depth in range(config.max_depth)):
        candidates = rng.random((num_trees, len(edges), width)).argsort(axis=1)[
            :, : math.ceil(math.sqrt(len(edges)))
        ]
        level = TreeLevel(
            feature[:, :width], last_bin[:, :width], candidates.astype(np.int16), seed
        )
        splits = _find_best_splits(blocks_df, level, len(edges), class_weights)
        # Discard splits below a leaf: its rows are still routed to a left child, which is not part of the tree.
        splits = splits[(splits.node == 1) | (gain[splits.tree, splits.node // 2] > 0)]
        if splits.empty:
            break
        tree = splits.tree
        node = splits.node
        sides = np.stack(splits.sides).reshape(-1, 2, 2)
        feature[tree, node], last_bin[tree, node], gain[tree, node] = (
            splits.feature,
            splits.last_bin,
            splits.gain,
        )
        counts[tree, node], counts[tree, 2 * node], counts[tree, 2 * node + 1] = (
            sides.sum(1),
            sides[:, 0],
            sides[:, 1],
        )

    padded_edges = np.array(
        [
            np.pad(feature_edges, (0, BINS - len(feature_edges)))
            for feature_edges in edges
        ]
    )
    return write_forest(
        spark,
        len(edges),
        feature,
        padded_edges[feature, last_bin],
        gain,
        counts,
        class_weights,
    )


def _find_best_splits(
    blocks_df: DataFrame, level: TreeLevel, num_features: int, weights: np.ndarray
) -> pd.DataFrame:
    counts_df = blocks_df.mapInArrow(
        partial(histograms.count_classes, level, num_features), histograms.COUNTS_SCHEMA
    )
    by_tree = counts_df.repartitionById(
        blocks_df.sparkSession.sparkContext.defaultParallelism, "tree"
    ).groupBy("tree")
    choose_splits = partial(histograms.choose_splits, level, weights)
    return (
        by_tree.applyInArrow(
            lambda counts: choose_splits(counts), histograms.SPLITS_SCHEMA
        )
        .toArrow()
        .to_pandas()
    )


def _compute_bin_edges(data: TrainingSet, seed: int) -> list[np.ndarray]:
    random_value = random_fraction(seed, "bins", *data.points.drop("point").columns)
    sample = (
        data.points.where(random_value < _EDGE_SAMPLE_ROWS / data.count)
        .select("point")
        .toArrow()
    )
    points = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return [_compute_quantile_cuts(values) for values in points.T]


def _compute_quantile_cuts(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, or those nearest evenly spaced quantiles if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cumulative_counts = counts.cumsum()[:-1]
    if len(midpoints) < BINS:
        return midpoints
    target_ranks = np.arange(1, BINS) * len(values) / BINS
    return midpoints[
        np.unique(np.abs(cumulative_counts - target_ranks[:, None]).argmin(axis=1))
    ]
