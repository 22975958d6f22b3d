"""Tests for histogram-based random forest training, used for large training sets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from staypower.ml import histograms
from staypower.ml.classifiers import Forest
from staypower.ml.splitting import get_class_sizes
from staypower.ml.training_set import TrainingSet
from staypower.settings import Training
from tests.support import create_points_df


@pytest.fixture
def every_set_is_large(monkeypatch):
    monkeypatch.setattr("staypower.ml.classifiers.MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Rows were cached once per tree"),
    )


def compute_exact_tree_probabilities(points, labels, weights, depth):
    """Return each row's churn probability from a reference tree built by exhaustive split search."""

    def compute_impurity(mask):
        return (
            (weights * labels)[mask].sum()
            * (weights * (1 - labels))[mask].sum()
            / weights[mask].sum()
        )

    candidate_splits = [
        values <= threshold
        for values in points.T
        for threshold in np.unique(values[weights > 0])[:-1]
    ]
    probabilities = np.full(len(points), np.average(labels, weights=weights))
    if depth and candidate_splits:
        left_mask = min(
            candidate_splits,
            key=lambda mask: compute_impurity(mask) + compute_impurity(~mask),
        )
        for mask in (left_mask, ~left_mask):
            probabilities[mask] = compute_exact_tree_probabilities(
                points[mask], labels[mask], weights[mask], depth - 1
            )
    return probabilities


def test_each_tree_selects_best_splits_for_its_bootstrap_sample(
    spark, every_set_is_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(0)
    config = Training(trees=5, max_depth=3)
    values = rng.integers(0, 8, (1_500, 2))
    points_df = create_points_df(
        spark, values, rng.random(1_500) < 0.1 + values.prod(axis=1) / 60
    )
    training_set = TrainingSet.of(points_df, get_class_sizes(points_df))
    Forest.fit(training_set, config).save(spark, str(tmp_path))
    scored = (
        Forest.load(spark, str(tmp_path))
        .with_probability(training_set.points)
        .toPandas()
    )

    points = np.stack(scored.point)
    labels = scored.churned.to_numpy()
    bootstrap_counts = np.zeros((config.trees, 1_500))
    for block in range(3):
        block_rng = np.random.default_rng([config.seed, 0, block])
        for tree_counts in bootstrap_counts:
            row_indices, sample_counts = histograms.bootstrap(block_rng, 500)
            tree_counts[500 * block + row_indices] = sample_counts
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.08
    )
    tree_probabilities = [
        compute_exact_tree_probabilities(
            points, labels, tree_counts / np.bincount(labels)[labels], 3
        )
        for tree_counts in bootstrap_counts
    ]
    np.testing.assert_allclose(scored.probability, np.mean(tree_probabilities, axis=0))


def test_large_single_class_training_set_predicts_probability_one(
    spark, every_set_is_large
):
    points_df = create_points_df(spark, np.eye(4))
    forest = Forest.fit(
        TrainingSet.of(points_df, get_class_sizes(points_df)), Training(trees=2)
    )
    assert {
        row.probability for row in forest.with_probability(points_df).collect()
    } == {1}


@pytest.mark.parametrize("depth", [0, 1, 5, 7])
def test_top_tree_levels_avoid_per_row_lookups(monkeypatch, depth):
    rng = np.random.default_rng(0)
    level_width = 2**depth
    num_rows = 2_000
    codes = rng.integers(0, 2 * histograms.BINS, (6, num_rows), np.uint8)
    split_features, candidate_features = rng.integers(
        0, 6, (2, 1, level_width), np.int16
    )
    level = histograms.TreeLevel(
        split_features,
        rng.integers(8, 24, (1, level_width), np.uint8),
        candidate_features[None],
        1,
    )
    row_indices, sample_counts = histograms.bootstrap(
        np.random.default_rng([1, 0, 0]), num_rows
    )
    expected = np.zeros((level_width, 2 * histograms.BINS), np.int32)
    for row_codes, sample_count in zip(
        codes.T[row_indices], sample_counts, strict=True
    ):
        node = 1
        while node < level_width:
            node = 2 * node + int(
                row_codes[split_features[0, node]] // 2 > level.last_bin[0, node]
            )
        expected[
            node - level_width, row_codes[candidate_features[0, node - level_width]]
        ] += sample_count

    lookups = []
    monkeypatch.setattr(
        histograms,
        "_pick",
        lambda values, indices: lookups.append(indices) or values.take(indices),
    )
    input_batch = pa.record_batch(
        {"part": [0], "block": [0], "codes": [codes.tobytes()]}
    )
    (histogram_batch,) = histograms.count_classes(level, len(codes), [input_batch])
    assert histogram_batch["counts"][0].as_py() == expected.tobytes()
    assert len(lookups) <= 5 + 3 * max(depth - 5, 0)
