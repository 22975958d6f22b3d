"""Tests that mask-based random forest attributions match those from scoring one row per permutation step."""

import numpy as np
import pyarrow as pa
import pytest

from staypower.ml import attribution, leaves
from staypower.ml.classifiers import Forest
from staypower.ml.descent import FlatForest
from staypower.ml.scaling import FeatureScale, Scaler
from staypower.ml.splitting import get_class_sizes
from staypower.ml.training_set import TrainingSet
from staypower.settings import Training
from tests.support import assert_same_rows, sum_plan_metric, create_points_df

NUM_CUSTOMERS = 3_000


@pytest.fixture(scope="module")
def explain(spark):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [
            rng.normal(size=(NUM_CUSTOMERS, 3)),
            rng.integers(0, 2, NUM_CUSTOMERS),
            np.ones(NUM_CUSTOMERS),
        ]
    )
    points_df = create_points_df(
        spark, values, values[:, :4].sum(axis=1) > 2 * rng.normal(size=NUM_CUSTOMERS)
    )
    training_set = TrainingSet.of(points_df, get_class_sizes(points_df))
    forest = Forest.fit(training_set, Training(trees=6))
    scaler = Scaler([FeatureScale(name, i) for i, name in enumerate("abcde", start=1)])
    features_df = points_df.selectExpr(
        "customer_id", *(f"point[{i}] AS {name}" for i, name in enumerate("abcde"))
    )
    background = attribution.sample_background(training_set, forest, 4)
    return lambda: attribution.explain(features_df, forest, scaler, background)


def test_masked_attributions_match_fallback_without_exploding_steps(
    explain, monkeypatch
):
    attributions_df = explain()
    assert (
        sum_plan_metric(attributions_df, "Generate", "numOutputRows")
        == 5 * NUM_CUSTOMERS
    )
    assert attributions_df.where("feature_name = 'e' AND contribution != 0").isEmpty()
    monkeypatch.setattr(attribution, "MAX_MASKED_TREE_NODES", 0)
    assert_same_rows(attributions_df, explain().toArrow())


def make_unbalanced_trees(rng, depth, num_trees=4):
    """Build a node table of random trees with integer splits on four features and the leftmost leaf at `depth`."""
    nodes = []
    for tree_id in range(num_trees):
        levels = [0]
        for node_id, level in enumerate(levels):
            row = {
                "tree": tree_id,
                "left": -1,
                "right": -1,
                "feature": -1,
                "threshold": np.nan,
                "share": rng.random(),
            }
            if level < depth and (levels.index(level) == node_id or rng.random() < 0.8):
                row |= {"left": len(levels), "right": len(levels) + 1}
                row |= {
                    "feature": int(rng.integers(4)),
                    "threshold": float(rng.integers(9)),
                }
                levels += [level + 1] * 2
            nodes.append(row)
    return pa.Table.from_pylist(nodes)


@pytest.mark.parametrize("depth", [0, 1, 8, 10])
def test_scores_permutations_in_one_batch_with_deduplicated_endpoints(
    monkeypatch, depth
):
    rng = np.random.default_rng(depth)
    num_customers = 333
    num_permutations = 3
    num_features = 5
    nodes = make_unbalanced_trees(rng, depth)
    sort_keys = rng.integers(0, 2**62, (num_customers, num_permutations, num_features))
    background, points = np.split(
        rng.integers(0, 10, (num_permutations + num_customers, num_features)).astype(
            float
        ),
        [num_permutations],
    )
    ranks = sort_keys.argsort().argsort()
    steps = np.stack(
        [
            np.where(ranks < step, points[:, None], background)
            for step in range(num_features + 1)
        ],
        axis=2,
    )
    step_scores = (
        FlatForest(nodes)
        .shares(pa.array(list(steps.reshape(-1, num_features))))
        .to_numpy()
        .reshape(steps.shape[:3])
    )

    forest = leaves.MaskedForest(nodes, num_features)
    batch_sizes = []
    score_fn = forest.probabilities
    monkeypatch.setattr(leaves, "_POINTS_AT_ONCE", 1_000)
    monkeypatch.setattr(
        forest,
        "probabilities",
        lambda rows: batch_sizes.append(len(rows)) or score_fn(rows),
    )
    batch = pa.record_batch(
        {"point": list(points), "lots": list(sort_keys.reshape(num_customers, -1))}
    )
    (result_batch,) = leaves.credit_features(forest, background, [batch])
    contributions = np.array(result_batch["contribution"].to_pylist())
    np.testing.assert_allclose(
        contributions,
        np.take_along_axis(np.diff(step_scores), ranks, 2).mean(axis=1),
        atol=1e-12,
    )
    assert not contributions[:, 4].any()
    assert (
        len(batch_sizes) == 1
        and batch_sizes[0]
        <= num_permutations + num_customers + 3 * num_permutations * num_customers
    )
