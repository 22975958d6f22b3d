"""Tests that batch scoring with a saved random forest matches Spark ML's row-by-row probabilities."""

import numpy as np

from staypower.ml.classifiers import Forest
from staypower.ml.splitting import get_class_sizes
from staypower.ml.training_set import TrainingSet
from staypower.settings import Training
from tests.support import sum_plan_metric, create_points_df, collect_sorted_rows


def test_loaded_forest_batch_scores_match_original_model(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 6, (400, 3))
    train_df = create_points_df(
        spark, values, (values[:, 0] > 1) & (rng.random(400) < values[:, 1] / 5)
    )
    training_set = TrainingSet.of(train_df, get_class_sizes(train_df))
    forest = Forest.fit(training_set, Training(trees=13, max_depth=5))
    forest.save(spark, str(tmp_path))
    loaded_forest = Forest.load(spark, str(tmp_path))
    Forest.fit(training_set, Training(trees=1, max_depth=1)).save(spark, str(tmp_path))

    # Half-integer values fall exactly on the split thresholds.
    points_df = create_points_df(
        spark, [*rng.integers(-1, 12, (2_500, 3)) / 2, [np.nan, np.inf, -np.inf]]
    ).coalesce(1)
    scored_df = loaded_forest.with_probability(points_df)
    columns = ("customer_id", "probability")
    assert collect_sorted_rows(scored_df, *columns) == collect_sorted_rows(
        forest.with_probability(points_df), *columns
    )
    assert (
        sum_plan_metric(scored_df, "ArrowEvalPython", "pythonNumRowsReceived") == 2_501
    )
