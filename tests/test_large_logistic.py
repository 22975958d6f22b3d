"""Tests for logistic regression fitted with Newton's method, used for large training sets."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA

from staypower.ml.classifiers import Logistic
from staypower.ml.splitting import get_class_sizes
from staypower.ml.training_set import TrainingSet
from staypower.settings import Training
from tests.support import create_points_df


@pytest.mark.parametrize("noise", [0, 2])
def test_minimizes_regularized_loss_without_pca(spark, monkeypatch, noise):
    monkeypatch.setattr("staypower.ml.classifiers.MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(PCA, "fit", lambda *_: pytest.fail("The rows were rotated"))
    rng = np.random.default_rng(0)
    normal_feature = rng.normal(size=600)
    skewed_feature = rng.lognormal(0, 3, 600)
    features = np.column_stack(
        [normal_feature, -normal_feature, skewed_feature, np.zeros(600)]
    )
    labels = (normal_feature + noise * rng.normal(size=600) > 0.8).astype(int)
    points_df = create_points_df(spark, features, labels)
    model = Logistic.fit(
        TrainingSet(points_df.repartition(3, "churned"), get_class_sizes(points_df))
    )

    probabilities = np.exp(
        -np.logaddexp(0, -(features @ model.coefficients + model.intercept))
    )
    weighted_residuals = (
        (probabilities - labels) * len(labels) / (2 * np.bincount(labels)[labels])
    )
    gradient = (
        weighted_residuals @ features
        + np.array(model.coefficients) / Training().inverse_penalty
    )
    np.testing.assert_allclose([*gradient, weighted_residuals.sum()], 0, atol=1e-4)
