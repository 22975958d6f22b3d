"""Distributed logistic regression using Newton's method.

Rows are read once into cached matrix blocks. In each iteration, every task sums the loss, gradient and Hessian
over its blocks, and only those partial sums are collected. Correlated features need no extra iterations.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from staypower.ml.training_set import TrainingSet
from staypower.settings import Training

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop after a step whose predicted improvement is below this fraction of the loss.
_TOLERANCE = 1e-9


def fit_logistic(data: TrainingSet, training: Training = Training()) -> np.ndarray:
    """Return the fitted coefficients, followed by the unregularized intercept. Both classes must be present."""
    blocks = (
        data.points.select("point", "churned")
        .mapInArrow(_pack_matrices, "terms int, rows binary")
        .persist()
    )
    try:
        class_weights = np.array(
            [data.count / (2 * data.sizes[label]) for label in (0, 1)]
        )
        penalty = np.append(
            np.full(
                blocks.select("terms").first().terms - 1, 1 / training.inverse_penalty
            ),
            0,
        )
        coefs, step, best_loss = np.zeros(len(penalty)), np.zeros(len(penalty)), np.inf
        for _ in range(training.max_iterations + 1):
            loss, gradient, hessian = _evaluate_objective(
                blocks, class_weights, penalty, coefs + step
            )
            if not np.isfinite(loss):
                raise ValueError("The features must be finite numbers")
            if loss > best_loss:
                step /= 2
                continue
            coefs, step, best_loss = (
                coefs + step,
                -np.linalg.solve(hessian, gradient),
                loss,
            )
            if -gradient @ step < _TOLERANCE * loss:
                return coefs + step
        return coefs
    finally:
        blocks.unpersist()


def _evaluate_objective(
    blocks: DataFrame, weights: np.ndarray, penalty: np.ndarray, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularized loss, gradient and Hessian at the coefficient vector `terms`."""
    partials = blocks.mapInArrow(
        partial(_compute_partial_sums, weights, terms), "sums binary"
    ).collect()
    loss, gradient, hessian = np.split(
        sum(np.frombuffer(row.sums) for row in partials), [1, 1 + len(terms)]
    )
    hessian = hessian.reshape(len(terms), -1) + np.diag(penalty)
    return loss[0] + penalty @ terms**2 / 2, gradient + penalty * terms, hessian


def _pack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of (point, churned) rows as a matrix whose last column is the label."""
    for batch in filter(len, batches):
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        matrix = np.column_stack([points, batch["churned"].to_numpy()])
        yield pa.record_batch(
            {"terms": np.int32([matrix.shape[1]]), "rows": [matrix.tobytes()]}
        )


def _compute_partial_sums(
    weights: np.ndarray, terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(1 + len(terms) + len(terms) ** 2)
    for block in (block for batch in batches for block in batch["rows"]):
        matrix = np.frombuffer(block.as_buffer()).reshape(-1, len(terms)).copy()
        labels = matrix[:, -1].astype(np.intp)
        matrix[:, -1] = 1
        margins = matrix @ terms
        sample_weights = weights[labels]
        softplus = np.logaddexp(0, margins)
        probs = np.exp(margins - softplus)
        hessian = (matrix.T * (sample_weights * probs * np.exp(-softplus))) @ matrix
        loss = sample_weights @ (softplus - labels * margins)
        gradient = (sample_weights * (probs - labels)) @ matrix
        sums += np.concatenate([[loss], gradient, hessian.ravel()])
    yield pa.record_batch({"sums": [sums.tobytes()]})
