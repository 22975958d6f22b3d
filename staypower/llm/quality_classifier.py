"""Supervised quality scoring: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces training to one
set of normal equations, summed over partitions, whose size doesn't depend on the number of labels.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, log1p, stddev_pop

from staypower.llm.text_statistics import (
    TextRatios,
    compute_document_stats,
    compute_text_ratios,
)
from staypower.session import materialize
from staypower.settings import SEED

FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.1

_STATISTICS = len(TextRatios._fields) + 1
# Clip statistics to this many standard deviations from the mean, where the kernel approximation is accurate.
_MAX_DEVIATIONS = 4
# Ridge scores are clipped to this range and binned by this step to bound the size of the calibration table.
_SCORE_STEP, _SCORE_RANGE = 0.001, (-1, 2)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel over standardized statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, num_features: int, seed: int
    ) -> Self:
        """Sample a random feature map.

        The kernel's variance is the number of statistics, i.e. half the mean squared distance between documents.
        """
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(
            scale=len(means) ** -0.5, size=(len(means), num_features)
        )
        phases = rng.uniform(0, 2 * np.pi, num_features)
        return cls(means, np.where(stddevs > 1e-9, stddevs, 1), frequencies, phases)

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        """Return one row of features per document, with a final column of ones for the intercept."""
        points = statistics.flatten().to_numpy().reshape(-1, len(self.means))
        points = np.clip(
            (points - self.means) / self.deviations, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, its ridge weights, and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    curve: tuple[list[float], list[float]]

    def score(self, counts: Column) -> Column:
        """Predict the probability of good quality from a `TextCounts` struct."""

        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.features(statistics) @ self.weights, *self.curve)
            )

        return arrow_udf(predict_probability, "double")(_log_scaled_statistics(counts))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id and a `score` from 0 to 1, based only on the text, for every document including empty ones.

    `labels` has doc_id and a `label` of 1 for good and 0 for bad. Label rows with a null or no matching document
    are ignored, and multiple labels for one document are averaged. With no labels, every score is 0.5.
    """
    doc_stats = compute_document_stats(docs)
    return doc_stats.select(
        "doc_id",
        fit_quality_model(doc_stats, labels).score(col("counts")).alias("score"),
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_features: int = FOURIER_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = SEED,
) -> QualityModel:
    """Fit on the labelled rows of `compute_document_stats`. Means and standard deviations use all documents."""
    log_stats = doc_stats.select(
        "doc_id", _log_scaled_statistics(col("counts")).alias("statistics")
    )
    feature_map = FourierMap.draw(*_compute_moments(log_stats), num_features, seed)
    mean_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    examples = materialize(
        log_stats.join(mean_labels, "doc_id").select("statistics", "label")
    )

    equations = _build_normal_equations(examples, feature_map)
    # Invert by eigendecomposition: the threaded LU used by `inv` deadlocks in some OpenBLAS builds after a fork.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(equations)), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        fit_isotonic_curve(
            _compute_leave_one_out_scores(examples, feature_map, inverse, weights)
        ),
    )


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[list[float], list[float]]:
    """Return the breakpoints of an isotonic fit to (score, label sum, count), using pool adjacent violators (PAVA)."""
    blocks = []
    for score, label_sum, count in sorted(points):
        min_score = score
        while blocks and blocks[-1][2] / blocks[-1][3] >= label_sum / count:
            min_score, _, prev_sum, prev_count = blocks.pop()
            label_sum, count = label_sum + prev_sum, count + prev_count
        blocks.append((min_score, score, label_sum, count))
    breakpoints = {
        bound: label_sum / count
        for *bounds, label_sum, count in blocks
        for bound in bounds
    } or {0.0: 0.5}
    return list(breakpoints), list(breakpoints.values())


def _log_scaled_statistics(counts: Column) -> Column:
    return array(log1p(counts["n_words"]), *map(log1p, compute_text_ratios(counts)))


def _compute_moments(log_stats: DataFrame) -> np.ndarray:
    columns = [col("statistics")[index] for index in range(_STATISTICS)]
    moments = log_stats.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    return np.nan_to_num(np.array(list(moments), float))


def _build_normal_equations(examples: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Build the augmented matrix [Z'Z | Z'y] by computing partial sums per partition and aggregating them."""
    shape = (len(feature_map.phases) + 1, len(feature_map.phases) + 2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(parallelism).mapInArrow(
        sum_partition, "cell long, part double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    equations = np.zeros(shape)
    equations.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return equations


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list:
    """Compute leave-one-out scores in closed form and return (score, label sum, count) for each score bin."""

    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = np.clip(
            (features @ weights - leverage * labels.to_numpy()) / (1 - leverage),
            *_SCORE_RANGE
        )
        return pa.array(np.round(scores / _SCORE_STEP) * _SCORE_STEP)

    scored = examples.select(
        arrow_udf(predict_leave_one_out, "double")("statistics", "label").alias(
            "score"
        ),
        "label",
    )
    return scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
