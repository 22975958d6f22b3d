"""Random forest and logistic regression classifiers, fitted on rows with a `point` and a `churned` label."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp, expr

from staypower.ml.descent import FlatForest
from staypower.ml.growing import MAX_LEAVES, train_forest
from staypower.ml.newton import fit_logistic
from staypower.ml.training_set import TrainingSet, feature_vector
from staypower.session import run_concurrently, new_run_folder
from staypower.settings import Training
from staypower.sources.files import check_safe_to_overwrite

# Enough memory for the split statistics of a full level of all trees, so training takes one pass per level.
_SPLIT_STATISTICS_MB = 512

# Spark ML's forest caches several values per row and tree. Above this row count, `train_forest` avoids that cache.
MAX_CACHED_ROWS = 100_000

# A logistic regression pass is so cheap per row that scheduling overhead would dominate smaller tasks.
_MIN_LOGISTIC_TASK_ROWS = 50_000
_TOLERANCE = 1e-7
_NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class Forest:
    """A random forest that predicts churn probability as the leaf churn rate averaged over all trees.

    The trees are trained with Spark's regressor. On 0/1 labels variance is half the Gini impurity, so the splits
    match those of a classification forest (Malley et al., 2012). Spark's classifier would also merge sibling
    leaves that predict the same class, losing the difference between a 5% and a 45% risk. For large datasets,
    `train_forest` builds the same kind of trees.

    Spark ML scores one row at a time against all trees, which don't fit in the CPU cache. A forest loaded from
    disk or built by `train_forest` has `saved_nodes`, and uses them for vectorized batch scoring instead.
    """

    trees: RandomForestRegressionModel
    saved_nodes: pa.Table | None = field(default=None, compare=False, repr=False)

    @classmethod
    def fit(cls, data: TrainingSet, config: Training = Training()) -> Self:
        """Fit the forest with a bootstrap sample per tree and sqrt(feature count) candidate features per split."""
        if (
            data.count > MAX_CACHED_ROWS
            and config.trees * 2**config.max_depth <= MAX_LEAVES
        ):
            return cls.load(data.points.sparkSession, train_forest(data, config))
        estimator = RandomForestRegressor(
            numTrees=config.trees,
            maxDepth=config.max_depth,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            predictionCol="_churned_share",
            seed=config.seed,
            cacheNodeIds=True,
            maxMemoryInMB=_SPLIT_STATISTICS_MB,
        )
        return cls(estimator.fit(data.examples()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest written by `save`."""
        reader = RandomForestRegressionModel.read().session(spark)
        trees, nodes = run_concurrently(
            spark, lambda: reader.load(path), lambda: _read_nodes(spark, path)
        )
        return cls(trees.setPredictionCol("_churned_share"), nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees in Spark ML format, overwriting any existing model."""
        check_safe_to_overwrite(spark, path)
        self.trees.write().session(spark).overwrite().save(path)

    def nodes(self, spark: SparkSession) -> pa.Table:
        """Return one row per `tree` and `node`, both zero-indexed.

        Leaves have their churn rate in `share`, and -1 as their `left` and `right` child.
        """
        if self.saved_nodes is not None:
            return self.saved_nodes
        path = new_run_folder(spark, "forest")
        self.save(spark, path)
        return _read_nodes(spark, path)

    def with_probability(
        self, points_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the probability of churn for each row's `point`."""
        if self.saved_nodes is None:
            scored_df = self.trees.transform(points_df.select("*", feature_vector()))
        else:
            scored_df = points_df.withColumn(
                "_churned_share", self._share_in_batches("point")
            )
        # Clamp to [0, 1]: rounding error from summing fractional weights can put the value just out of range.
        probability = expr("least(greatest(_churned_share, 0), 1)")
        return scored_df.withColumn(output_col, probability).drop(
            "features", "_churned_share"
        )

    @cached_property
    def _share_in_batches(self) -> Callable[[str], Column]:
        forest = FlatForest(self.saved_nodes)

        def predict_probability(points: pa.Array) -> pa.Array:
            return forest.shares(points)

        return arrow_udf(predict_probability, "double")


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model. If fitted on a single class, it has no coefficients and an infinite intercept."""

    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, data: TrainingSet, config: Training = Training()) -> Self:
        """Minimize half the squared L2 norm of the coefficients plus `inverse_penalty` times the total weighted loss.

        The features are first rotated onto their principal axes. This changes neither penalty nor loss, but with
        uncorrelated inputs the solver needs about a dozen passes over the data instead of fifty or more.
        On large datasets the rotation costs more than the fit, so `fit_logistic` finds the same minimum without it.
        """
        train_df = data.examples().coalesce(
            math.ceil(data.count / _MIN_LOGISTIC_TASK_ROWS)
        )
        if not all(data.sizes.values()):
            return cls([], math.inf if data.sizes[1] else -math.inf)
        if data.count > MAX_CACHED_ROWS:
            *coefficients, intercept = fit_logistic(data, config).tolist()
            return cls(coefficients, intercept)
        rotated_df, axes = _project_onto_principal_axes(train_df)
        estimator = LogisticRegression(
            featuresCol="rotated",
            weightCol="weight",
            # Spark regularizes the mean loss rather than the sum.
            regParam=1 / (config.inverse_penalty * data.count),
            standardization=False,
            maxIter=config.max_iterations,
            tol=_TOLERANCE,
        )
        model = estimator.fit(rotated_df)
        return cls((axes @ model.coefficients.toArray()).tolist(), model.intercept)

    def with_probability(
        self, points_df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the probability of churn for each row's `point`."""
        terms = " + ".join(
            f"point[{index}] * {weight!r}D"
            for index, weight in enumerate(self.coefficients)
        )
        return points_df.withColumn(
            output_col, 1 / (1 + exp(-(expr(terms or "0") + self.intercept)))
        )


Classifier = Forest | Logistic

CLASSIFIERS = {"forest": Forest, "logistic": Logistic}


def fit_classifiers(
    data: TrainingSet, config: Training = Training()
) -> dict[str, Classifier]:
    """Fit the forest and the logistic model concurrently, and return them keyed by name."""
    fit_tasks = (
        partial(classifier_cls.fit, data, config)
        for classifier_cls in CLASSIFIERS.values()
    )
    return dict(
        zip(
            CLASSIFIERS,
            run_concurrently(data.points.sparkSession, *fit_tasks),
            strict=True,
        )
    )


def predict_all(
    points_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return one prediction per input row and `model_name`, with `probability` in place of `point`."""
    scored_df = points_df
    for name, classifier in classifiers.items():
        scored_df = classifier.with_probability(scored_df, name)
    return scored_df.unpivot(
        points_df.drop("point").columns, list(classifiers), "model_name", "probability"
    )


def _read_nodes(spark: SparkSession, path: str) -> pa.Table:
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.prediction AS share",
    )
    return nodes_df.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])


def _project_onto_principal_axes(train_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Add `rotated`, the PCA projection onto axes with non-negligible variance. Also return those axes as columns."""
    pca = PCA(
        k=len(train_df.first().features), inputCol="features", outputCol="components"
    ).fit(train_df)
    num_components = max(
        1, int((pca.explainedVariance.toArray() > _NEGLIGIBLE_VARIANCE).sum())
    )
    slicer = VectorSlicer(
        inputCol="components", outputCol="rotated", indices=list(range(num_components))
    )
    return (
        slicer.transform(pca.transform(train_df)),
        pca.pc.toArray()[:, :num_components],
    )
