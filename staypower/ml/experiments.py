"""Model training and evaluation on a feature table, using a 20% holdout set or cross-validation."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, when

from staypower.ml import attribution, metrics
from staypower.ml.classifiers import (
    CLASSIFIERS,
    Classifier,
    Forest,
    Logistic,
    fit_classifiers,
    predict_all,
)
from staypower.ml.model import ChurnModel
from staypower.ml.scaling import Scaler
from staypower.ml.splitting import get_class_sizes, with_fold, with_split
from staypower.ml.training_set import TrainingSet
from staypower.operators.countries import CountryGroups
from staypower.session import run_concurrently, materialize, repartition_if_small
from staypower.settings import Training
from staypower.sources.tables import create_local_df

_RECENCY_BASELINE = "recency alone"


@dataclass(frozen=True)
class Holdout:
    """A train/test split of a feature table, with a fitted scaler and a class-balanced training set."""

    training: Training
    scaler: Scaler
    customers: DataFrame
    training_set: TrainingSet

    @classmethod
    def prepare(cls, features_df: DataFrame, config: Training = Training()) -> Self:
        """Split and standardize the features, oversampling only the training set. No fit uses the test labels.

        `features_df` is read several times, so it should be materialized.
        """
        customers_df = with_split(features_df, config)
        train_df = customers_df.where(col("data_split") == "train")
        scaler = Scaler.fit(train_df if config.scale_on_train_only else features_df)
        return cls(
            config,
            scaler,
            customers_df,
            TrainingSet.balanced(scaler.with_point(train_df), config),
        )

    @property
    def held_out(self) -> DataFrame:
        """The feature rows of the test customers."""
        return self.customers.where(col("data_split") == "test")

    def class_balance(self) -> DataFrame:
        """Count the training rows of each class before and after balancing."""
        return self.training_set.points.groupBy("churned").agg(
            count_if(col("draw_no").isNull()).alias("rows_before"),
            count("*").alias("rows_after"),
        )

    def fit_model(self, countries: CountryGroups) -> ChurnModel:
        """Fit only the forest, and bundle it with the scaler and country groups needed for scoring."""
        return ChurnModel(
            Forest.fit(self.training_set, self.training), self.scaler, countries
        )

    def predict(self, classifiers: Mapping[str, Classifier]) -> DataFrame:
        """Return each classifier's probability for every test customer, along with their label, spend and recency."""
        test_df = self.scaler.with_point(self.held_out).select(
            "customer_id", "churned", "monetary", "recency", "point"
        )
        return materialize(predict_all(repartition_if_small(test_df), classifiers))

    def explain(self, classifier: Classifier) -> DataFrame:
        """Compute feature contributions for every test customer, using a background sample of training rows."""
        sample_size = self.training.background_rows
        seed = self.training.seed
        background = attribution.sample_background(
            self.training_set, classifier, sample_size, seed
        )
        return attribution.explain(
            self.held_out, classifier, self.scaler, background, seed
        )

    def cross_validate(self) -> DataFrame:
        """Cross-validate both classifiers on the balanced training set.

        A fold's synthetic rows are derived from rows in other folds, and this leakage makes the estimate
        optimistic. For a leakage-free estimate, see `cross_validate_within_folds`.
        """
        points_df = with_fold(
            self.training_set.points, self.training, ("customer_id", "draw_no")
        )
        cv_data = TrainingSet.of(
            points_df, self.training_set.sizes, self.training.folds
        )

        def split_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
            return cv_data.where(col("fold_no") != fold), cv_data.points.where(
                col("fold_no") == fold
            )

        return _cross_validate(points_df.sparkSession, split_fold, self.training)


def compare_models(predictions_df: DataFrame) -> DataFrame:
    """Compute confusion counts and AUCs per model from `Holdout.predict`, plus a recency-only baseline ROC-AUC."""
    baseline_df = predictions_df.where(col("model_name") == "forest").withColumns(
        {
            "model_name": lit(_RECENCY_BASELINE),
            "probability": col("recency").cast("double"),
        }
    )
    auc_df = metrics.curve_areas(predictions_df.unionByName(baseline_df))
    baseline_auc = F.max(when(col("model_name") == _RECENCY_BASELINE, col("roc_auc")))
    recency_auc = baseline_auc.over(Window.partitionBy()).alias("recency_auc")
    ranking_metrics_df = auc_df.select("model_name", "roc_auc", "pr_auc", recency_auc)
    return metrics.confusion_counts(predictions_df).join(
        ranking_metrics_df, "model_name"
    )


def cross_validate_within_folds(
    features_df: DataFrame, config: Training = Training()
) -> DataFrame:
    """Cross-validate both classifiers on real customers, fitting the scaler and oversampling on training folds only."""
    folds_df = materialize(with_fold(features_df, config))

    def split_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
        train_df = folds_df.where(col("fold_no") != fold)
        test_df = folds_df.where(col("fold_no") == fold)
        scaler = Scaler.fit(train_df)
        return TrainingSet.balanced(
            scaler.with_point(train_df), config, config.folds
        ), scaler.with_point(test_df)

    return _cross_validate(features_df.sparkSession, split_fold, config)


def odds_ratios(features_df: DataFrame, config: Training = Training()) -> DataFrame:
    """Fit the logistic model on all customers and return the churn odds ratios per standard deviation.

    The fit is skipped and the result is empty unless both classes are present.
    """
    terms, class_sizes = [], get_class_sizes(features_df)
    if all(class_sizes.values()):
        scaler = Scaler.fit(features_df)
        model = Logistic.fit(
            TrainingSet(scaler.with_point(features_df), class_sizes), config
        )
        terms = [
            *zip(scaler.names, model.coefficients, strict=True),
            ("intercept", model.intercept),
        ]
    rows = [(term, math.exp(coefficient)) for term, coefficient in terms]
    return create_local_df(
        features_df.sparkSession, rows, "term string, odds_ratio double"
    )


def _cross_validate(
    spark: SparkSession,
    split_fold: Callable[[int], tuple[TrainingSet, DataFrame]],
    config: Training,
) -> DataFrame:
    """Fit all folds concurrently and evaluate them. `split_fold` returns a fold's training set and test points."""

    def predict_fold(fold: int) -> DataFrame:
        data, test_df = split_fold(fold)
        return materialize(
            predict_all(
                test_df.select("fold_no", "churned", "point"),
                fit_classifiers(data, config),
            )
        )

    prediction_dfs = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(config.folds))
    )
    auc_df = metrics.curve_areas(
        reduce(DataFrame.unionByName, prediction_dfs), ["model_name", "fold_no"]
    )
    all_folds_df = create_local_df(
        spark,
        product(CLASSIFIERS, range(config.folds)),
        "model_name string, fold_no int",
    )
    results_df = all_folds_df.join(auc_df, all_folds_df.columns, "left").fillna(
        0, ["positives", "negatives"]
    )
    model_window = Window.partitionBy("model_name")
    return results_df.drop("pr_auc").withColumns(
        {
            "mean_auc": avg("roc_auc").over(model_window),
            "std_auc": stddev_pop("roc_auc").over(model_window),
        }
    )
