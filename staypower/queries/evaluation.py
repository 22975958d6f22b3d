"""Queries that evaluate stored holdout predictions and select a decision threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staypower.ml import metrics
from staypower.operators import thresholds
from staypower.sources.tables import read_table


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and its per-class and averaged precision, recall and F1."""
    return metrics.class_report(_read_predictions(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.curve_areas(_read_predictions(spark, data_dir)).drop("pr_auc")


def pr_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's PR AUC, with the churn rate as the random-classifier baseline."""
    churn_rate = col("positives") / (col("positives") + col("negatives"))
    auc_metrics = metrics.curve_areas(_read_predictions(spark, data_dir))
    return auc_metrics.select("model_name", "pr_auc", churn_rate.alias("churn_rate"))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return metrics.precision_recall_points(_read_predictions(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from a compact summary of its predictions."""
    return metrics.approx_curve_areas(_read_predictions(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted churn and revenue at risk with actual outcomes in 10 probability bins."""
    return metrics.calibration(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "prior_scores")
    )


def threshold_profit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default campaign's expected profit at each threshold from 10% to 90%."""
    return thresholds.profit_sweep(_forest_predictions_with_spend(spark, data_dir))


def best_profit_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 thresholds by expected profit."""
    return thresholds.best_thresholds(threshold_profit_sweep(spark, data_dir))


def best_threshold_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable threshold for each campaign plan."""
    plans = read_table(spark, data_dir, "campaign_plans")
    return thresholds.best_threshold_by_plan(
        _forest_predictions_with_spend(spark, data_dir), plans
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_holdout")


def _forest_predictions_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    forest_predictions = _read_predictions(spark, data_dir).where(
        col("model_name") == "forest"
    )
    return thresholds.with_spend(
        forest_predictions, read_table(spark, data_dir, "prior_scores")
    )
