"""Churn model training, evaluation, explanation and scoring queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staypower.functions.lines import invoiced_on_or_before
from staypower.ml import attribution, experiments
from staypower.ml.classifiers import Forest, fit_classifiers
from staypower.ml.metrics import predicts_churn
from staypower.operators.features import (
    build_customer_profiles,
    build_labelled_profiles,
)
from staypower.plans import chains, training
from staypower.plans.backtest import backtest_model
from staypower.plans.feature_table import FeatureTable, build_features
from staypower.queries.inputs import read_features, read_lines, save_prior_model
from staypower.session import (
    run_concurrently,
    materialize,
    new_run_folder,
    repartition_if_small,
)
from staypower.settings import Periods
from staypower.sources.date_formats import DEFAULT_DATE_FORMAT
from staypower.sources.tables import read_table

BACKTEST_DATES = (
    date(2011, 6, 30),
    date(2011, 7, 31),
    date(2011, 8, 31),
    date(2011, 9, 30),
)

_RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")
_SCORE_COLUMNS = ("churn_probability", "revenue_at_risk")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with all its reports, and return every customer's score."""
    features = FeatureTable.of(read_features(spark, data_dir))
    scored = training.train_and_report(features, new_run_folder(spark, "training"))
    return scored.select(
        "customer_id", "data_split", "churned", "monetary", *_SCORE_COLUMNS, "segment"
    )


def invoices_to_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from the invoice lines, and rank all customers by revenue at risk."""
    return chains.run_targeting_pipeline(
        read_lines(spark, data_dir), new_run_folder(spark, "targets")
    )


def raw_files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard data from the raw export via CSV files, and return the scored customers as read back."""
    export_lines = read_table(spark, data_dir, "invoice_export")
    folder = new_run_folder(spark, "dashboard")
    scored = chains.run_dashboard_pipeline(
        export_lines, folder, date_format=DEFAULT_DATE_FORMAT
    )
    return scored.with_group_names("data_split", *_SCORE_COLUMNS, "segment")


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest at four month ends and return each customer's score and actual outcome."""
    return backtest_model(
        read_lines(spark, data_dir), BACKTEST_DATES, new_run_folder(spark, "backtest")
    )


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized, class-balanced logistic regression and return each feature's churn odds ratio."""
    return experiments.odds_ratios(read_features(spark, data_dir))


def holdout_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest and logistic regression predictions for each holdout customer."""
    predicted = predicts_churn().cast("int").alias("predicted")
    predictions = _predict_holdout(spark, data_dir)
    return predictions.select(
        "model_name", "customer_id", "churned", "monetary", "probability", predicted
    )


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts and ranking metrics for both models on the holdout set."""
    return experiments.compare_models(_predict_holdout(spark, data_dir))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' ROC-AUC from five-fold cross-validation on the balanced training set."""
    return experiments.Holdout.prepare(read_features(spark, data_dir)).cross_validate()


def cross_validate_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' five-fold ROC-AUC, excluding each validation fold from scaler fitting and oversampling."""
    return experiments.cross_validate_within_folds(read_features(spark, data_dir))


def churn_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout customer's churn probability into additive feature contributions."""
    holdout = experiments.Holdout.prepare(read_features(spark, data_dir))
    return holdout.explain(Forest.fit(holdout.training_set))


def rank_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the magnitude of their contributions to the random forest's predictions."""
    return attribution.rank_features(churn_attributions(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the prior-year model, and return scores and labels for the current year's customers."""
    profiles = build_labelled_profiles(read_lines(spark, data_dir), Periods())
    scored = training.score_customers(
        profiles, save_prior_model(spark, data_dir), new_run_folder(spark, "scoring")
    )
    return scored.select(*_RFM_COLUMNS, "churned", *_SCORE_COLUMNS)


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the latest labelled snapshot and score all customers as of the end of its label period."""
    lines = read_lines(spark, data_dir)
    as_of = Periods().label_end
    features = build_features(lines, new_run_folder(spark, "features"))
    model, profiles = run_concurrently(
        spark,
        lambda: training.train_model(features),
        lambda: materialize(
            build_customer_profiles(lines.where(invoiced_on_or_before(as_of)), as_of)
        ),
    )
    return model.score_profiles(repartition_if_small(profiles)).select(
        *_RFM_COLUMNS, *_SCORE_COLUMNS
    )


def score_what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's churn probability and risk band using the saved prior-year model."""
    scored = training.score_scenarios(
        read_table(spark, data_dir, "scenarios"), save_prior_model(spark, data_dir)
    )
    return scored.select(
        "scenario_id",
        col("recency").cast("int"),
        col("monetary").cast("int"),
        *_SCORE_COLUMNS,
        "risk_band"
    )


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = experiments.Holdout.prepare(read_features(spark, data_dir))
    return holdout.predict(fit_classifiers(holdout.training_set))
