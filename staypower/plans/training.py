"""Train, evaluate and save the churn model, and use it to score customers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staypower.ml import attribution, metrics
from staypower.ml.classifiers import fit_classifiers
from staypower.ml.experiments import Holdout, compare_models
from staypower.ml.model import ChurnModel
from staypower.operators import risk, thresholds
from staypower.operators.countries import CountryGroups
from staypower.operators.scenarios import complete_scenarios
from staypower.plans.feature_table import FeatureTable
from staypower.plans.reports import write_reports
from staypower.reporting import log_table
from staypower.session import run_concurrently, materialize, repartition_if_small
from staypower.settings import Campaign, Training
from staypower.sources.files import TableFormat, write_parquet, write_table


def train_and_report(
    features: FeatureTable,
    output_dir: str,
    training: Training = Training(),
    campaign: Campaign = Campaign(),
    table_format: TableFormat = TableFormat.PARQUET,
) -> DataFrame:
    """Fit and evaluate both classifiers, save the random forest, and return its scores for all customers.

    Overwrites ``model``, ``scored`` and the tables in ``reports`` under `output_dir`. Scores on the training
    set overstate model performance; use `data_split` to distinguish training rows from holdout rows.
    """
    holdout = Holdout.prepare(features.rows, training)
    scored, *_ = run_concurrently(
        features.rows.sparkSession,
        lambda: _fit_and_score(
            holdout, features.countries, output_dir, campaign, table_format
        ),
        lambda: _publish_reports(
            {"class_balance": holdout.class_balance()}, output_dir
        ),
        lambda: _publish_reports(
            {"cross_validation": holdout.cross_validate()}, output_dir
        ),
    )
    return scored


def train_model(features: FeatureTable, training: Training = Training()) -> ChurnModel:
    """Fit the same random forest as `train_and_report`, skipping evaluation."""
    return Holdout.prepare(features.rows, training).fit_model(features.countries)


def score_customers(
    profiles: DataFrame,
    model_path: str,
    output_dir: str,
    table_format: TableFormat = TableFormat.PARQUET,
) -> DataFrame:
    """Score customer profiles with a saved model, overwriting ``scored`` under `output_dir`."""
    spark = profiles.sparkSession
    model, materialized = run_concurrently(
        spark, lambda: ChurnModel.load(spark, model_path), lambda: materialize(profiles)
    )
    return write_table(
        model.score_profiles(repartition_if_small(materialized)),
        f"{output_dir}/scored",
        table_format,
    )


def score_scenarios(scenarios: DataFrame, model_path: str) -> DataFrame:
    """Build complete feature rows for what-if customer scenarios and score them with a saved model."""
    model = ChurnModel.load(scenarios.sparkSession, model_path)
    return model.score(
        complete_scenarios(repartition_if_small(scenarios), model.countries)
    )


def _fit_and_score(
    holdout: Holdout,
    countries: CountryGroups,
    output_dir: str,
    campaign: Campaign,
    table_format: TableFormat,
) -> DataFrame:
    spark = holdout.customers.sparkSession
    classifiers = fit_classifiers(holdout.training_set, holdout.training)
    model = ChurnModel(classifiers["forest"], holdout.scaler, countries)
    scored, *_ = run_concurrently(
        spark,
        lambda: _publish_scores(
            model.score(repartition_if_small(holdout.customers)),
            output_dir,
            table_format,
        ),
        lambda: _publish_evaluation(holdout.predict(classifiers), output_dir, campaign),
        lambda: _publish_explanations(holdout.explain(model.forest), output_dir),
        lambda: model.save(spark, f"{output_dir}/model"),
    )
    return scored


def _publish_scores(
    scores: DataFrame, output_dir: str, table_format: TableFormat
) -> DataFrame:
    scored = write_table(scores, f"{output_dir}/scored", table_format)
    summaries = {
        "revenue_at_risk": risk.compute_risk_kpis(scored),
        "first_targets": risk.high_risk_targets(scored),
    }
    _publish_reports(summaries, output_dir)
    return scored


def _publish_evaluation(
    predictions: DataFrame, output_dir: str, campaign: Campaign
) -> None:
    sweep = thresholds.profit_sweep(
        predictions.where(col("model_name") == "forest"), campaign
    )
    summaries = {
        "class_metrics": metrics.class_report(predictions),
        "model_comparison": compare_models(predictions),
        "best_thresholds": thresholds.best_thresholds(sweep),
    }
    _publish_reports(
        summaries,
        output_dir,
        threshold_sweep=sweep,
        precision_recall=metrics.precision_recall_points(predictions),
    )


def _publish_explanations(explanations: DataFrame, output_dir: str) -> None:
    attributions = write_parquet(explanations, f"{output_dir}/reports/attributions")
    _publish_reports(
        {"feature_ranking": attribution.rank_features(attributions)}, output_dir
    )


def _publish_reports(
    summaries: Mapping[str, DataFrame], output_dir: str, **details: DataFrame
) -> None:
    """Write the summary and detail reports, and log the summaries."""
    written_tables = write_reports({**summaries, **details}, f"{output_dir}/reports")
    for name in summaries:
        log_table(name, written_tables[name])
