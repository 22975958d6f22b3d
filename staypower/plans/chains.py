"""End-to-end pipelines. Every stage overwrites its output, so an interrupted pipeline is safe to rerun."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staypower.functions.labels import is_high_risk
from staypower.ml.experiments import Holdout
from staypower.operators.campaigns import rank_targets
from staypower.plans import marts
from staypower.plans.feature_table import FeatureTable, build_features
from staypower.plans.intake import clean_export
from staypower.plans.reports import refresh_dashboard
from staypower.session import run_concurrently, repartition_if_small
from staypower.settings import REPORTING_DATE, Campaign, Periods, Training
from staypower.sources.files import TableFormat, write_parquet, write_table
from staypower.sources.warehouse import Warehouse

_TARGET_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "churned",
    "data_split",
    "churn_probability",
    "revenue_at_risk",
)


def run_marts_pipeline(
    export_lines: DataFrame,
    output_dir: str,
    warehouse: Warehouse,
    periods: Periods = Periods(),
    reporting_date: date = REPORTING_DATE,
    date_format: str | None = None,
) -> DataFrame:
    """Clean the export, build features, load the warehouse and publish the marts. Returns the check results."""
    cleaned = clean_export(export_lines, output_dir, date_format).for_many_scans()
    build_features(cleaned.sales, output_dir, periods, cleaned.return_rates)
    marts.load_tables(
        warehouse,
        cleaned.sales,
        FeatureTable.read(export_lines.sparkSession, output_dir).rows,
    )
    marts.publish_models(warehouse, reporting_date)
    return marts.check_models(warehouse)


def run_dashboard_pipeline(
    export_lines: DataFrame,
    output_dir: str,
    periods: Periods = Periods(),
    training: Training = Training(),
    campaign: Campaign = Campaign(),
    date_format: str | None = None,
    table_format: TableFormat = TableFormat.CSV,
) -> FeatureTable:
    """Clean the export, build features, train, score and write the dashboard data. Returns the scored feature table.

    Each stage reads the previous stage's output under `output_dir`; the final stage writes to ``dashboard``.
    """
    cleaned = clean_export(export_lines, output_dir, date_format).for_many_scans()
    features = build_features(
        cleaned.sales,
        output_dir,
        periods,
        cleaned.return_rates,
        table_format=table_format,
    )
    scored = _train_and_score(features, output_dir, training, table_format)
    refresh_dashboard(scored, f"{output_dir}/dashboard", campaign)
    return FeatureTable(scored, features.countries)


def run_targeting_pipeline(
    lines: DataFrame,
    output_dir: str,
    periods: Periods = Periods(),
    training: Training = Training(),
) -> DataFrame:
    """Clean invoice lines, build features, train, score and rank all customers by revenue at risk.

    Overwrites ``features``, ``country_groups``, ``model``, ``scored`` and ``targets`` under `output_dir`.
    """
    scored = _train_and_score(
        build_features(lines, output_dir, periods),
        output_dir,
        training,
        TableFormat.PARQUET,
    )
    ranked = rank_targets(scored.select(*_TARGET_COLUMNS)).drop("reached_revenue")
    return write_parquet(
        ranked.withColumn("high_risk", is_high_risk(col("churn_probability"))),
        f"{output_dir}/targets",
    )


def _train_and_score(
    features: FeatureTable,
    output_dir: str,
    training: Training,
    table_format: TableFormat,
) -> DataFrame:
    spark = features.rows.sparkSession
    holdout = Holdout.prepare(features.rows, training)
    model = holdout.fit_model(features.countries)
    scored, _ = run_concurrently(
        spark,
        lambda: write_table(
            model.score(repartition_if_small(holdout.customers)),
            f"{output_dir}/scored",
            table_format,
        ),
        lambda: model.save(spark, f"{output_dir}/model"),
    )
    return scored
