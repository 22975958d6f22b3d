"""Batch job entry points that take paths and settings. Their docstrings are used as CLI help text."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from staypower.functions.lines import invoiced_on_or_before
from staypower.operators.cleaning import filter_sales
from staypower.operators.features import build_customer_profiles
from staypower.operators.scenarios import create_scenario_table
from staypower.plans import chains, intake, marts, reports
from staypower.plans.backtest import backtest_model
from staypower.plans.feature_table import FeatureTable, build_features
from staypower.plans.ledger import IncrementalTotalsStore
from staypower.plans.training import score_customers, score_scenarios, train_and_report
from staypower.reporting import log_table
from staypower.session import today
from staypower.settings import Campaign, Periods, Scenario, Training
from staypower.sources import schemas
from staypower.sources.exports import read_export
from staypower.sources.files import TableFormat, write_parquet
from staypower.sources.tables import read_scores
from staypower.sources.warehouse import get_warehouse

CHECK_FAILED = 1
PARQUET = TableFormat.PARQUET


def clean(
    spark: SparkSession, exports: str, output: str, date_format: str | None = None
) -> None:
    """Clean raw CSV exports into sales and return rates, quarantining malformed lines."""
    intake.clean_export(read_export(spark, exports), output, date_format)


def features(
    spark: SparkSession,
    cleaned: str,
    output: str,
    periods: Periods,
    table_format: TableFormat = PARQUET,
) -> None:
    """Build the labelled feature table from the output of `clean`."""
    tables = intake.CleanFiles.read(spark, cleaned).for_many_scans()
    build_features(
        tables.sales, output, periods, tables.return_rates, table_format=table_format
    )


def features_from_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    periods: Periods,
    leak_free: bool,
    table_format: TableFormat = PARQUET,
) -> None:
    """Build the labelled feature table from a Parquet table of raw invoice lines."""
    build_features(
        _read_invoice_lines(spark, lines),
        output,
        periods,
        leak_free=leak_free,
        table_format=table_format,
    )


def load(spark: SparkSession, cleaned: str, features: str, warehouse: str) -> None:
    """Load cleaned sales and customer features into the warehouse, overwriting previous loads."""
    sales_df = intake.CleanFiles.read(spark, cleaned).sales
    feature_table = FeatureTable.read(spark, features)
    marts.load_tables(get_warehouse(spark, warehouse), sales_df, feature_table.rows)


def publish(
    spark: SparkSession, warehouse: str, reporting_date: date | None = None
) -> int:
    """Publish and validate the staging model and both marts. Exits with code 1 if a check fails."""
    target = get_warehouse(spark, warehouse)
    marts.publish_models(target, reporting_date or today(spark))
    return (
        0 if marts.check_models(target).where("NOT passed").isEmpty() else CHECK_FAILED
    )


def add_sales(
    spark: SparkSession,
    lines: str,
    warehouse: str,
    load_no: int,
    reporting_date: date | None = None,
) -> None:
    """Append a sales load to the warehouse and refresh the marts. Rerunning a load is idempotent."""
    sales_df = filter_sales(_read_invoice_lines(spark, lines))
    changes_df = marts.append_sales(
        get_warehouse(spark, warehouse), sales_df, load_no, reporting_date
    )
    log_table(
        "Changes of segment",
        changes_df.groupBy("previous_segment", "segment_label").count(),
    )


def refresh(
    spark: SparkSession,
    exports: str,
    output: str,
    periods: Periods,
    reporting_date: date | None = None,
    date_format: str | None = None,
) -> None:
    """Run clean, features, load and publish end to end. Failed checks are reported but do not fail the job."""
    warehouse = get_warehouse(spark, f"{output}/warehouse")
    reporting_date = reporting_date or today(spark)
    chains.run_marts_pipeline(
        read_export(spark, exports),
        output,
        warehouse,
        periods,
        reporting_date,
        date_format,
    )


def explore(spark: SparkSession, cleaned: str, features: str, output: str) -> None:
    """Write the report tables for the revenue, churn by segment, returns and cohort charts."""
    sales_df = intake.CleanFiles.read(spark, cleaned).for_many_scans().sales
    reports.write_exploration_reports(
        sales_df, FeatureTable.read(spark, features).rows, output
    )


def train(
    spark: SparkSession,
    features: str,
    output: str,
    training: Training,
    campaign: Campaign,
    table_format: TableFormat = PARQUET,
) -> None:
    """Train, evaluate, explain and save the churn model, and score every customer."""
    train_and_report(
        FeatureTable.read(spark, features), output, training, campaign, table_format
    )


def backtest(
    spark: SparkSession,
    lines: str,
    month_ends: list[date],
    output: str,
    training: Training,
) -> None:
    """Score past month-end snapshots with point-in-time models and compare against actual churn."""
    backtest_model(_read_invoice_lines(spark, lines), month_ends, output, training)


def targets(
    spark: SparkSession, lines: str, output: str, periods: Periods, training: Training
) -> None:
    """Train and save a model from invoice lines, then rank all customers by revenue at risk."""
    ranked_df = chains.run_targeting_pipeline(
        _read_invoice_lines(spark, lines), output, periods, training
    )
    log_table("First targets", ranked_df.orderBy("target_rank"))


def score(
    spark: SparkSession,
    lines: str,
    model: str,
    as_of: datetime,
    output: str,
    table_format: TableFormat = PARQUET,
) -> None:
    """Score customers with a saved model, using their invoice lines up to the as-of time."""
    history_df = _read_invoice_lines(spark, lines).where(invoiced_on_or_before(as_of))
    score_customers(
        build_customer_profiles(history_df, as_of), model, output, table_format
    )


def what_if(spark: SparkSession, scenarios: str, model: str, output: str) -> None:
    """Score a table of hypothetical customers with a saved model."""
    scored_df = score_scenarios(
        spark.read.schema(schemas.SCENARIOS).parquet(scenarios), model
    )
    write_parquet(scored_df, f"{output}/scenarios")


def predict(spark: SparkSession, model: str, scenario: Scenario) -> None:
    """Show one hypothetical customer's churn probability, revenue at risk and recommended action."""
    scored_df = score_scenarios(create_scenario_table(spark, scenario), model)
    log_table(
        "Prediction",
        scored_df.select(
            "churn_probability", "revenue_at_risk", "risk_band", "next_action"
        ),
    )


def dashboard(
    spark: SparkSession, scores: str, output: str, campaign: Campaign
) -> None:
    """Write the dashboard tables from scored customers, including the outcome of the given campaign."""
    reports.refresh_dashboard(read_scores(spark, scores), output, campaign)


def dashboard_from_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    periods: Periods,
    training: Training,
    campaign: Campaign,
    date_format: str | None = None,
    table_format: TableFormat = TableFormat.CSV,
) -> None:
    """Clean, build features, train, score and write the dashboard tables in a single run."""
    raw_lines = read_export(spark, exports)
    chains.run_dashboard_pipeline(
        raw_lines, output, periods, training, campaign, date_format, table_format
    )


def merge(spark: SparkSession, lines: str, ledger: str, load_no: int) -> None:
    """Merge a load of invoice lines into the stored customer totals. Rerunning a load is idempotent."""
    IncrementalTotalsStore(spark, ledger).merge(
        _read_invoice_lines(spark, lines), load_no
    )


def _read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.INVOICE_LINES).parquet(path)


JOBS = (
    clean,
    features,
    features_from_lines,
    load,
    publish,
    add_sales,
    refresh,
    explore,
    train,
    backtest,
    targets,
    score,
    what_if,
    predict,
    dashboard,
    dashboard_from_exports,
    merge,
)
