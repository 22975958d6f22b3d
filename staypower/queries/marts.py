"""Warehouse queries: source tables, staging model, marts and data quality checks.

Queries that load data use the warehouse configured for the session. The others register the source tables
in place in the session catalog under their original names. Both kinds overwrite existing tables with
the same names and write files to a new run folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staypower.operators.cleaning import filter_sales
from staypower.operators.segments import summarize_revenue_at_risk
from staypower.plans import chains, marts
from staypower.queries.inputs import read_features, read_lines, read_sales
from staypower.session import new_run_folder, today
from staypower.sources.date_formats import DEFAULT_DATE_FORMAT
from staypower.sources.tables import read_table, table_path
from staypower.sources.warehouse import CatalogWarehouse, get_warehouse

_LINES = "invoice_lines"
_FEATURES = "prior_features"


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null and uniqueness checks on the raw source tables."""
    feed = read_table(spark, data_dir, "invoice_feed")
    return marts.check_sources(
        read_lines(spark, data_dir), feed, read_features(spark, data_dir)
    )


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales and features into the configured warehouse and return a load report for both tables."""
    warehouse = get_warehouse(spark, new_run_folder(spark, "warehouse"))
    return marts.load_tables(
        warehouse, read_sales(spark, data_dir), read_features(spark, data_dir)
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging model over the invoice lines."""
    return marts.publish_staging(_create_source_warehouse(spark, data_dir), _LINES)


def build_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the mart of RFM quintiles and customer segments."""
    warehouse = _create_source_warehouse(spark, data_dir)
    marts.publish_staging(warehouse, _LINES)
    segments = marts.publish_segments(warehouse)
    marts.check_models(warehouse, marts.SEGMENTS)
    return segments.withColumn("monetary", col("monetary").cast("double"))


def build_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the mart of segments, stored labels and flat-rate revenue at risk."""
    warehouse = _create_warehouse_with_models(spark, data_dir)
    marts.check_models(warehouse, marts.REVENUE_AT_RISK)
    return warehouse.read(marts.REVENUE_AT_RISK).withColumn(
        "monetary", col("monetary").cast("double")
    )


def run_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging model and both marts, and return their data quality check results."""
    return marts.check_models(_create_warehouse_with_models(spark, data_dir))


def raw_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from the raw export to validated marts, and summarize them by segment."""
    folder = new_run_folder(spark, "marts")
    warehouse = get_warehouse(spark, f"{folder}/warehouse")
    export_lines = read_table(spark, data_dir, "invoice_export")
    chains.run_marts_pipeline(
        export_lines, folder, warehouse, date_format=DEFAULT_DATE_FORMAT
    )
    return summarize_revenue_at_risk(warehouse.read(marts.REVENUE_AT_RISK))


def refresh_marts_with_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts as of today, append the feed's sales, and return customers who are new or changed segment."""
    warehouse = get_warehouse(spark, new_run_folder(spark, "warehouse"))
    reporting_date = today(spark)
    marts.load_tables(
        warehouse, read_sales(spark, data_dir), read_features(spark, data_dir)
    )
    marts.publish_models(warehouse, reporting_date)
    return marts.append_sales(
        warehouse,
        filter_sales(read_table(spark, data_dir, "invoice_feed")),
        1,
        reporting_date,
    )


def _create_source_warehouse(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    warehouse = CatalogWarehouse(spark, new_run_folder(spark, "warehouse"))
    warehouse.register(_LINES, table_path(data_dir, _LINES))
    return warehouse


def _create_warehouse_with_models(
    spark: SparkSession, data_dir: str
) -> CatalogWarehouse:
    warehouse = _create_source_warehouse(spark, data_dir)
    warehouse.register(_FEATURES, table_path(data_dir, _FEATURES))
    marts.publish_models(warehouse, transactions=_LINES, features=_FEATURES)
    return warehouse
