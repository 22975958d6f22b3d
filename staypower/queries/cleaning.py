"""Queries that turn raw invoice files and lines into clean sales, returns and return rates."""

from pyspark.sql import DataFrame, SparkSession

from staypower.operators.cleaning import reconcile, filter_returns
from staypower.operators.return_rates import compare_return_rate_leakage, return_rates
from staypower.operators.sampling import sample_batches
from staypower.plans import intake
from staypower.queries.inputs import read_lines, read_sales
from staypower.session import new_run_folder
from staypower.settings import Periods
from staypower.sources import schemas
from staypower.sources.date_formats import DEFAULT_DATE_FORMAT
from staypower.sources.files import read_csv, write_csv
from staypower.sources.tables import read_table
from staypower.streaming import replay


def parse_invoice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw CSV line into a typed row or an error status, and quarantine malformed lines."""
    export_lines = read_table(spark, data_dir, "invoice_export")
    return intake.parse_and_quarantine(
        export_lines, new_run_folder(spark, "parse")
    ).drop("raw_line")


def clean_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw export and return the published sales."""
    export_lines = read_table(spark, data_dir, "invoice_export")
    return intake.clean_export(
        export_lines, new_run_folder(spark, "clean"), DEFAULT_DATE_FORMAT
    ).sales


def profile_invoice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, column types and null counts of the raw invoice lines."""
    return intake.inspect_table(read_lines(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines by cleaning outcome: sale, return or rejection reason."""
    return reconcile(read_lines(spark, data_dir))


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter invoice lines to product returns and add their value."""
    return filter_returns(read_lines(spark, data_dir))


def customer_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time units sold, units returned and return rate for each customer with a purchase."""
    return return_rates(read_lines(spark, data_dir))


def return_rates_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training-period and all-time return rates to show the data leakage in the all-time rates."""
    return compare_return_rate_leakage(read_lines(spark, data_dir), Periods().cutoff)


def sales_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales to CSV and read them back as a downstream job would."""
    csv_dir = new_run_folder(spark, "sales-csv")
    write_csv(read_sales(spark, data_dir), csv_dir)
    return read_csv(spark, csv_dir, schemas.SALES)


def draw_sales_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the random sales batches for one hour of replay."""
    return sample_batches(
        read_sales(spark, data_dir), replay.BATCHES_PER_HOUR, replay.BATCH_SIZE
    )
