"""Ingestion and cleaning of raw exports into sales and return rate tables for downstream jobs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from staypower.functions.lines import is_return, is_sale
from staypower.operators.cleaning import filter_sales
from staypower.operators.profiling import profile_columns
from staypower.operators.return_rates import return_rates
from staypower.reporting import log, log_table
from staypower.session import run_concurrently
from staypower.sources import schemas
from staypower.sources.exports import (
    parse_export,
    filter_valid_lines,
    filter_malformed_lines,
)
from staypower.sources.files import materialize_csv, read_csv, write_csv, write_parquet

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class CleanFiles:
    """The sales and return rate tables written by `clean_export`, read with explicit schemas."""

    sales: DataFrame
    return_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the tables from a `clean_export` output directory."""
        return cls(
            read_csv(spark, f"{path}/sales", schemas.SALES),
            read_csv(spark, f"{path}/return_rates", schemas.RETURN_RATES),
        )

    def for_many_scans(self) -> Self:
        """Materialize the sales so that jobs that scan them repeatedly parse the CSV only once."""
        return type(self)(materialize_csv(self.sales), self.return_rates)


def inspect_table(df: DataFrame) -> DataFrame:
    """Log a preview of `df` and return its column profile."""
    log_table("First rows", df, PREVIEW_ROWS)
    return profile_columns(df)


def parse_and_quarantine(export_lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``lines`` under `output_dir` with the parsed lines, and ``quarantine`` with the malformed ones."""
    parsed = write_parquet(parse_export(export_lines), f"{output_dir}/lines")
    _write_quarantine(parsed, output_dir)
    return parsed


def clean_export(
    export_lines: DataFrame, output_dir: str, date_format: str | None = None
) -> CleanFiles:
    """Parse an export once, profile it, and write its sales and return rates.

    Overwrites ``sales`` and ``return_rates`` (CSV), and ``lines``, ``quarantine`` and ``raw_profile`` (Parquet)
    under `output_dir`. Any job that accepts raw invoice lines can read ``lines``. The date format is
    inferred per file unless `date_format` is given, in which case it applies to all files.
    """
    spark = export_lines.sparkSession
    parsed = write_parquet(
        parse_export(export_lines, date_format), f"{output_dir}/lines"
    )
    lines = filter_valid_lines(parsed)
    profile, counts, *_ = run_concurrently(
        spark,
        lambda: write_parquet(inspect_table(lines), f"{output_dir}/raw_profile"),
        lambda: lines.agg(count_if(is_sale()), count_if(is_return())).first(),
        lambda: write_csv(filter_sales(lines), f"{output_dir}/sales"),
        lambda: write_csv(return_rates(lines), f"{output_dir}/return_rates"),
        lambda: _write_quarantine(parsed, output_dir),
    )
    log_table("Raw invoice lines", profile)
    log.info("Sales: %d; returns: %d", *counts)
    return CleanFiles.read(spark, output_dir)


def _write_quarantine(parsed: DataFrame, output_dir: str) -> None:
    quarantined = write_parquet(
        filter_malformed_lines(parsed), f"{output_dir}/quarantine"
    )
    log_table("Unreadable lines set aside", quarantined.groupBy("status").count())
