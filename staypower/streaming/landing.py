"""Streaming ingestion and cleaning of raw export files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from staypower.functions.lines import is_return, is_sale, line_value
from staypower.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from staypower.operators.cleaning import filter_returns, filter_sales
from staypower.session import run_concurrently, materialize
from staypower.sources import exports, schemas
from staypower.sources.batches import AppendTable
from staypower.sources.date_formats import DEFAULT_DATE_FORMAT
from staypower.streaming.runner import (
    MAX_BATCH_BYTES,
    TriggerConfig,
    start_foreach_batch,
    stream_text,
)

_FILE_STATS_SCHEMA = (
    "file_name string, sale_count bigint, return_count bigint, dropped_count bigint, unreadable_count bigint, "
    f"revenue {MONEY_TOTAL_TYPE}, return_value {MONEY_TOTAL_TYPE}"
)


class LandingCleaner:
    """Processes each file once, appending to the `sales`, `returns` and `quarantine` tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._accounts = AppendTable(spark, f"{folder}/accounts", _FILE_STATS_SCHEMA)
        self.sales = AppendTable(spark, f"{folder}/sales", schemas.SALES)
        self.returns = AppendTable(spark, f"{folder}/returns", schemas.RETURNS)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", schemas.QUARANTINE)

    def start_on_files(
        self,
        path: str,
        trigger: TriggerConfig = TriggerConfig(),
        date_format: str | None = None,
        max_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Clean CSV files as they arrive at `path`. The date format is inferred per file unless specified."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._clean(
                exports.assign_line_numbers(batch_df, path), batch_id, date_format
            )

        text_df = stream_text(self.sales.spark, path, max_bytes)
        return start_foreach_batch(
            exports.with_file_split(text_df), process_batch, self._folder, trigger
        )

    def start(
        self,
        export_lines: DataFrame,
        trigger: TriggerConfig = TriggerConfig(),
        date_format: str = DEFAULT_DATE_FORMAT,
    ) -> StreamingQuery:
        """Clean a stream of export lines. A file may span any number of micro-batches."""
        return start_foreach_batch(
            export_lines,
            partial(self._clean, date_format=date_format),
            self._folder,
            trigger,
        )

    def accounts(self) -> DataFrame:
        """Return one row per file with line counts by outcome and the total value of sales and returns."""
        stats_df = self._accounts.read()
        return stats_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in stats_df.columns[1:])
        )

    def _clean(
        self, export_lines: DataFrame, batch_id: int, date_format: str | None
    ) -> None:
        parsed_df = materialize(exports.parse_export(export_lines, date_format))
        valid_df = exports.filter_valid_lines(parsed_df)
        run_concurrently(
            export_lines.sparkSession,
            lambda: self.sales.append(filter_sales(valid_df), batch_id),
            lambda: self.returns.append(filter_returns(valid_df), batch_id),
            lambda: self.quarantine.append(
                exports.filter_malformed_lines(parsed_df), batch_id
            ),
            lambda: self._accounts.append(_compute_file_stats(parsed_df), batch_id),
        )


def _compute_file_stats(parsed_df: DataFrame) -> DataFrame:
    sale_count = count_if(is_sale())
    return_count = count_if(is_return())
    valid_count = count_if(col("status") == exports.STATUS_OK)
    return parsed_df.groupBy("file_name").agg(
        sale_count.alias("sale_count"),
        return_count.alias("return_count"),
        (valid_count - sale_count - return_count).alias("dropped_count"),
        (count("*") - valid_count).alias("unreadable_count"),
        sum_or_zero(line_value(), is_sale()).cast(MONEY_TOTAL_TYPE).alias("revenue"),
        sum_or_zero(-line_value(), is_return())
        .cast(MONEY_TOTAL_TYPE)
        .alias("return_value"),
    )
