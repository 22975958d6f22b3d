"""Streaming sink that appends incoming sales to a warehouse table."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from staypower.operators.cleaning import filter_sales
from staypower.reporting import log
from staypower.session import run_concurrently
from staypower.sources import schemas
from staypower.sources.batches import AppendTable
from staypower.sources.files import glob_paths
from staypower.sources.warehouse import Warehouse
from staypower.streaming.runner import (
    TriggerConfig,
    checkpoint_folder,
    start_foreach_batch,
)

LIVE_TABLE = "live_transactions"
LIVE_TYPES = {
    "invoice_no": "string",
    "customer_id": "bigint",
    "stock_code": "string",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "revenue": "decimal(10,2)",
    "country": "string",
    "invoice_date": "timestamp_ntz",
    "inserted_at": "timestamp",
}


class LiveTransactions:
    """The live table in `warehouse`. The checkpoint and sales rejected for revenue overflow are stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse):
        self._spark = spark
        self._folder = folder
        self._warehouse = warehouse
        self.rejected = AppendTable(spark, f"{folder}/rejected", schemas.SALES)

    def start(
        self,
        feed: DataFrame,
        trigger: TriggerConfig = TriggerConfig(),
        lines_of: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. If there is none, drop and recreate the table first.

        `lines_of` converts a micro-batch to invoice lines when the feed has a different schema.
        """

        def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._insert(
                filter_sales(lines_of(batch_df).select(*schemas.INVOICE_COLUMNS)),
                batch_id,
            )

        if not glob_paths(
            self._spark, f"{checkpoint_folder(self._folder)}/offsets/[0-9]*"
        ):
            self._warehouse.reset_batch_table(LIVE_TABLE, schemas.to_ddl(LIVE_TYPES))
        return start_foreach_batch(feed, insert_batch, self._folder, trigger)

    def read(self) -> DataFrame:
        """Return the rows inserted so far."""
        return self._warehouse.read(LIVE_TABLE).select(*LIVE_TYPES)

    def _insert(self, sales_df: DataFrame, batch_id: int) -> None:
        now = datetime.now(UTC)
        revenue_in_range = col("revenue").try_cast(LIVE_TYPES["revenue"]).isNotNull()
        valid_df = sales_df.where(revenue_in_range).withColumn("inserted_at", lit(now))
        typed_df = valid_df.select(
            *(col(name).cast(dtype) for name, dtype in LIVE_TYPES.items())
        )
        (inserted_count, rejected_count), _ = run_concurrently(
            self._spark,
            sales_df.agg(count_if(revenue_in_range), count_if(~revenue_in_range)).first,
            lambda: self._warehouse.put_batch(LIVE_TABLE, typed_df, batch_id),
        )
        if rejected_count:
            self.rejected.append(sales_df.where(~revenue_in_range), batch_id)
        log.info(
            "Batch %d at %s: %d rows inserted, %d set aside",
            batch_id,
            now,
            inserted_count,
            rejected_count,
        )
