"""Streaming aggregations over the live feed.

Running aggregates are kept in Spark's state store. Each micro-batch upserts only the rows it changed.
No watermarks are used, because late data must always be counted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from staypower.functions.lines import is_sale
from staypower.functions.numbers import MONEY_TOTAL_TYPE
from staypower.operators.cleaning import filter_sales
from staypower.operators.return_rates import return_rates
from staypower.operators.revenue import revenue_by_month
from staypower.sources import schemas
from staypower.sources.batches import UpsertTable
from staypower.streaming.customers import running_totals
from staypower.streaming.runner import TriggerConfig, start_foreach_batch

LATENESS_THRESHOLD = "24 HOURS"


@dataclass(frozen=True)
class StreamingAggregation:
    """A streaming `aggregate` of the feed, with the `schema` and upsert `key` of its output table."""

    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    key: str

    def start(
        self, feed: DataFrame, folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start upserting into the table under `folder`, resuming from any existing checkpoint."""
        return start_foreach_batch(
            self.aggregate(feed),
            self._table(feed.sparkSession, folder).upsert,
            folder,
            trigger,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self._table(spark, folder).read()

    def _table(self, spark: SparkSession, folder: str) -> UpsertTable:
        return UpsertTable(spark, f"{folder}/table", self.schema, self.key)


def deliveries(feed: DataFrame) -> DataFrame:
    """Return one row per delivery with its send time and its total, sale, late and undated row counts."""
    is_late = col("invoice_date") < col("sent_at") - expr(
        f"INTERVAL {LATENESS_THRESHOLD}"
    )
    return feed.groupBy("batch_no").agg(
        F.min("sent_at").alias("sent_at"),
        count("*").alias("row_count"),
        count_if(is_sale()).alias("sale_count"),
        count_if(is_late).alias("late_count"),
        count_if(col("invoice_date").isNull()).alias("undated_count"),
    )


DELIVERY_LOG = StreamingAggregation(
    deliveries,
    "batch_no bigint, sent_at timestamp_ntz, row_count bigint, sale_count bigint, late_count bigint, "
    "undated_count bigint",
    "batch_no",
)

MONTHLY_REVENUE = StreamingAggregation(
    lambda feed: revenue_by_month(filter_sales(feed)),
    f"invoice_month string, sale_count bigint, revenue {MONEY_TOTAL_TYPE}",
    "invoice_month",
)

# State tracks units for all customers, so a return that arrives before a customer's first sale isn't lost.
RETURN_RATES = StreamingAggregation(return_rates, schemas.RETURN_RATES, "customer_id")

CUSTOMER_TOTALS = StreamingAggregation(
    running_totals, f"{schemas.CUSTOMER_TOTALS}, avg_order_value double", "customer_id"
)
