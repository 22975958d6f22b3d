"""Row-level sales streams: deduplicated sales and purchases by high-risk customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from staypower.functions.labels import is_high_risk
from staypower.functions.lines import is_sale, line_value
from staypower.operators.cleaning import filter_sales
from staypower.operators.joins import join_lookup
from staypower.operators.risk import with_risk
from staypower.session import materialize
from staypower.sources import schemas
from staypower.sources.batches import AppendTable
from staypower.streaming.runner import TriggerConfig, start_foreach_batch
from staypower.streaming.sightings import deduplicate_stream

_PURCHASE_COLUMNS = (
    "batch_no",
    "sent_at",
    "invoice_no",
    "stock_code",
    "customer_id",
    "invoice_date",
    "revenue",
)
_FLAGGED_SCHEMA = (
    "batch_no bigint, sent_at timestamp_ntz, invoice_no string, stock_code string, customer_id bigint, "
    "invoice_date timestamp_ntz, revenue decimal(21,3), churn_probability double, revenue_at_risk double"
)


class DistinctSales:
    """Deduplicates sale lines, regardless of how often or how late the feed redelivers them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = AppendTable(spark, f"{folder}/table", schemas.SALES)

    def start(
        self, feed: DataFrame, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Append the previously unseen sale lines from each micro-batch."""
        deduplicated_df = deduplicate_stream(
            feed.where(is_sale()).select(*schemas.INVOICE_COLUMNS)
        )
        return start_foreach_batch(
            deduplicated_df.withColumn("revenue", line_value()),
            self._table.append,
            self._folder,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated sale lines written so far."""
        return self._table.read()


class HighRiskPurchases:
    """Flags live sales by customers with a high stored churn probability, for use in campaigns."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = AppendTable(spark, f"{folder}/table", _FLAGGED_SCHEMA)

    def start(
        self,
        feed: DataFrame,
        scores_df: DataFrame,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Append each micro-batch's flagged sales. `scores_df` is read once, at startup."""
        high_risk_df = with_risk(scores_df).where(
            is_high_risk(col("churn_probability"))
        )
        lookup_df = materialize(
            high_risk_df.select("customer_id", "churn_probability", "revenue_at_risk")
        )

        def append_flagged_sales(sales_df: DataFrame, batch_id: int) -> None:
            self._table.append(
                join_lookup(sales_df, lookup_df, "customer_id"), batch_id
            )

        return start_foreach_batch(
            filter_sales(feed).select(*_PURCHASE_COLUMNS),
            append_flagged_sales,
            self._folder,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the sales flagged so far."""
        return self._table.read()
