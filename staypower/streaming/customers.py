"""Customer totals and churn scores, updated incrementally from the live feed.

Both track the invoices and products seen for each customer and maintain one running aggregate per customer.
The cost of a micro-batch therefore scales with its own size, not with the length of the history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staypower.ml.model import ChurnModel
from staypower.operators.cleaning import filter_sales
from staypower.operators.customers import (
    avg_order_value,
    unpivot_invoices_and_products,
    additive_customer_totals,
)
from staypower.plans.ledger import IncrementalProfileStore
from staypower.session import run_concurrently
from staypower.sources import schemas
from staypower.sources.batches import UpsertTable
from staypower.streaming.runner import TriggerConfig, start_foreach_batch
from staypower.streaming.sightings import deduplicate_stream

_SCORES_SCHEMA = f"{schemas.SCORES}, revenue_at_risk double"


def running_totals(feed: DataFrame) -> DataFrame:
    """Return a streaming aggregate of each buying customer's purchase dates, invoices, products, units and spend."""
    sales_df = filter_sales(feed)
    totals_df = additive_customer_totals(
        sales_df, deduplicate_stream(unpivot_invoices_and_products(sales_df))
    )
    return totals_df.withColumn("avg_order_value", avg_order_value())


class LiveScores:
    """Churn scores at the `as_of` timestamp for customers with a purchase in the feed by that time.

    The profile store only includes sales up to `as_of`, so each timestamp has its own directory under `base_dir`.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of: datetime):
        self._folder = f"{base_dir}/{as_of.isoformat().replace(':', '')}"
        self._table = UpsertTable(
            spark, f"{self._folder}/table", _SCORES_SCHEMA, "customer_id"
        )
        self._ledger = IncrementalProfileStore(spark, f"{self._folder}/ledger", as_of)

    def start(
        self,
        history_df: DataFrame,
        feed: DataFrame,
        model_path: str,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Start a query that uses the saved model to rescore the customers affected by each micro-batch.

        `history_df` holds the invoice lines that predate the feed. On the first start it is fully aggregated
        into the profile store as load 0, before any score is published. Each micro-batch is then an incremental
        load, after which the scores match those of a batch job.
        """
        spark = feed.sparkSession
        model, _ = run_concurrently(
            spark,
            lambda: ChurnModel.load(spark, model_path),
            lambda: self._ledger.merge(history_df, 0),
        )

        def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._ledger.merge(batch_df, batch_id + 1)
            buyers_df = self._ledger.last_changed_profiles().where(col("last_load") > 0)
            self._table.upsert(
                model.score_profiles(buyers_df).select(
                    StructType.fromDDL(_SCORES_SCHEMA).names
                ),
                batch_id,
            )

        return start_foreach_batch(
            feed.select(*schemas.INVOICE_COLUMNS), rescore_batch, self._folder, trigger
        )

    def read(self) -> DataFrame:
        """Read the scores as of the last committed micro-batch."""
        return self._table.read()
