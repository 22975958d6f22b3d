"""Streaming queries that process all available input and return the final table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staypower.operators.sampling import IndexedSampler
from staypower.queries.inputs import read_lines, read_sales, save_prior_model
from staypower.session import new_run_folder
from staypower.sources.tables import TABLE_SCHEMAS, read_table, table_path
from staypower.sources.warehouse import get_warehouse
from staypower.streaming import summaries
from staypower.streaming.customers import LiveScores
from staypower.streaming.landing import LandingCleaner
from staypower.streaming.live_table import LiveTransactions
from staypower.streaming.replay import BATCHES_PER_HOUR, start_replay
from staypower.streaming.runner import CATCH_UP, stream_parquet
from staypower.streaming.sales import DistinctSales, HighRiskPurchases

RESCORING_MOMENT = datetime(2012, 3, 1)
REPLAY_TRIGGERS = 4


def stream_live_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's sales into the typed live table with an insert timestamp."""
    live_table = _create_live_table(spark)
    live_table.start(_read_stream(spark, data_dir), CATCH_UP).awaitTermination()
    return live_table.read()


def replay_sales_to_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one hour of randomly sampled historical sales into the live table in four back-to-back triggers."""
    sampler = IndexedSampler.open(
        read_sales(spark, data_dir), new_run_folder(spark, "urn")
    )
    live_table = _create_live_table(spark)
    for _ in range(REPLAY_TRIGGERS):
        start_replay(
            sampler,
            live_table,
            CATCH_UP,
            per_trigger=BATCHES_PER_HOUR // REPLAY_TRIGGERS,
        ).awaitTermination()
    return live_table.read()


def stream_clean_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export as a stream and return a per-file reconciliation report."""
    cleaner = LandingCleaner(spark, new_run_folder(spark, "landing"))
    cleaner.start(
        _read_stream(spark, data_dir, "invoice_export"), CATCH_UP
    ).awaitTermination()
    return cleaner.accounts()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchase dates, invoices, products, units and spend from the feed."""
    return _run_streaming_summary(spark, data_dir, summaries.CUSTOMER_TOTALS).select(
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        "frequency",
        "unique_products",
        "total_items",
        col("monetary").cast("double"),
        "avg_order_value",
    )


def stream_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each customer with a purchase in the feed."""
    return _run_streaming_summary(spark, data_dir, summaries.RETURN_RATES)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's revenue by invoice month, including late-arriving sales."""
    return _run_streaming_summary(spark, data_dir, summaries.MONTHLY_REVENUE)


def stream_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed batch's send time and counts of lines, sales and late-arriving lines."""
    return _run_streaming_summary(spark, data_dir, summaries.DELIVERY_LOG)


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's sale lines."""
    distinct_sales = DistinctSales(spark, new_run_folder(spark, "distinct-sales"))
    distinct_sales.start(_read_stream(spark, data_dir), CATCH_UP).awaitTermination()
    return distinct_sales.read()


def stream_high_risk_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed's sales to high-risk customers based on stored churn scores."""
    purchases = HighRiskPurchases(spark, new_run_folder(spark, "high-risk-purchases"))
    scores = read_table(spark, data_dir, "prior_scores")
    purchases.start(_read_stream(spark, data_dir), scores, CATCH_UP).awaitTermination()
    return purchases.read()


def stream_rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers with purchases in the feed, using their full history and the prior-year model."""
    scores = LiveScores(spark, new_run_folder(spark, "live-scores"), RESCORING_MOMENT)
    history = read_lines(spark, data_dir)
    feed = _read_stream(spark, data_dir)
    scores.start(
        history, feed, save_prior_model(spark, data_dir), CATCH_UP
    ).awaitTermination()
    return scores.read().drop("return_rate")


def _read_stream(
    spark: SparkSession, data_dir: str, table: str = "invoice_feed"
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def _create_live_table(spark: SparkSession) -> LiveTransactions:
    folder = new_run_folder(spark, "live")
    return LiveTransactions(spark, folder, get_warehouse(spark, f"{folder}/warehouse"))


def _run_streaming_summary(
    spark: SparkSession, data_dir: str, aggregation: summaries.StreamingAggregation
) -> DataFrame:
    folder = new_run_folder(spark, "live-summary")
    aggregation.start(
        _read_stream(spark, data_dir), folder, CATCH_UP
    ).awaitTermination()
    return aggregation.read(spark, folder)
