"""Streaming job entry points that take paths and settings. Jobs resume when restarted with the same output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staypower.operators.sampling import IndexedSampler
from staypower.plans.intake import CleanFiles
from staypower.sources import schemas
from staypower.sources.tables import read_scores
from staypower.sources.warehouse import get_warehouse
from staypower.streaming import summaries
from staypower.streaming.customers import LiveScores
from staypower.streaming.landing import LandingCleaner
from staypower.streaming.live_table import LiveTransactions
from staypower.streaming.replay import BATCH_SIZE, start_replay
from staypower.streaming.runner import TriggerConfig, stream_parquet
from staypower.streaming.sales import DistinctSales, HighRiskPurchases


def replay(
    spark: SparkSession,
    cleaned: str,
    output: str,
    schedule: TriggerConfig,
    size: int = BATCH_SIZE,
) -> None:
    """Insert a new random sample of historical sales into the live table on each trigger."""
    sampler = IndexedSampler.open(
        CleanFiles.read(spark, cleaned).sales, f"{output}/numbered_sales"
    )
    start_replay(sampler, _live_table(spark, output), schedule, size).awaitTermination()


def stream_live(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Append sales from the feed to the live table with an insert timestamp."""
    _live_table(spark, output).start(
        _read_invoice_stream(spark, feed), schedule
    ).awaitTermination()


def stream_clean(
    spark: SparkSession,
    exports: str,
    output: str,
    schedule: TriggerConfig,
    date_format: str | None = None,
) -> None:
    """Clean raw CSV exports as they arrive in a landing directory."""
    LandingCleaner(spark, output).start_on_files(
        exports, schedule, date_format
    ).awaitTermination()


def stream_totals(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Incrementally update each customer's purchase dates, invoices, products and spend."""
    summaries.CUSTOMER_TOTALS.start(
        _read_invoice_stream(spark, feed), output, schedule
    ).awaitTermination()


def stream_return_rates(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Incrementally update each customer's return rate."""
    summaries.RETURN_RATES.start(
        _read_invoice_stream(spark, feed), output, schedule
    ).awaitTermination()


def stream_revenue(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Keep monthly revenue current, revising earlier months when late sales arrive."""
    summaries.MONTHLY_REVENUE.start(
        _read_invoice_stream(spark, feed), output, schedule
    ).awaitTermination()


def stream_deliveries(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Log each delivery received from the feed."""
    summaries.DELIVERY_LOG.start(
        _read_invoice_stream(spark, feed), output, schedule
    ).awaitTermination()


def stream_distinct(
    spark: SparkSession, feed: str, output: str, schedule: TriggerConfig
) -> None:
    """Deduplicate the feed, emitting each sale line only once."""
    DistinctSales(spark, output).start(
        _read_invoice_stream(spark, feed), schedule
    ).awaitTermination()


def stream_high_risk(
    spark: SparkSession, feed: str, scores: str, output: str, schedule: TriggerConfig
) -> None:
    """Flag purchases by high-risk customers, based on stored churn scores."""
    scores_df = read_scores(spark, scores)
    HighRiskPurchases(spark, output).start(
        _read_invoice_stream(spark, feed), scores_df, schedule
    ).awaitTermination()


def stream_scores(
    spark: SparkSession,
    feed: str,
    lines: str,
    model: str,
    as_of: datetime,
    output: str,
    schedule: TriggerConfig,
) -> None:
    """Incrementally update churn scores for customers in the feed, starting from their invoice history."""
    history_df = spark.read.schema(schemas.INVOICE_LINES).parquet(lines)
    LiveScores(spark, output, as_of).start(
        history_df, _read_invoice_stream(spark, feed), model, schedule
    ).awaitTermination()


def _read_invoice_stream(spark: SparkSession, feed: str) -> DataFrame:
    return stream_parquet(spark, feed, schemas.INVOICE_FEED)


def _live_table(spark: SparkSession, output: str) -> LiveTransactions:
    return LiveTransactions(spark, output, get_warehouse(spark, f"{output}/warehouse"))


JOBS = (
    replay,
    stream_live,
    stream_clean,
    stream_totals,
    stream_return_rates,
    stream_revenue,
    stream_deliveries,
    stream_distinct,
    stream_high_risk,
    stream_scores,
)
