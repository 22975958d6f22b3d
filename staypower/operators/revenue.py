"""Monthly revenue, and customer spend versus return rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from staypower.functions.dates import month_index, month_label
from staypower.functions.lines import is_return, is_sale, line_value
from staypower.functions.numbers import (
    MONEY_TOTAL_TYPE,
    count_true,
    sum_or_zero,
    unit_interval_bin,
)

RATE_BINS = 20
SPEND_BIN_EDGES = (10, 100, 1_000, 10_000)


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate sale count and exact revenue by month. Supports batch and streaming input."""
    return _aggregate_by_month(
        sales,
        count("*").alias("sale_count"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )


def net_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue net of returns. A return counts in the month it was booked."""
    monthly_totals = _aggregate_by_month(
        lines.where(is_sale() | is_return()),
        sum_or_zero(line_value(), is_sale()).alias("revenue"),
        sum_or_zero(-line_value(), is_return()).alias("return_value"),
    ).withColumn("net_revenue", col("revenue") - col("return_value"))
    return monthly_totals.withColumns(
        {name: col(name).cast(MONEY_TOTAL_TYPE) for name in monthly_totals.columns[1:]}
    )


def return_spend_points(features: DataFrame) -> DataFrame:
    """Select return rate, spend and status ('Active' or 'Churned') for customers with a non-null return rate."""
    status = when(col("churned") == 1, "Churned").otherwise("Active").alias("status")
    return features.where(col("return_rate").isNotNull()).select(
        "customer_id", status, "return_rate", "monetary"
    )


def return_spend_grid(features: DataFrame) -> DataFrame:
    """Compute a 2D histogram of return rate and order of magnitude of spend for active and churned customers."""
    grouped = features.where(col("return_rate").isNotNull()).groupBy(
        "churned",
        unit_interval_bin(col("return_rate"), RATE_BINS).alias("rate_bin"),
        count_true(col("monetary") >= edge for edge in SPEND_BIN_EDGES).alias(
            "spend_bin"
        ),
    )
    class_size = F.sum("customers").over(Window.partitionBy("churned"))
    return grouped.agg(count("*").alias("customers")).withColumn(
        "class_share", col("customers") / class_size
    )


def _aggregate_by_month(lines: DataFrame, *aggs: Column) -> DataFrame:
    dated_lines = lines.where(col("invoice_date").isNotNull())
    monthly_totals = dated_lines.groupBy(
        month_index(col("invoice_date")).alias("invoice_month")
    ).agg(*aggs)
    return monthly_totals.withColumn("invoice_month", month_label(col("invoice_month")))
