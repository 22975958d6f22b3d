"""Per-customer sales metrics and the churn label.

All aggregates use partial aggregation before the shuffle, and distinct counts are shuffled by customer *and*
value, so a wholesale customer with a third of the lines does not cause task skew.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from staypower.functions.dates import timestamp_ntz_literal, full_days_between
from staypower.functions.lines import invoiced_on_or_before, in_label_period
from staypower.functions.numbers import MONEY_TOTAL_TYPE
from staypower.operators.joins import fill_missing_groups
from staypower.settings import Periods

PERIOD_NAMES = ("training", "gap", "label", "after", "undated")


def avg_order_value() -> Column:
    """Compute mean spend per line (not per invoice) from a customer's `monetary` and `line_count`."""
    return col("monetary").cast("double") / col("line_count")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate purchase dates, invoice and product counts, units and exact spend per customer.

    Distinct products are counted separately. That adds two shuffles of one row per customer, but is faster than
    carrying every metric through a product-level aggregation.
    """
    product_counts = sales.groupBy("customer_id").agg(
        count_distinct("stock_code").alias("unique_products")
    )
    return (
        invoice_totals(sales)
        .join(product_counts, "customer_id", "left")
        .withColumn("avg_order_value", avg_order_value())
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Aggregate per-customer totals in a single scan, omitting the product count, which dominates the shuffle."""
    return sales.groupBy("customer_id").agg(
        *line_aggregates(), count_distinct("invoice_no").alias("frequency")
    )


def unpivot_invoices_and_products(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot non-null invoice numbers and stock codes to (customer_id, is_invoice, value) rows, plus `extra_cols`."""
    invoice = struct(lit(True).alias("is_invoice"), col("invoice_no").alias("value"))
    product = struct(lit(False).alias("is_invoice"), col("stock_code").alias("value"))
    return sales.select(
        "customer_id", inline(array(invoice, product)), *extra_cols
    ).where(col("value").isNotNull())


def value_counts(condition: Column | bool = True) -> list[Column]:
    """Return the `frequency` and `unique_products` aggregates over rows matching `condition`.

    Expects the deduplicated output of `unpivot_invoices_and_products`.
    """
    is_invoice = col("is_invoice")
    return [
        count_if(is_invoice & condition).alias("frequency"),
        count_if(~is_invoice & condition).alias("unique_products"),
    ]


def additive_customer_totals(sales: DataFrame, new_values: DataFrame) -> DataFrame:
    """Compute customer totals that are additive across loads or micro-batches.

    Invoices and products are counted from `new_values`: the `unpivot_invoices_and_products` rows not seen before.
    """
    combined = sales.unionByName(new_values, allowMissingColumns=True)
    return combined.groupBy("customer_id").agg(*line_aggregates(), *value_counts())


def totals_as_of(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Compute `invoice_totals` for sales up to `as_of`, with `recency` and `tenure` in whole days."""
    return with_day_counts(
        invoice_totals(sales.where(invoiced_on_or_before(as_of))), as_of
    )


def with_day_counts(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Add `recency` (last purchase to `as_of`) and `tenure` (first to last purchase), in whole days."""
    first = col("first_purchase_date")
    last = col("last_purchase_date")
    return totals.withColumns(
        {
            "recency": full_days_between(last, timestamp_ntz_literal(as_of)),
            "tenure": full_days_between(first, last),
        }
    )


def with_churn_label(
    customers: DataFrame, sales: DataFrame, periods: Periods
) -> DataFrame:
    """Add `churned`: 0 for customers with a sale in the label period, else 1."""
    active = sales.where(in_label_period(periods)).select("customer_id").distinct()
    labelled = customers.join(
        active.withColumn("churned", lit(0)), "customer_id", "left"
    )
    return labelled.fillna({"churned": 1})


def summarize_labels(sales: DataFrame, periods: Periods) -> DataFrame:
    """Return one row with the label's class balance and the count of new customers, who are unlabelled."""
    in_training = invoiced_on_or_before(periods.cutoff)
    in_label = in_label_period(periods)
    activity = (
        sales.where(in_training | in_label)
        .groupBy("customer_id")
        .agg(bool_or(in_training).alias("known"), bool_or(in_label).alias("buying"))
    )
    customer_count = count_if("known")
    churned_count = count_if(col("known") & ~col("buying"))
    return activity.agg(
        customer_count.alias("customers"),
        (customer_count - churned_count).alias("active"),
        churned_count.alias("churned"),
        try_divide(churned_count, customer_count).alias("churn_rate"),
        count_if(~col("known")).alias("newcomers"),
    )


def period_counts(sales: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate line count, distinct customers and revenue for each period in `PERIOD_NAMES`."""
    period = (
        when(col("invoice_date").isNull(), "undated")
        .when(invoiced_on_or_before(periods.cutoff), "training")
        .when(in_label_period(periods), "label")
        .when(invoiced_on_or_before(periods.label_start), "gap")
        .otherwise("after")
    )
    counts = sales.groupBy(period.alias("period_name")).agg(
        count("*").alias("line_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return fill_missing_groups(counts, "period_name", PERIOD_NAMES)


def line_aggregates(condition: Column | bool = True) -> list[Column]:
    """Return the aggregates for purchase dates, units, line count and spend over sales matching `condition`."""
    date, quantity, revenue = (
        when(lit(condition), col(name))
        for name in ("invoice_date", "quantity", "revenue")
    )
    return [
        F.min(date).alias("first_purchase_date"),
        F.max(date).alias("last_purchase_date"),
        F.sum(quantity).alias("total_items"),
        count(quantity).alias("line_count"),
        F.sum(revenue).cast(MONEY_TOTAL_TYPE).alias("monetary"),
    ]


def merged_line_aggregates() -> list[Column]:
    """Return the aggregates that merge partial `line_aggregates` results."""
    return [
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        *(
            F.sum(name).alias(name)
            for name in ("total_items", "line_count", "monetary")
        ),
    ]
