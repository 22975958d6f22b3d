"""Acquisition cohorts: customers grouped by the month of their first dated sale.

Each customer's lines are pre-aggregated by calendar month, so shuffle size does not depend on their line count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from staypower.functions.dates import month_index, month_label
from staypower.operators.joins import join_lookup
from staypower.session import materialize

MATRIX_MONTHS = 12

# 2^15 registers give a sketch a standard error of about 0.6%, in 16 KB.
_HLL_LG_CONFIG_K = 15


def with_cohort(sales: DataFrame) -> DataFrame:
    """Add each sale's invoice month, its customer's cohort month, and the offset between them in calendar months."""
    cohort = month_index(F.min("invoice_date"))
    month = month_index(col("invoice_date"))
    customers = materialize(
        sales.groupBy("customer_id").agg(
            cohort.alias("cohort"),
            month_label(cohort).alias("cohort_month"),
            count("*").alias("count"),
        )
    )
    joined = join_lookup(
        sales, customers.drop("count"), "customer_id", key_rows=customers
    )
    with_offsets = joined.withColumns(
        {"invoice_month": month_label(month), "month_offset": month - col("cohort")}
    )
    return with_offsets.drop("cohort")


def compute_retention(sales: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute the active customer count and retention rate for each cohort and month offset.

    With `approximate`, customers are counted with HyperLogLog sketches.
    """
    approx_count = hll_sketch_estimate(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K))
    customers = (
        _with_month_index(sales)
        .groupBy("customer_id")
        .agg(collect_set("month").alias("months"))
    )
    activity = customers.select(
        "customer_id",
        array_min("months").alias("cohort"),
        explode("months").alias("month"),
    )
    cohort_counts = _aggregate_cohorts(
        activity, approx_count if approximate else count("*")
    )
    rate = col("active_customers") / col("cohort_size")
    return cohort_counts.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        "cohort_size",
        rate.alias("retention"),
    )


def pivot_retention(retention: DataFrame, num_months: int = MATRIX_MONTHS) -> DataFrame:
    """Pivot `retention` to one column per month offset (m0, m1, ...), null where a cohort had no active customers."""
    labelled = retention.withColumn("month", concat(lit("m"), "month_offset"))
    columns = [f"m{offset}" for offset in range(num_months)]
    return (
        labelled.groupBy("cohort_month", "cohort_size")
        .pivot("month", columns)
        .max("retention")
    )


def revenue_by_cohort(sales: DataFrame) -> DataFrame:
    """Compute revenue by cohort and month offset: monthly, cumulative, and cumulative per acquired customer."""
    running_total = (
        F.sum("revenue")
        .over(Window.partitionBy("cohort_month").orderBy("month_offset"))
        .cast("double")
    )
    monthly_revenue = (
        _with_month_index(sales)
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    activity = monthly_revenue.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    return _aggregate_cohorts(
        activity, count("*"), F.sum("revenue").alias("revenue")
    ).select(
        "cohort_month",
        "month_offset",
        col("revenue").cast("double"),
        running_total.alias("cumulative_revenue"),
        (running_total / col("cohort_size")).alias("revenue_per_customer"),
    )


def _with_month_index(sales: DataFrame) -> DataFrame:
    return sales.where(col("invoice_date").isNotNull()).withColumn(
        "month", month_index(col("invoice_date"))
    )


def _aggregate_cohorts(
    activity: DataFrame, customer_count: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by `cohort` and month offset. Expects one row per customer and active `month`."""
    cohort_totals = (
        activity.groupBy("cohort", (col("month") - col("cohort")).alias("month_offset"))
        .agg(customer_count.alias("active_customers"), *extra_aggs)
        .withColumn("cohort_month", month_label(col("cohort")))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohort_totals.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    )
