"""Load warehouse tables, build the staging model and marts, and run data quality checks."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from staypower.functions.lines import SALE_CONDITION, line_value
from staypower.functions.numbers import count_true, sum_or_zero
from staypower.operators.quality import Check, NotNull, Unique, run_checks
from staypower.operators.segments import flat_revenue_at_risk, quintile_segments
from staypower.reporting import log, log_table
from staypower.session import run_concurrently, materialize, today
from staypower.settings import REPORTING_DATE
from staypower.sources.warehouse import Warehouse

TRANSACTIONS = "raw_transactions"
FEATURES = "customer_features"
STAGING = "stg_transactions"
SEGMENTS = "customer_segments"
REVENUE_AT_RISK = "revenue_at_risk"
PREVIOUS_SEGMENTS = "segments_before_load"

# Use a view to avoid copying the transactions. Revenue is computed from the unrounded unit price.
STAGING_VIEW = f"""
    SELECT invoice_no, stock_code, description, quantity, invoice_date,
           CAST(unit_price AS DECIMAL(10, 2)) AS unit_price, customer_id, country,
           quantity * unit_price AS revenue
    FROM {{source}}
    WHERE {SALE_CONDITION}
"""

MODEL_CHECKS: tuple[Check, ...] = (
    NotNull(STAGING, ["invoice_no"]),
    NotNull(STAGING, ["customer_id"]),
    NotNull(STAGING, ["quantity"]),
    NotNull(STAGING, ["revenue"]),
    Unique(SEGMENTS, ["customer_id"]),
    NotNull(SEGMENTS, ["customer_id"]),
    NotNull(REVENUE_AT_RISK, ["customer_id"]),
)

SOURCE_CHECKS: tuple[Check, ...] = (
    *(
        NotNull(table, [column])
        for table in ("invoice_lines", "invoice_feed")
        for column in ("invoice_no", "customer_id", "quantity", "revenue")
    ),
    Unique("invoice_lines", ["invoice_no", "stock_code"]),
    Unique("invoice_feed", ["invoice_no", "stock_code"]),
    NotNull("prior_features", ["customer_id"]),
    Unique("prior_features", ["customer_id"]),
)


def check_sources(lines: DataFrame, feed: DataFrame, features: DataFrame) -> DataFrame:
    """Run `SOURCE_CHECKS` on the raw source tables."""
    tables = {
        "invoice_lines": lines.withColumn("revenue", line_value()),
        "invoice_feed": feed.withColumn("revenue", line_value()),
        "prior_features": features,
    }
    return run_checks(tables, SOURCE_CHECKS)


def load_tables(
    warehouse: Warehouse, sales: DataFrame, features: DataFrame
) -> DataFrame:
    """Overwrite the transaction and feature tables and return one row of load statistics per table.

    The statistics require an extra scan, which runs only when they are logged or evaluated. SQL databases
    do not retain table versions, so on those backends evaluate the result before the tables change again.
    """
    table_stats = run_concurrently(
        sales.sparkSession,
        lambda: _compute_load_stats(
            TRANSACTIONS, warehouse.replace_table(TRANSACTIONS, sales), "revenue"
        ),
        lambda: _compute_load_stats(
            FEATURES, warehouse.replace_table(FEATURES, features), "monetary"
        ),
    )
    load_stats = reduce(DataFrame.unionByName, table_stats)
    if log.isEnabledFor(logging.INFO):
        # Materialize so that logging and the caller share a single scan.
        load_stats = materialize(load_stats)
    log_table("Loaded tables", load_stats)
    return load_stats


def publish_staging(
    warehouse: Warehouse, transactions: str = TRANSACTIONS
) -> DataFrame:
    """Replace the staging view, which filters transactions to sales, casts the unit price and adds revenue."""
    return warehouse.replace_view(STAGING, STAGING_VIEW, transactions)


def publish_segments(
    warehouse: Warehouse, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Rebuild the segment mart from the staging model, keeping `monetary` at full precision."""
    return warehouse.replace_table(
        SEGMENTS, quintile_segments(warehouse.read(STAGING), reporting_date)
    )


def publish_revenue_at_risk(
    warehouse: Warehouse, features: str = FEATURES
) -> DataFrame:
    """Rebuild the revenue-at-risk mart from the segment mart and the feature table."""
    revenue_at_risk = flat_revenue_at_risk(
        warehouse.read(SEGMENTS), warehouse.read(features)
    )
    return warehouse.replace_table(REVENUE_AT_RISK, revenue_at_risk)


def publish_models(
    warehouse: Warehouse,
    reporting_date: date = REPORTING_DATE,
    transactions: str = TRANSACTIONS,
    features: str = FEATURES,
) -> None:
    """Rebuild the staging model and both marts in dependency order."""
    publish_staging(warehouse, transactions)
    publish_segments(warehouse, reporting_date)
    publish_revenue_at_risk(warehouse, features)


def append_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    load_no: int,
    reporting_date: date | None = None,
) -> DataFrame:
    """Append a sales load, refresh and validate the marts, and return customers who are new or changed segment.

    Load numbers start at 1 after `load_tables`, and rerunning the latest load is idempotent. The marts are
    built as of `reporting_date`, which defaults to today.
    """
    reporting_date = reporting_date or today(sales.sparkSession)
    last_load_no = warehouse.load_count(TRANSACTIONS)
    if load_no == last_load_no + 1:
        snapshot = warehouse.read(SEGMENTS).select(
            "customer_id", col("segment_label").alias("previous_segment")
        )
        warehouse.replace_table(PREVIOUS_SEGMENTS, snapshot)
        warehouse.append_load(TRANSACTIONS, sales)
    elif not 0 < load_no == last_load_no:
        raise ValueError(
            f"Load {last_load_no + 1} is the next to add, not load {load_no}"
        )
    publish_models(warehouse, reporting_date)
    check_models(warehouse)

    segments = warehouse.read(SEGMENTS).join(
        warehouse.read(PREVIOUS_SEGMENTS), "customer_id", "left"
    )
    segment_changes = segments.where(
        ~col("segment_label").eqNullSafe(col("previous_segment"))
    )
    revenue_at_risk = warehouse.read(REVENUE_AT_RISK).select(
        "customer_id", "churned", "estimated_revenue_at_risk"
    )
    return segment_changes.select(
        "customer_id",
        "previous_segment",
        "segment_label",
        "last_purchase_date",
        lit(reporting_date.isoformat()).cast("date").alias("reporting_date"),
        "recency_days",
        "frequency",
        col("monetary").cast("double"),
    ).join(revenue_at_risk, "customer_id")


def check_models(warehouse: Warehouse, *models: str) -> DataFrame:
    """Run `MODEL_CHECKS` for the given models (all by default). Failures are logged, not raised."""
    checks = [check for check in MODEL_CHECKS if not models or check.table in models]
    tables = {name: warehouse.read(name) for name in {check.table for check in checks}}
    results = materialize(
        run_checks(tables, checks).withColumnRenamed("table_name", "model_name")
    )
    for failure in results.where(~col("passed")).collect():
        log.warning(
            "%(check_name)s on %(model_name)s.%(column_name)s has %(failures)d failures",
            failure.asDict(),
        )
    log_table("Checks", results)
    return results


def _compute_load_stats(table_name: str, df: DataFrame, value_column: str) -> DataFrame:
    null_cells = count_true(col(column).isNull() for column in df.columns)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_distinct("customer_id").alias("customers"),
        sum_or_zero(null_cells).alias("null_cells"),
        sum_or_zero(col(value_column)).cast("double").alias("total_value"),
    )
