"""Customer-level features for the churn model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    month,
    struct,
    when,
)

from staypower.functions.dates import timestamp_ntz_literal, season, full_days_between
from staypower.functions.lines import (
    invoiced_on_or_before,
    in_label_period,
    is_sale,
    line_value,
)
from staypower.functions.numbers import count_true
from staypower.operators.cleaning import filter_sales
from staypower.operators.countries import most_frequent_country
from staypower.operators.customers import (
    avg_order_value,
    unpivot_invoices_and_products,
    line_aggregates,
    merged_line_aggregates,
    value_counts,
    with_day_counts,
)
from staypower.operators.return_rates import (
    filter_sales_and_returns,
    return_rate,
    unit_sums,
)
from staypower.session import run_concurrently, materialize
from staypower.settings import Periods


def aggregate_by_customer_country(
    lines: DataFrame,
    as_of: datetime,
    leak_free: bool = False,
    **count_conditions: Column,
) -> DataFrame:
    """Aggregate additive metrics by customer and `country`. Lines other than sales up to `as_of` get a null country.

    Units sold and returned are summed over all dates, or only up to `as_of` if `leak_free`. Each entry in
    `count_conditions` adds a column counting the sales that match it.
    """
    is_past_sale = is_sale() & invoiced_on_or_before(as_of)
    with_revenue = filter_sales_and_returns(lines).withColumn("revenue", line_value())
    return with_revenue.groupBy(
        "customer_id", when(is_past_sale, col("country")).alias("country")
    ).agg(
        count("*").alias("lines"),
        *line_aggregates(is_past_sale),
        *unit_sums(invoiced_on_or_before(as_of) if leak_free else True),
        *(
            count_if(is_sale() & condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def aggregate_by_customer(
    lines: DataFrame,
    as_of: datetime,
    leak_free: bool = False,
    **count_conditions: Column,
) -> DataFrame:
    """Roll up `aggregate_by_customer_country` to one row per customer, with their primary `country`.

    A second pass counts distinct invoices and products.
    """
    sums = (
        F.sum(name).alias(name)
        for name in ("units_sold", "units_returned", *count_conditions)
    )
    by_country = aggregate_by_customer_country(
        lines, as_of, leak_free, **count_conditions
    )
    totals = by_country.groupBy("customer_id").agg(
        most_frequent_country(), *merged_line_aggregates(), *sums
    )
    distinct_values = unpivot_invoices_and_products(
        filter_sales(lines).where(invoiced_on_or_before(as_of))
    ).distinct()
    joined = totals.join(
        distinct_values.groupBy("customer_id").agg(*value_counts()),
        "customer_id",
        "left",
    )
    return joined.fillna(0, ["frequency", "unique_products"])


def to_profiles(
    totals: DataFrame, as_of: datetime, *extra_cols: Column | str
) -> DataFrame:
    """Select features, primary `country` and `extra_cols` for the customers in `totals` with a purchase by `as_of`."""
    last_month = month("last_purchase_date")
    return with_day_counts(totals.where(col("line_count") > 0), as_of).select(
        "customer_id",
        "recency",
        "frequency",
        col("monetary").cast("double"),
        avg_order_value().alias("avg_order_value"),
        "unique_products",
        "total_items",
        "tenure",
        return_rate().alias("return_rate"),
        last_month.alias("last_purchase_month"),
        season(last_month).alias("season"),
        "country",
        *extra_cols,
    )


def build_customer_profiles(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Build customer profiles at `as_of` from raw invoice lines, for model scoring."""
    return to_profiles(aggregate_by_customer(lines, as_of), as_of)


def aggregate_with_label(
    lines: DataFrame, periods: Periods, leak_free: bool = False
) -> DataFrame:
    """Run `aggregate_by_customer` at the cutoff, adding `label_lines` and `churned` (1 if `label_lines` is 0)."""
    totals = aggregate_by_customer(
        lines, periods.cutoff, leak_free, label_lines=in_label_period(periods)
    )
    return totals.withColumn("churned", (col("label_lines") == 0).cast("int"))


def build_labelled_profiles(
    lines: DataFrame, periods: Periods, leak_free: bool = False
) -> DataFrame:
    """Build customer profiles at the cutoff, with `churned` derived from the label period."""
    return to_profiles(
        aggregate_with_label(lines, periods, leak_free), periods.cutoff, "churned"
    )


def build_leak_free_snapshots(
    lines: DataFrame, splits: Sequence[Periods]
) -> list[DataFrame]:
    """Compute the leak-free `build_labelled_profiles` result for each split, in two passes for any number of splits.

    One pass aggregates lines by interval between split boundaries. The other finds the first occurrence of
    each invoice and product.
    """
    interval_totals, counts = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_aggregate_by_interval(lines, splits)),
        lambda: materialize(_value_counts_at_cutoffs(lines, splits)),
    )

    def build_snapshot(index: int, split: Periods) -> DataFrame:
        split_counts = counts.select("customer_id", f"split_{index}.*")
        joined = _roll_up_intervals(interval_totals, split).join(
            split_counts, "customer_id", "left"
        )
        churned = (col("label_lines") == 0).cast("int").alias("churned")
        return to_profiles(
            joined.fillna(0, ["frequency", "unique_products"]), split.cutoff, churned
        )

    return [build_snapshot(index, split) for index, split in enumerate(splits)]


def with_return_rates(profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace each profile's `return_rate` with the one in `rates`, defaulting to 0 for unmatched customers."""
    joined = profiles.drop("return_rate").join(
        rates.select("customer_id", "return_rate"), "customer_id", "left"
    )
    return joined.fillna({"return_rate": 0.0}).select(profiles.columns)


def build_snapshot_features(sales: DataFrame, splits: Sequence[Periods]) -> DataFrame:
    """Compute recency, tenure, frequency, spend and churn label per split and customer acquired by its cutoff.

    Lines are first aggregated to one row per customer and interval between split boundaries, and to one row
    per invoice, so additional splits need no additional passes over the sales.
    """
    dated_sales = sales.where(
        invoiced_on_or_before(max(split.label_end for split in splits))
    )
    # No boundary falls inside an interval, so its latest date can represent all its lines in every comparison.
    interval_totals = dated_sales.groupBy(
        "customer_id", _interval_index(splits).alias("stretch")
    ).agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("invoice_date"),
        F.sum("revenue").alias("revenue"),
    )
    invoiced_sales = sales.where(
        col("invoice_no").isNotNull()
        & invoiced_on_or_before(max(split.cutoff for split in splits))
    )
    invoices = invoiced_sales.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("opened")
    )
    combined = interval_totals.unionByName(invoices, allowMissingColumns=True)
    history = combined.groupBy("customer_id").agg(
        array(*map(_snapshot_struct, splits)).alias("snapshots")
    )
    return history.select("customer_id", inline("snapshots")).where(
        col("recency").isNotNull()
    )


def _aggregate_by_interval(lines: DataFrame, splits: Sequence[Periods]) -> DataFrame:
    """Aggregate additive metrics by customer, `country` and interval, represented by its latest `invoice_date`."""
    dated_lines = filter_sales_and_returns(lines).where(
        invoiced_on_or_before(max(split.label_end for split in splits))
    )
    keys = (
        "customer_id",
        when(is_sale(), col("country")).alias("country"),
        _interval_index(splits).alias("stretch"),
    )
    last_date = F.max("invoice_date").alias("invoice_date")
    with_revenue = dated_lines.withColumn("revenue", line_value())
    return with_revenue.groupBy(*keys).agg(
        last_date, *line_aggregates(is_sale()), *unit_sums()
    )


def _roll_up_intervals(interval_totals: DataFrame, split: Periods) -> DataFrame:
    """Roll up intervals to each customer's metrics and primary `country` at the cutoff, plus their `label_lines`."""
    in_training = invoiced_on_or_before(split.cutoff)
    metric_cols = interval_totals.drop("customer_id", "stretch", "invoice_date").columns
    masked = interval_totals.where(in_training | in_label_period(split)).select(
        "customer_id",
        *(when(in_training, col(name)).alias(name) for name in metric_cols),
        when(in_training, 0).otherwise(col("line_count")).alias("label_lines"),
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("units_sold", "units_returned", "label_lines")
    )
    aggs = [*merged_line_aggregates(), *sums]
    by_country = masked.groupBy("customer_id", "country").agg(
        F.sum("line_count").alias("lines"), *aggs
    )
    return by_country.groupBy("customer_id").agg(most_frequent_country(), *aggs)


def _value_counts_at_cutoffs(lines: DataFrame, splits: Sequence[Periods]) -> DataFrame:
    """Compute each customer's `value_counts` at every split's cutoff, as structs `split_0`, `split_1` and so on."""
    sales = filter_sales(lines).where(
        invoiced_on_or_before(max(split.cutoff for split in splits))
    )
    grouped = unpivot_invoices_and_products(sales, "invoice_date").groupBy(
        "customer_id", "is_invoice", "value"
    )
    first_seen = grouped.agg(F.min("invoice_date").alias("invoice_date"))
    counts = (
        struct(*value_counts(invoiced_on_or_before(split.cutoff))) for split in splits
    )
    return first_seen.groupBy("customer_id").agg(
        *(expr.alias(f"split_{index}") for index, expr in enumerate(counts))
    )


def _interval_index(splits: Sequence[Periods]) -> Column:
    period_ends = sorted(
        {end for split in splits for end in (split.cutoff, split.label_end)}
    )
    label_started = (
        col("invoice_date") >= timestamp_ntz_literal(split.label_start)
        for split in splits
    )
    return count_true(
        [*(~invoiced_on_or_before(end) for end in period_ends), *label_started]
    )


def _snapshot_struct(split: Periods) -> Column:
    cutoff = timestamp_ntz_literal(split.cutoff)
    in_training = invoiced_on_or_before(split.cutoff)
    last_purchase = F.max(when(in_training, col("invoice_date")))
    return struct(
        cutoff.cast("date").alias("snapshot_date"),
        full_days_between(last_purchase, cutoff).alias("recency"),
        full_days_between(F.min("first_date"), last_purchase).alias("tenure"),
        count_if(col("opened") <= cutoff).alias("frequency"),
        F.sum(when(in_training, col("revenue"))).cast("double").alias("monetary"),
        (count_if(in_label_period(split)) == 0).cast("int").alias("churned"),
    )
