"""Per-customer product return rates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide

from staypower.functions.lines import invoiced_on_or_before, is_return, is_sale
from staypower.functions.numbers import sum_or_zero


def filter_sales_and_returns(lines: DataFrame) -> DataFrame:
    """Filter invoice lines to sales and returns."""
    return lines.where(is_sale() | is_return())


def unit_sums(condition: Column | bool = True) -> list[Column]:
    """Return the `units_sold` and `units_returned` aggregates over sales and returns matching `condition`."""
    quantity = col("quantity")
    return [
        sum_or_zero(quantity, (quantity > 0) & condition).alias("units_sold"),
        (-sum_or_zero(quantity, (quantity < 0) & condition)).alias("units_returned"),
    ]


def return_rate(
    sold_col: str = "units_sold", returned_col: str = "units_returned"
) -> Column:
    """Compute units returned as a fraction of units sold plus units returned."""
    return try_divide(returned_col, col(sold_col) + col(returned_col))


def return_rates(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute unit totals and return rate for each customer with a sale. Supports batch and streaming input.

    By default all lines are included, even undated ones. With `as_of`, only lines dated up to then are
    included, which prevents the label period from leaking into model features.
    """
    filtered = filter_sales_and_returns(
        lines if as_of is None else lines.where(invoiced_on_or_before(as_of))
    )
    return _with_buyer_rates(filtered.groupBy("customer_id").agg(*unit_sums()))


def compare_return_rate_leakage(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each customer's return rate as of `cutoff` and their `all_history_rate` in a single pass."""
    all_history = struct(*unit_sums()).alias("ever")
    rates = _with_buyer_rates(
        filter_sales_and_returns(lines)
        .groupBy("customer_id")
        .agg(*unit_sums(invoiced_on_or_before(cutoff)), all_history)
    )
    return rates.withColumn(
        "all_history_rate", return_rate("ever.units_sold", "ever.units_returned")
    ).drop("ever")


def _with_buyer_rates(unit_totals: DataFrame) -> DataFrame:
    return unit_totals.where(col("units_sold") > 0).withColumn(
        "return_rate", return_rate()
    )
