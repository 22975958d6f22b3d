"""Column expressions for null-safe arithmetic, binning and number formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_number,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# Decimal type for monetary totals over any number of invoice lines.
MONEY_TOTAL_TYPE = "decimal(38,3)"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 instead of null if there are no values."""
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def unit_interval_bin(share: Column, num_bins: int) -> Column:
    """Assign `share` to one of `num_bins` equal-width bins over [0, 1], clamping to the first and last bins."""
    return least(greatest(floor(share * num_bins), lit(0)), lit(num_bins - 1)).cast(
        "int"
    )


def as_pounds(amount: Column) -> Column:
    """Format as whole pounds with thousands separators, e.g. £12,345. Uses half-even rounding."""
    return concat(lit("£"), format_number(amount, 0))


def as_percent(share: Column) -> Column:
    """Format as a percentage with one decimal place, e.g. 7.0%. Uses half-even rounding."""
    return concat(format_number(share * 100, 1), lit("%"))
