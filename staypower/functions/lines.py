"""Filter predicates and value expressions for invoice lines."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from staypower.functions.dates import timestamp_ntz_literal
from staypower.settings import Periods

# Defined as SQL so published views can reuse the same predicate.
SALE_CONDITION = "quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL"


def is_sale() -> Column:
    """Match lines with a positive quantity and unit price and a non-null customer ID."""
    return expr(SALE_CONDITION)


def is_return() -> Column:
    """Match lines with a negative quantity and a non-null customer ID, regardless of price."""
    return expr("quantity < 0 AND customer_id IS NOT NULL")


def line_value() -> Column:
    """Return the exact, signed product of quantity and unit price."""
    return col("quantity") * col("unit_price")


def invoiced_on_or_before(cutoff: datetime) -> Column:
    """Match lines invoiced at or before `cutoff`. Null invoice dates never match."""
    return col("invoice_date") <= timestamp_ntz_literal(cutoff)


def in_label_period(periods: Periods) -> Column:
    """Match lines invoiced within the churn label period."""
    return col("invoice_date").between(
        timestamp_ntz_literal(periods.label_start),
        timestamp_ntz_literal(periods.label_end),
    )
