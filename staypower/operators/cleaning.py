"""Filter invoice lines to sales and returns. Duplicate lines are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from staypower.functions.lines import is_return, is_sale, line_value
from staypower.functions.numbers import MONEY_TOTAL_TYPE
from staypower.operators.joins import fill_missing_groups

OUTCOMES = ("no_quantity", "no_customer", "return", "no_price", "sale")


def filter_sales(lines: DataFrame) -> DataFrame:
    """Filter batch or streaming invoice lines to sales and add their exact `revenue`."""
    return lines.where(is_sale()).withColumn("revenue", line_value())


def filter_returns(lines: DataFrame) -> DataFrame:
    """Filter batch or streaming invoice lines to returns and add `return_value` (units returned times price)."""
    return lines.where(is_return()).withColumn("return_value", -line_value())


def reconcile(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and value by cleaning outcome. The line counts sum to the input row count."""
    outcome = (
        when(is_sale(), "sale")
        .when(is_return(), "return")
        .when(coalesce("quantity", lit(0)) == 0, "no_quantity")
        .when(col("customer_id").isNull(), "no_customer")
        .otherwise("no_price")
    )
    totals = lines.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).cast(MONEY_TOTAL_TYPE).alias("line_value"),
    )
    return fill_missing_groups(totals, "outcome", OUTCOMES)
