"""Date arithmetic on timestamp_ntz columns. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, datediff, expr, extract, floor, lit, lpad


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a timestamp_ntz literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour days from `start` to `end`, e.g. 0 from 10:00 to the next midnight."""
    return extract(lit("DAY"), end - start).cast("bigint")


def calendar_days_between(start: Column, end: date) -> Column:
    """Count calendar days from `start` to `end`, e.g. 1 from 10:00 to the next midnight."""
    return datediff(lit(end.isoformat()).cast("date"), start.cast("date"))


def month_index(timestamp: Column) -> Column:
    """Return months since year 0. The difference of two indices is in calendar months, ignoring the day."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(index: Column) -> Column:
    """Format a `month_index` as yyyy-MM."""
    year, month = floor(index / 12), index % 12 + 1
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def season(month: Column) -> Column:
    """Map a month to its season: 0 for winter (December to February), 1 for spring, 2 for summer, 3 for autumn."""
    return floor(month % 12 / 3).cast("int")
