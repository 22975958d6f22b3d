"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct, try_divide


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null statistics, computed in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(df[position - 1])).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    profile = df.agg(array(*column_stats).alias("entries")).select(inline("entries"))
    return profile.withColumn("null_share", try_divide("null_count", "row_count"))
