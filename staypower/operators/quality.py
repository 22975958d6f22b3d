"""Declarative data quality checks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    rand,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from staypower.operators.joins import SKEW_TASK_SHARE
from staypower.session import get_shuffle_partitions
from staypower.settings import SEED

# Partial aggregation barely reduces near-unique values, so a task holds about as many groups as it reads rows.
MAX_COUNTED_ROWS = 1_000_000

# Skewed values are inlined in the query plan. At or above this limit, all values are treated as skewed instead.
MAX_HEAVY_VALUES = 1_000

# Fraction of rows sampled to detect skewed values. Sampling only affects partitioning; all rows are counted.
_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class NotNull:
    """Reports one failure per row with a null in any of the columns."""

    table: str
    columns: Sequence[str]
    name = "not_null"

    def failures(self, df: DataFrame) -> Column:
        return count_if(
            reduce(lambda a, b: a | b, (df[name].isNull() for name in self.columns))
        )


@dataclass(frozen=True)
class Unique:
    """Reports one failure per duplicated combination of column values. Rows with a null in the columns are ignored."""

    table: str
    columns: Sequence[str]
    name = "unique"

    def failures(self, df: DataFrame) -> Column:
        values = df.select(*self.columns)
        row_count, estimated_counts = _estimate_value_counts(values)
        counts = _count_values(values.dropna(), row_count, estimated_counts)
        return counts.agg(count_if(col("_rows") > 1)).scalar()


Check = NotNull | Unique


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, passed or failed. All null checks on a table share a single pass."""
    table_names = dict.fromkeys(check.table for check in checks)
    results = [
        _check_table(tables[name], [check for check in checks if check.table == name])
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def _check_table(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    results = [
        struct(
            lit(check.table).alias("table_name"),
            lit(",".join(check.columns)).alias("column_name"),
            lit(check.name).alias("check_name"),
            F.count("*").alias("rows_checked"),
            check.failures(df).alias("failures"),
        )
        for check in checks
    ]
    return df.agg(array(*results).alias("entries")).select(inline("entries"))


def _estimate_value_counts(values: DataFrame) -> tuple[int, dict[int, float]]:
    """Estimate the total row count and the counts of the most frequent values, keyed by hash."""
    sampled_hash = when(rand(SEED) < _SAMPLE_FRACTION, xxhash64(*values.columns))
    counts = values.groupBy(sampled_hash.alias("drawn")).count().where(col("count") > 1)
    # The largest group holds the unsampled rows and has a null hash.
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HEAVY_VALUES + 1))
    estimated_counts = {
        hashed: count / _SAMPLE_FRACTION
        for hashed, count in top_counts.items()
        if hashed is not None
    }
    return sum(top_counts.values()), estimated_counts


def _count_values(
    values: DataFrame, row_count: int, estimated_counts: Mapping[int, float]
) -> DataFrame:
    """Count `_rows` per distinct value in tasks of bounded size. Values that occur only once may be omitted."""
    columns = values.columns
    count = F.count("*").alias("_rows")
    if row_count <= MAX_COUNTED_ROWS:
        return values.groupBy(columns).agg(count)
    num_partitions = max(
        math.ceil(row_count / MAX_COUNTED_ROWS),
        get_shuffle_partitions(values.sparkSession),
    )
    skewed_hashes = [
        hashed
        for hashed, size in estimated_counts.items()
        if size > SKEW_TASK_SHARE * row_count / num_partitions
    ]
    if not skewed_hashes:
        return values.repartition(num_partitions, *columns).groupBy(columns).agg(count)
    # Salt skewed values with their input partition ID so that their rows don't all go to one task.
    is_skewed = (
        xxhash64(*columns).isin(skewed_hashes)
        if len(skewed_hashes) < MAX_HEAVY_VALUES
        else lit(True)
    )
    salted = values.withColumn("_source", when(is_skewed, spark_partition_id()))
    partial_counts = (
        salted.repartition(num_partitions, *columns, "_source")
        .groupBy(*columns, "_source")
        .agg(count)
    )
    # Counts of unsalted values are already final, so those that occur once can skip the second shuffle.
    candidates = partial_counts.where(col("_source").isNotNull() | (col("_rows") > 1))
    return (
        candidates.repartition(num_partitions, *columns)
        .groupBy(columns)
        .agg(F.sum("_rows").alias("_rows"))
    )
