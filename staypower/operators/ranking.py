"""Exact global ranks, running totals and ntiles without a single-partition sort.

Rows are partitioned into *ranges* by sort order. Each range is sorted independently, and a table with one
row per range supplies the offsets from preceding ranges. Sort orders end in a unique key, so a value shared
by a third of the rows is still spread over many ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from staypower.functions.chance import random_bits
from staypower.functions.numbers import count_true
from staypower.session import materialize, get_shuffle_partitions
from staypower.settings import SEED

_RANGE_ID = "_slice"
_ROWS = "_rows"

# Sampled bounds produce uneven ranges, so use many more ranges than tasks, up to a limit.
_BOUNDS_PER_TASK, _MAX_BOUND_BITS = 8, 16


@dataclass(frozen=True)
class RangePartitionedOrdering:
    """A range-partitioned ordering of each group's rows. The order must have no ties, and group columns no nulls."""

    sliced: DataFrame
    order: Sequence[Column]
    groups: Sequence[str]

    @classmethod
    def by(
        cls, df: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()
    ) -> Self:
        """Partition by an arbitrary sort order, using range bounds sampled by Spark."""
        # Bounds are resampled on every execution, so materialize the ranges before they are read twice.
        partitioned = df.repartitionByRange(*groups, *order)
        return cls(
            materialize(partitioned.withColumn(_RANGE_ID, spark_partition_id())),
            order,
            groups,
        )

    @classmethod
    def in_place(
        cls, df: DataFrame, keys: Sequence[Column], groups: Sequence[str] = ()
    ) -> Self:
        """Order by ascending numeric `keys`, using fixed bounds so ranges can be counted without shuffling the rows.

        Suited to `at`. `df` is scanned three times, so it should be materialized.
        """
        sort_key = struct(
            *groups, *(key.alias(f"key_{index}") for index, key in enumerate(keys))
        )
        bits = min(
            (_BOUNDS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length(),
            _MAX_BOUND_BITS,
        )
        sample = (
            df.select(sort_key.alias("place"))
            .orderBy(random_bits(SEED, "bounds", "place"))
            .limit(2**bits - 1)
        )
        bounds_json = sample.agg(to_json(sort_array(collect_list("place")))).first()[0]
        bounds = from_json(
            lit(bounds_json), f"array<{sample.schema['place'].dataType.simpleString()}>"
        )
        return cls(
            with_bucket_index(df, _RANGE_ID, sort_key, bounds, bits), keys, groups
        )

    @classmethod
    def by_lot(
        cls,
        df: DataFrame,
        random_value: Column,
        keys: Sequence[str],
        groups: Sequence[str] = (),
    ) -> Self:
        """Order by a deterministic `random_value`, uniform from 0 to 1, which gives even ranges without sampling."""
        range_id = floor(random_value * get_shuffle_partitions(df.sparkSession)).cast(
            "int"
        )
        return cls(
            df.withColumn(_RANGE_ID, range_id), [random_value, *map(col, keys)], groups
        )

    def numbered(self, sum_cols: Sequence[str] = ()) -> DataFrame:
        """Add each row's 1-based `position` in its group, plus `running_<name>` and `total_<name>` for `sum_cols`."""
        offsets = _repartition_by_range_id(self._carries(sum_cols)).hint("shuffle_hash")
        return self._accumulate(
            _repartition_by_range_id(self.sliced).join(
                offsets, [*self.groups, _RANGE_ID]
            ),
            sum_cols,
        )

    def at(self, positions: Column, sum_cols: Sequence[str] = ()) -> DataFrame:
        """Return the rows of `numbered` at `positions` in each group, sorting only the ranges that contain them.

        Intended for a small number of positions and groups. `positions` is an array that may reference
        `group_size`. Out-of-bounds positions yield no row.
        """
        positions_in_range = F.filter(
            "wanted",
            lambda position: (position - col(_offset_column_name(_ROWS))).between(
                1, col(_ROWS)
            ),
        )
        ranges = self._carries(sum_cols).withColumn("wanted", positions)
        matching_ranges = ranges.withColumn("wanted", positions_in_range).where(
            size("wanted") > 0
        )
        rows = self._accumulate(
            self.sliced.join(broadcast(matching_ranges), [*self.groups, _RANGE_ID]),
            sum_cols,
        )
        return rows.where(expr("array_contains(wanted, position)")).drop("wanted")

    def rows_at(self, positions: Sequence[Column]) -> list[Row]:
        """Collect the rows selected by `at`, with only their original columns."""
        return (
            self.at(array(*positions))
            .select(self.sliced.drop(_RANGE_ID).columns)
            .collect()
        )

    def _accumulate(
        self, with_offsets: DataFrame, sum_cols: Sequence[str]
    ) -> DataFrame:
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            f"running_{name}": col(_offset_column_name(name))
            + F.sum(name).over(running_window)
            for name in sum_cols
        }
        position = col(_offset_column_name(_ROWS)) + row_number().over(self._in_slice())
        numbered = with_offsets.withColumns({"position": position, **running_totals})
        return numbered.drop(
            _RANGE_ID,
            _ROWS,
            "group_size",
            *map(_offset_column_name, [_ROWS, *sum_cols]),
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, _RANGE_ID).orderBy(*self.order)

    def _carries(self, sum_cols: Sequence[str]) -> DataFrame:
        """Return one row per group and range, with its offsets (totals of preceding ranges) and the group totals."""
        group_window = Window.partitionBy(*self.groups)
        preceding_window = group_window.orderBy(_RANGE_ID).rowsBetween(
            Window.unboundedPreceding, -1
        )
        range_totals = self.sliced.groupBy(*self.groups, _RANGE_ID).agg(
            count("*").alias(_ROWS), *(F.sum(name).alias(name) for name in sum_cols)
        )
        return range_totals.select(
            *self.groups,
            _RANGE_ID,
            _ROWS,
            F.sum(_ROWS).over(group_window).alias("group_size"),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    _offset_column_name(name)
                )
                for name in (_ROWS, *sum_cols)
            ),
        )


def with_bucket_index(
    df: DataFrame, name: str, value: Column, bounds: Column, bits: int
) -> DataFrame:
    """Add column `name` with the number of `bounds` less than `value`, found by binary search.

    `bounds` must be sorted and have fewer than `2**bits` elements.
    """
    df = df.withColumns({"_sought": value, name: lit(0)})
    bucket_index = col(name)
    for step in (2**bit for bit in reversed(range(bits))):
        exceeds_bound = get(bounds, bucket_index + step - 1) < col("_sought")
        df = df.withColumn(name, bucket_index + when(exceeds_bound, step).otherwise(0))
    # The explode is an optimizer barrier: later filters or joins can't make Catalyst inline the steps into each other.
    return df.drop("_sought").withColumn(name, explode(array(bucket_index)))


def at_or_after(
    value: Column, key: Column, boundary_value: object, boundary_key: object
) -> Column:
    """Check whether a row sorts at or after a boundary row, by ascending `value` (nulls first) and then `key`."""
    if boundary_value is None:
        return value.isNotNull() | (key >= boundary_key)
    return value.isNotNull() & (
        (value > boundary_value) | ((value == boundary_value) & (key >= boundary_key))
    )


def top_ranked(
    df: DataFrame, order: Sequence[Column], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first `top_n` rows by `order`, with a 1-based rank in the leading column `rank_col`."""
    top = df.orderBy(*order).limit(top_n)
    return top.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def with_ntiles(
    df: DataFrame, metrics: Mapping[str, Column], key: str, num_tiles: int
) -> DataFrame:
    """Add a global SQL NTILE column for each numeric expression in `metrics`, under its given name.

    Each metric is sorted ascending with nulls first, with ties broken by the unique `key`. Only ranges containing
    a tile's first row are shuffled; all rows are then assigned a tile by comparison with those boundary rows.
    """
    df = materialize(df)
    unpivoted = df.select(
        posexplode(array(*metrics.values())).alias("measure", "value"),
        col(key).alias("key"),
    )
    tile_size = expr(f"group_size DIV {num_tiles}")
    remainder = col("group_size") % num_tiles
    starts = [
        tile * tile_size + least(lit(tile), remainder) + 1
        for tile in range(1, num_tiles)
    ]
    boundaries = (
        RangePartitionedOrdering.in_place(
            unpivoted, [col("value"), col("key")], ["measure"]
        ).rows_at(starts)
        if starts
        else []
    )

    def assign_tile(index: int, value: Column) -> Column:
        metric_boundaries = (row for row in boundaries if row.measure == index)
        return 1 + count_true(
            at_or_after(value, col(key), row.value, row.key)
            for row in metric_boundaries
        )

    return df.withColumns(
        {
            name: assign_tile(index, value)
            for index, (name, value) in enumerate(metrics.items())
        }
    )


def _offset_column_name(name: str) -> str:
    return f"_before_{name}"


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # Hash partitioning on so few range IDs would give some tasks several ranges and others none.
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_ID)
