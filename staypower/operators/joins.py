"""Skew-aware joins for data where one key holds a large share of the rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit

from staypower.session import get_shuffle_partitions
from staypower.sources.tables import create_local_df

# A key is skewed if its row count exceeds both this share of an average task's rows and the minimum below.
SKEW_TASK_SHARE = 0.5
MIN_SKEWED_KEY_ROWS = 1_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Inner-join `facts` with a `lookup` of any size that has one row per `join_key`.

    Fact rows with skewed keys are never shuffled: the lookup rows for those keys, at most two per
    shuffle partition, are broadcast instead. All other rows use a regular join. Pass `key_rows`
    (key, count) to reuse precomputed row counts per key.
    """
    skewed_keys = _find_skewed_keys(
        facts.groupBy(join_key).count() if key_rows is None else key_rows, join_key
    )
    if not skewed_keys:
        return facts.join(lookup, join_key)
    is_skewed = col(join_key).isin(skewed_keys)
    broadcast_joined = facts.where(is_skewed).join(
        broadcast(lookup.where(is_skewed)), join_key
    )
    return broadcast_joined.unionByName(facts.where(~is_skewed).join(lookup, join_key))


def fill_missing_groups(totals: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Ensure `totals` has a row for each `key` in `values`, filling missing groups with zeros."""
    schema = f"{key} {totals.schema[key].dataType.simpleString()}"
    groups = create_local_df(totals.sparkSession, ([value] for value in values), schema)
    # `totals` only contains keys from `values`, so it is small enough to broadcast.
    return groups.join(broadcast(totals), key, "left").fillna(0)


def _find_skewed_keys(key_rows: DataFrame, join_key: str) -> list:
    rows_per_task = key_rows.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        key_rows.sparkSession
    )
    skewed = key_rows.where(
        col("count")
        > greatest(rows_per_task * SKEW_TASK_SHARE, lit(MIN_SKEWED_KEY_ROWS))
    )
    return [row[join_key] for row in skewed.select(join_key).dropna().collect()]
