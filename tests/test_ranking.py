"""Compare distributed ranking against equivalent window functions over the full table."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, ntile, row_number

from staypower.functions.chance import random_fraction
from staypower.operators.ranking import RangePartitionedOrdering, with_ntiles
from staypower.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_df_with_ties(spark, num_rows):
    rng = Random(num_rows)
    rows = [
        (
            key,
            rng.choice("ab"),
            rng.choice([None, 1, 1, rng.randrange(-5, 50)]),
            rng.randrange(100),
        )
        for key in rng.sample(range(-num_rows, num_rows), num_rows)
    ]
    return create_local_df(
        spark, rows, "key bigint, kind string, value int, amount bigint"
    ).repartition(3)


@pytest.mark.parametrize(
    ("count", "tiles"), [(1, 5), (4, 5), (5, 5), (7, 5), (503, 5), (503, 64), (9, 1)]
)
def test_with_ntiles_matches_window_ntile(spark, count, tiles):
    df = create_df_with_ties(spark, count)
    measures = {"rising": col("value"), "falling": -col("value")}
    ntile_cols = {
        name: ntile(tiles).over(Window.orderBy(measure, "key"))
        for name, measure in measures.items()
    }
    assert_same_rows(
        with_ntiles(df, measures, "key", tiles), df.withColumns(ntile_cols).toArrow()
    )


@pytest.mark.parametrize("groups", [[], ["kind"]])
def test_row_numbers_and_running_totals_match_window_functions(spark, groups):
    df = create_df_with_ties(spark, 500)
    sort_cols = [desc("value"), asc("key")]
    window = Window.partitionBy(*groups)
    expected_df = df.withColumns(
        {
            "position": row_number().over(window.orderBy(*sort_cols)).cast("bigint"),
            "running_amount": F.sum("amount").over(window.orderBy(*sort_cols)),
            "total_amount": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        RangePartitionedOrdering.by(df, sort_cols, groups)
        .numbered(["amount"])
        .select(expected_df.columns),
        expected_df.toArrow(),
    )


def test_random_order_row_numbers_match_window_function(spark):
    df = create_df_with_ties(spark, 300)
    random_key = random_fraction(1, "test", "key")
    expected_df = df.withColumn(
        "position", row_number().over(Window.partitionBy("kind").orderBy(random_key))
    )
    ranked_df = RangePartitionedOrdering.by_lot(
        df, random_key, ["key"], ["kind"]
    ).numbered()
    assert collect_sorted_rows(ranked_df, "key", "position") == collect_sorted_rows(
        expected_df, "key", "position"
    )


def test_rows_are_fetched_by_position(spark):
    positions = [lit(0), lit(1), lit(2), expr("group_size"), expr("group_size + 1")]
    assert sorted(
        row.id
        for row in RangePartitionedOrdering.by(spark.range(100), [desc("id")]).rows_at(
            positions
        )
    ) == [0, 98, 99]
