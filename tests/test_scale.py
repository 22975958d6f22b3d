"""Test the query plan and task properties needed to scale to large and skewed tables."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, lit, spark_partition_id

from staypower.ml.metrics import approx_curve_areas
from staypower.operators.cleaning import filter_sales
from staypower.operators.cohorts import compute_retention, with_cohort
from staypower.operators.customers import invoice_totals
from staypower.operators.features import build_labelled_profiles
from staypower.operators.joins import join_lookup
from staypower.operators.quality import Unique, run_checks
from staypower.operators.ranking import RangePartitionedOrdering
from staypower.operators.segments import quintile_segments
from staypower.queries import decisions, evaluation, exploration
from staypower.queries.inputs import read_lines
from staypower.session import broadcast_if_small
from staypower.settings import REPORTING_DATE, Periods
from tests.support import (
    assert_same_rows,
    sum_plan_metric,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 24_000


@pytest.fixture
def lopsided(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 5) AS key"
    )


def get_max_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(-1, NUM_ROWS // 6).selectExpr(
        "id AS key", "id * 2 AS found"
    )
    joined_df = join_lookup(lopsided, lookup_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key")
    )
    assert get_max_partition_fraction(joined_df) < 0.2


def test_ranking_spreads_hot_key_across_partitions(lopsided):
    ranked_df = RangePartitionedOrdering.by(
        lopsided, [asc("key"), asc("id")]
    ).numbered()
    assert get_max_partition_fraction(ranked_df.where("position > 0")) < 0.2


def test_uniqueness_check_scales_partitions_with_table_size(lopsided, monkeypatch):
    expected = collect_sorted_rows(
        run_checks({"facts": lopsided}, [Unique("facts", ["key"])])
    )
    monkeypatch.setattr("staypower.operators.quality.MAX_COUNTED_ROWS", NUM_ROWS // 20)
    results_df = run_checks(
        {"facts": lopsided.repartition(3)}, [Unique("facts", ["key"])]
    )
    assert get_physical_plan(results_df).count(", 20), REPARTITION_BY_NUM") == 2
    assert collect_sorted_rows(results_df) == expected


@pytest.mark.parametrize(
    "code", ["id", "if(key < 0, key, id)"], ids=["even", "one heavy value"]
)
def test_uniqueness_check_shuffles_each_row_once(lopsided, monkeypatch, code):
    monkeypatch.setattr("staypower.operators.quality.MAX_COUNTED_ROWS", NUM_ROWS // 20)
    results_df = run_checks(
        {"facts": lopsided.selectExpr(f"{code} AS code")}, [Unique("facts", ["code"])]
    )
    assert (
        NUM_ROWS
        <= sum_plan_metric(results_df, "Exchange", "shuffleRecordsWritten")
        < NUM_ROWS * 1.01
    )


@pytest.mark.parametrize(
    ("code", "max_heavy"),
    [
        pytest.param("id % 20000", 10, id="repeats in other partitions"),
        pytest.param("if(key < 0, key, id % 20000)", 10, id="heavy values"),
        pytest.param(
            "if(key < 0, key, id % 20000)", 1, id="too many heavy values to name"
        ),
        pytest.param("if(key < 0, NULL, id DIV 4)", 10, id="heavy nulls"),
        pytest.param(
            "if(key < 0, '', concat(id DIV 8, repeat(' ', id % 4)))",
            10,
            id="empty text and blanks",
        ),
        pytest.param("NULL", 10, id="only nulls"),
    ],
)
def test_duplicate_composite_keys_in_large_table_are_counted_exactly(
    lopsided, monkeypatch, code, max_heavy
):
    monkeypatch.setattr("staypower.operators.quality.MAX_COUNTED_ROWS", NUM_ROWS // 20)
    monkeypatch.setattr("staypower.operators.quality.MAX_HEAVY_VALUES", max_heavy)
    keys_df = lopsided.selectExpr(
        f"string({code}) AS code", "if(id % 7 = 0, NULL, id % 2) AS part"
    )
    num_duplicate_keys = sum(
        count > 1 and None not in key
        for key, count in Counter(map(tuple, keys_df.collect())).items()
    )
    tables = {"empty": keys_df.limit(0), "pairs": keys_df}
    results_df = run_checks(tables, [Unique(name, ["code", "part"]) for name in tables])
    assert collect_sorted_rows(
        results_df, "table_name", "rows_checked", "failures"
    ) == [("empty", 0, 0), ("pairs", NUM_ROWS, num_duplicate_keys)]


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_broadcast_join_is_used_only_within_row_limit(
    spark, lopsided, max_rows, broadcast
):
    joined_df = lopsided.join(broadcast_if_small(spark.range(10), max_rows), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(exploration.rule_segments(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(unit_price,0.000)" in plan
    assert "description" not in plan and "stock_code" not in plan


@pytest.mark.parametrize(
    ("job", "scans", "exchanges"),
    [
        pytest.param(
            lambda lines_df: build_labelled_profiles(lines_df, Periods()),
            2,
            4,
            id="features",
        ),
        pytest.param(
            lambda lines_df: build_labelled_profiles(
                lines_df, Periods(), leak_free=True
            ),
            2,
            4,
            id="leak-free features",
        ),
        pytest.param(
            lambda lines_df: invoice_totals(filter_sales(lines_df)),
            1,
            2,
            id="invoice totals",
        ),
        pytest.param(
            lambda lines_df: compute_retention(filter_sales(lines_df)),
            1,
            3,
            id="cohorts",
        ),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(
    spark, small_dir, job, scans, exchanges
):
    plan = get_physical_plan(job(read_lines(spark, small_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, exchanges)


def test_lookup_by_position_avoids_full_shuffle(lopsided):
    result_df = RangePartitionedOrdering.in_place(lopsided, [col("key"), col("id")]).at(
        array(lit(NUM_ROWS // 6)), ["key"]
    )
    assert (
        sum_plan_metric(result_df, "Exchange", "shuffleRecordsWritten") < NUM_ROWS / 10
    )
    assert collect_sorted_rows(result_df, "id", "running_key") == [
        (3 * (NUM_ROWS // 6 - 1), -NUM_ROWS // 6)
    ]


def test_approximate_auc_does_not_shuffle_predictions(lopsided):
    predictions_df = lopsided.selectExpr(
        "'m' AS model_name", "int(id % 2) AS churned", "id % 7 / 7 AS probability"
    )
    assert (
        sum_plan_metric(
            approx_curve_areas(predictions_df), "Exchange", "shuffleRecordsWritten"
        )
        < 100
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.best_threshold_per_plan,
        evaluation.roc_auc_by_model,
        decisions.campaign_roi_by_plan,
    ],
)
def test_grid_and_curve_queries_avoid_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plan
    ]


@pytest.mark.parametrize(
    "job", [with_cohort, lambda sales_df: quintile_segments(sales_df, REPORTING_DATE)]
)
def test_results_are_unchanged_by_task_retries(spark, small_dir, job):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")

    sales_df = filter_sales(read_lines(spark, small_dir))
    assert_same_rows(
        job(sales_df.repartition(3).mapInArrow(fail_first_attempt, sales_df.schema)),
        job(sales_df).toArrow(),
    )
