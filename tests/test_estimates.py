"""Tests that approximate queries stay within their error bounds."""

import numpy as np
import pytest

from staypower.ml import metrics
from staypower.operators import cohorts
from staypower.queries import evaluation, exploration, marts_sql
from staypower.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc, run_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])


def assert_counts_close(approx, exact):
    keys = ["cohort_month", "month_offset"]
    approx, exact = (
        df.toPandas().set_index(keys).sort_index().active_customers
        for df in (approx, exact)
    )
    assert list(approx.index) == list(exact.index)
    assert (abs(approx - exact) <= np.maximum(0.05 * exact, 2)).all()


def assert_auc_close(approx, exact):
    approx, exact = (
        df.toPandas().set_index("model_name").sort_index() for df in (approx, exact)
    )
    assert approx[["positives", "negatives"]].equals(exact[["positives", "negatives"]])
    np.testing.assert_allclose(approx.roc_auc, exact.roc_auc, atol=0.002)
    np.testing.assert_allclose(
        approx.pr_auc, exact.pr_auc.where(exact.roc_auc.notna()), atol=0.01
    )


@PARAMETRIZE_DATASETS
def test_approx_retention_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_counts_close(
        exploration.approx_cohort_retention(spark, data_dir),
        exploration.cohort_retention(spark, data_dir),
    )


def test_approx_retention_is_within_tolerance_for_large_cohorts(spark):
    invoice_date_expr = (
        "make_timestamp_ntz(2011, 1 + pmod(hash(id), 3), 1, 0, 0, 0) AS invoice_date"
    )
    sales_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS customer_id", invoice_date_expr, "1 AS revenue"
    )
    assert_counts_close(
        cohorts.compute_retention(sales_df, approximate=True),
        cohorts.compute_retention(sales_df),
    )


@PARAMETRIZE_DATASETS
def test_approx_quintiles_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rfm_columns = ["customer_id", "recency_days", "frequency", "monetary"]
    approx_df = exploration.approx_quintile_scores(spark, data_dir)
    assert_same_rows(
        approx_df.select(rfm_columns),
        run_sql(marts_sql.CUSTOMER_SEGMENTS, data_dir).select(rfm_columns),
    )
    scored = approx_df.toPandas()
    scored["freshness"] = -scored.recency_days.fillna(np.inf)
    for metric_col, score_col in {
        "freshness": "r_score",
        "frequency": "f_score",
        "monetary": "m_score",
    }.items():
        min_pct_rank, max_pct_rank = (
            scored[metric_col].rank(method=method) / len(scored)
            for method in ("min", "max")
        )
        assert (min_pct_rank - 1 / len(scored) <= scored[score_col] / 5 + 0.01).all()
        assert (max_pct_rank >= (scored[score_col] - 1) / 5 - 0.01).all()
        assert scored.groupby(metric_col)[score_col].nunique().max() == 1
        assert scored.sort_values(metric_col)[score_col].is_monotonic_increasing


@PARAMETRIZE_DATASETS
def test_approx_auc_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_df = metrics.curve_areas(read_table(spark, data_dir, "prior_holdout"))
    assert_auc_close(evaluation.approx_model_auc(spark, data_dir), exact_df)


@pytest.mark.parametrize("churn_rate", [0.002, 0.4])
def test_auc_handles_nearly_identical_scores(spark, churn_rate):
    labelled_df = spark.range(8_000, numPartitions=4).selectExpr(
        f"int(rand(1) < {churn_rate}) AS churned"
    )
    predictions_df = labelled_df.selectExpr(
        "*", "'m' AS model_name", "0.5 + 1e-9 * (randn(9) + 2 * churned) AS probability"
    )
    exact_df = metrics.curve_areas(predictions_df)
    predictions = predictions_df.toPandas()
    assert exact_df.first().roc_auc == pytest.approx(
        pairwise_auc(predictions.churned, predictions.probability)
    )
    assert_auc_close(metrics.approx_curve_areas(predictions_df), exact_df)


@pytest.mark.parametrize(
    "query",
    [
        exploration.approx_cohort_retention,
        exploration.approx_quintile_scores,
        evaluation.approx_model_auc,
    ],
)
def test_approx_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
