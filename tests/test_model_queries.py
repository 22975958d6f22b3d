"""Tests for queries that train full-size models, checking holdout performance and output invariants."""

from datetime import date

import numpy as np
import pytest

from staypower.plans.backtest import backtest_model
from staypower.queries import features_sql, modelling, streams
from staypower.queries.inputs import read_lines
from staypower.settings import Training
from tests.support import FEATURES, assert_same_rows, pairwise_auc, read_pandas, run_sql

AUC_TOLERANCE = 0.03


@pytest.fixture(scope="module")
def features(medium_dir):
    return read_pandas(medium_dir, "prior_features").set_index("customer_id")


def assert_valid_scores(scored):
    assert scored.churn_probability.between(0, 1).all()
    np.testing.assert_allclose(
        scored.revenue_at_risk, scored.monetary * scored.churn_probability
    )


def assert_auc_meets_recency_baseline(labels, probabilities, recency):
    assert (
        pairwise_auc(labels, probabilities)
        >= pairwise_auc(labels, recency) - AUC_TOLERANCE
    )


def assert_measures_match_sql(scored, data_dir):
    columns = ["customer_id", "recency", "frequency", "monetary", "churned"]
    expected = run_sql(features_sql.CUSTOMER_FEATURES, data_dir).to_pandas()
    np.testing.assert_allclose(
        scored[columns].sort_values("customer_id"),
        expected[columns].sort_values("customer_id"),
    )


def test_trained_model_scores_every_customer(spark, medium_dir, features):
    scored = (
        modelling.train_churn_model(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    assert sorted(scored.index) == sorted(features.index)
    assert_valid_scores(scored)
    test_set = scored[scored.data_split == "test"]
    assert abs(len(test_set) - len(scored) / 5) <= 1
    assert_auc_meets_recency_baseline(
        test_set.churned, test_set.churn_probability, features.recency[test_set.index]
    )


def test_model_comparison_matches_holdout_scores(spark, medium_dir, features):
    scores = (
        modelling.holdout_model_scores(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    comparison_rows = modelling.compare_churn_models(spark, medium_dir).collect()
    assert sorted(row.model_name for row in comparison_rows) == ["forest", "logistic"]
    for row in comparison_rows:
        model_scores = scores[scores.model_name == row.model_name]
        assert sorted(model_scores.index) == sorted(set(scores.index))
        confusion_counts = list(
            np.bincount(2 * model_scores.churned + model_scores.predicted)
        )
        assert [
            row.true_neg,
            row.false_pos,
            row.false_neg,
            row.true_pos,
        ] == confusion_counts
        assert row.roc_auc == pytest.approx(
            pairwise_auc(model_scores.churned, model_scores.probability)
        )
        assert row.recency_auc == pytest.approx(
            pairwise_auc(model_scores.churned, features.recency[model_scores.index])
        )
        assert row.roc_auc >= row.recency_auc - AUC_TOLERANCE


@pytest.mark.parametrize(
    ("query", "balanced"),
    [
        (modelling.cross_validate_models, True),
        (modelling.cross_validate_without_leakage, False),
    ],
)
def test_cross_validation(spark, medium_dir, features, query, balanced):
    active_count, churned_count = np.bincount(features.churned)
    expected_totals = (
        [active_count - round(active_count / 5)] * 2
        if balanced
        else [churned_count, active_count]
    )
    results = query(spark, medium_dir).toPandas()
    assert set(results.model_name) == {"forest", "logistic"}
    for _, folds in results.groupby("model_name"):
        assert sorted(folds.fold_no) == [0, 1, 2, 3, 4]
        assert [folds.positives.sum(), folds.negatives.sum()] == expected_totals
        assert np.ptp(folds.positives) <= 1 and np.ptp(folds.negatives) <= 1
        np.testing.assert_allclose(folds.mean_auc, folds.roc_auc.mean())
        np.testing.assert_allclose(folds.std_auc, folds.roc_auc.std(ddof=0))
        assert (
            folds.roc_auc.mean()
            >= pairwise_auc(features.churned, features.recency) - AUC_TOLERANCE
        )


def test_base_value_plus_contributions_equals_probability(spark, medium_dir):
    attributions = modelling.churn_attributions(spark, medium_dir).toPandas()
    by_customer = attributions.groupby("customer_id")
    assert (
        attributions.base_value.nunique() == 1
        and (by_customer.feature_name.nunique() == len(FEATURES)).all()
    )
    reconstructed_probabilities = (
        by_customer.base_value.max() + by_customer.contribution.sum()
    )
    np.testing.assert_allclose(
        reconstructed_probabilities, by_customer.probability.max(), atol=1e-9
    )
    recency = attributions[attributions.feature_name == "recency"]
    assert recency.feature_value.corr(recency.contribution) > 0


def test_recency_and_frequency_outrank_country_features(spark, medium_dir):
    ranks = (
        modelling.rank_churn_drivers(spark, medium_dir)
        .toPandas()
        .set_index("feature_name")
        .importance_rank
    )
    assert sorted(ranks) == list(range(1, len(FEATURES) + 1))
    assert ranks[["recency", "frequency"]].max() <= min(
        5, ranks.filter(like="country_").min()
    )


def test_target_list_ranks_all_customers(spark, medium_dir):
    targets = modelling.invoices_to_target_list(spark, medium_dir).toPandas()
    assert_measures_match_sql(targets, medium_dir)
    assert_valid_scores(targets)
    sorted_targets = targets.sort_values(
        ["revenue_at_risk", "customer_id"], ascending=[False, True]
    )
    assert list(sorted_targets.target_rank) == list(range(1, len(targets) + 1))
    assert targets.high_risk.equals(targets.churn_probability > 0.7)
    test_set = targets[targets.data_split == "test"]
    assert_auc_meets_recency_baseline(
        test_set.churned, test_set.churn_probability, test_set.recency
    )


def test_prior_year_model_ranks_current_customers(spark, medium_dir):
    scored = modelling.score_with_saved_model(spark, medium_dir).toPandas()
    assert_measures_match_sql(scored, medium_dir)
    assert_valid_scores(scored)
    assert_auc_meets_recency_baseline(
        scored.churned, scored.churn_probability, scored.recency
    )


def test_current_risk_rises_with_recency_and_falls_with_frequency(spark, medium_dir):
    scored_df = modelling.score_current_customers(spark, medium_dir)
    assert_same_rows(
        scored_df.select(scored_df.columns[:4]),
        run_sql(features_sql.METRICS_AT_YEAR_END, medium_dir),
    )
    scored = scored_df.toPandas()
    assert_valid_scores(scored)
    correlation = scored.rank().corr().churn_probability
    assert correlation.recency > 0.2 and correlation.frequency < -0.2


def test_streaming_risk_falls_with_frequency(spark, medium_dir):
    scored = streams.stream_rescore_customers(spark, medium_dir).toPandas()
    assert_valid_scores(scored)
    assert (
        scored.customer_id.is_unique
        and scored.rank().corr().churn_probability.frequency < 0
    )


def test_long_inactivity_scenarios_have_higher_churn_risk(spark, medium_dir):
    scored = modelling.score_what_if_scenarios(spark, medium_dir).toPandas()
    assert sorted(scored.scenario_id) == sorted(
        read_pandas(medium_dir, "scenarios").scenario_id
    )
    assert_valid_scores(scored)
    assert (
        scored.churn_probability[scored.recency > 180].mean()
        > scored.churn_probability[scored.recency <= 60].mean()
    )


def test_csv_round_trip_preserves_features_and_scores(spark, medium_dir):
    scored_df = modelling.raw_files_to_dashboard(spark, medium_dir)
    expected = run_sql(features_sql.EXPORT_FEATURES, medium_dir)
    assert_same_rows(scored_df.select(expected.column_names), expected)
    assert_valid_scores(scored_df.toPandas())


def test_backtest_scores_and_logs_metrics_for_each_snapshot(spark, medium_dir, caplog):
    with caplog.at_level("INFO", "staypower"):
        scores_df = modelling.backtest_churn_model(spark, medium_dir)
    measures_df = scores_df.drop("churn_probability", "revenue_at_risk")
    expected = run_sql(
        f"FROM ({features_sql.SNAPSHOT_FEATURES}) WHERE snapshot_date >= '2011-06-30'",
        medium_dir,
    )
    assert_same_rows(measures_df, expected.select(measures_df.columns))

    logged_rows = (line.split() for line in caplog.messages[-1].splitlines()[2:])
    for (snapshot_date, snapshot), (logged_date, *logged_metrics) in zip(
        scores_df.toPandas().groupby("snapshot_date"), logged_rows, strict=True
    ):
        assert_valid_scores(snapshot)
        aucs = [
            pairwise_auc(snapshot.churned, scores)
            for scores in (snapshot.churn_probability, snapshot.recency)
        ]
        revenue_totals = [
            snapshot.revenue_at_risk.sum(),
            snapshot.monetary[snapshot.churned == 1].sum(),
        ]
        assert logged_date == str(snapshot_date) and aucs[0] > 0.62
        assert list(map(float, logged_metrics)) == pytest.approx(
            [len(snapshot), *revenue_totals, *aucs], rel=1e-5
        )


def test_backtest_scores_ignore_future_and_undated_lines(spark, small_dir, tmp_path):
    def run_backtest(lines_df, run_name):
        scores_df = backtest_model(
            lines_df,
            [date(2011, 8, 31)],
            f"{tmp_path}/{run_name}",
            Training(trees=8, max_depth=4),
        )
        return scores_df.drop("churned")

    lines_df = read_lines(spark, small_dir)
    history_df = lines_df.where("invoice_date <= TIMESTAMP_NTZ '2011-08-31'")
    assert_same_rows(
        run_backtest(lines_df, "all"), run_backtest(history_df, "known").toArrow()
    )
    with pytest.raises(ValueError, match="2011-08-30"):
        backtest_model(lines_df, [date(2011, 8, 30)], str(tmp_path))
