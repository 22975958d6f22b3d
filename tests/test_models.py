"""Tests for classifiers, feature attribution and model persistence, using small forests."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from staypower.ml import attribution, experiments
from staypower.ml.classifiers import Forest, Logistic, fit_classifiers
from staypower.ml.model import ChurnModel
from staypower.ml.scaling import FeatureScale, Scaler
from staypower.ml.splitting import get_class_sizes
from staypower.ml.training_set import TrainingSet
from staypower.operators.countries import CountryGroups
from staypower.plans.feature_table import FeatureTable, build_features
from staypower.plans.training import train_model
from staypower.queries.inputs import read_features
from staypower.queries.modelling import fit_logistic_model
from staypower.settings import Training
from staypower.sources.tables import create_local_df
from tests.support import (
    FEATURES,
    assert_same_rows,
    executed_plans,
    make_invoice_line,
    create_invoice_lines_df,
    create_points_df,
    read_pandas,
    collect_sorted_rows,
    standardize_features,
)

FAST_TRAINING = Training(trees=8, max_depth=4, max_iterations=5, folds=3)


@pytest.fixture(scope="module")
def holdout(spark, odd_dir):
    return experiments.Holdout.prepare(read_features(spark, odd_dir), FAST_TRAINING)


def fit_logistic_newton(points, labels, inverse_penalty):
    design_matrix = np.column_stack([points, np.ones(len(points))])
    weights = inverse_penalty * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * points.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = penalty @ coefficients + design_matrix.T @ (weights * (p - labels))
        coefficients -= np.linalg.solve(
            penalty + (design_matrix.T * weights * p * (1 - p)) @ design_matrix,
            gradient,
        )
    return coefficients


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_logistic_fit_converges_to_reference_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = read_pandas(data_dir, "prior_features")
    odds_ratios = np.exp(
        fit_logistic_newton(
            standardize_features(features), features.churned.to_numpy(), 0.1
        )
    )
    expected = dict(zip([*FEATURES, "intercept"], odds_ratios, strict=True))
    assert dict(fit_logistic_model(spark, data_dir).collect()) == pytest.approx(
        expected, rel=2e-4
    )


def test_odds_ratios_are_empty_for_single_class(spark, odd_dir):
    assert experiments.odds_ratios(
        read_features(spark, odd_dir).where("churned = 1")
    ).isEmpty()


def test_forest_matches_spark_gini_classifier(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(400) % 2
    points_df = create_points_df(
        spark, rng.normal(size=(400, 4)) + 2 * labels[:, None], labels
    )
    training_set = TrainingSet.of(points_df, get_class_sizes(points_df))
    gini_model = RandomForestClassifier(
        numTrees=10, maxDepth=1, weightCol="weight", seed=FAST_TRAINING.seed
    ).fit(training_set.examples())
    expected = [
        row.probability[1]
        for row in gini_model.transform(training_set.examples()).collect()
    ]
    forest = Forest.fit(training_set, Training(trees=10, max_depth=1))
    assert [
        row.probability
        for row in forest.with_probability(training_set.points).collect()
    ] == pytest.approx(expected)


def test_holdout_customers_are_excluded_from_training(holdout):
    train_points = holdout.training_set.points.toPandas()
    holdout_ids = set(holdout.held_out.toPandas().customer_id)
    assert holdout_ids and not holdout_ids & {
        *train_points.customer_id,
        *train_points.neighbor_id,
    }


def test_scaler_can_fit_on_train_split_only(spark, odd_dir):
    experiment = experiments.Holdout.prepare(
        read_features(spark, odd_dir), Training(scale_on_train_only=True)
    )
    train_set = experiment.customers.where("data_split = 'train'").toPandas()
    assert experiment.scaler.scales[0].mean_value == pytest.approx(
        train_set.recency.mean()
    )


def test_forest_is_independent_of_partitioning(holdout):
    repartitioned_set = TrainingSet.of(
        holdout.training_set.points.repartition(5), holdout.training_set.sizes
    )
    first_df, second_df = (
        holdout.predict({"forest": Forest.fit(training_set, FAST_TRAINING)})
        for training_set in (holdout.training_set, repartitioned_set)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_training_set_precomputes_sort_keys(spark):
    points_df = create_points_df(
        spark, [[0.9, -1.0], [0.2, 1.0], [-0.1, 2.0], [0.4, 0.1]]
    )
    with executed_plans(spark) as plans:
        training_set = TrainingSet.of(points_df, {0: 0, 1: 4})
    sort_lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "ASC NULLS FIRST" in line
    ]
    assert sort_lines and not any("transform(" in line for line in sort_lines)
    assert [row.customer_id for row in training_set.points.collect()] == [2, 0, 3, 1]


def test_model_save_and_load_preserves_scores(spark, holdout, tmp_path):
    model = holdout.fit_model(CountryGroups.of(holdout.customers))
    for _ in range(2):
        model.save(spark, str(tmp_path))
    loaded = ChurnModel.load(spark, str(tmp_path))
    assert (loaded.scaler, loaded.countries) == (model.scaler, model.countries)
    assert_same_rows(
        loaded.score(holdout.customers), model.score(holdout.customers).toArrow()
    )


def test_model_trained_from_feature_table_alone_preserves_country_names(
    spark, tmp_path
):
    country_names = ["EIRE", "USA", "Côte d'Ivoire", "France", "france"]
    sales = [
        make_invoice_line(customer_id, country=country_names[customer_id % 5])
        for customer_id in range(20)
    ]
    build_features(
        create_invoice_lines_df(
            spark,
            sales
            + [
                make_invoice_line(customer_id, "2011-11-01") for customer_id in range(8)
            ],
        ),
        str(tmp_path),
    )
    train_model(FeatureTable.read(spark, f"{tmp_path}/features"), FAST_TRAINING).save(
        spark, f"{tmp_path}/model"
    )

    countries = ChurnModel.load(spark, f"{tmp_path}/model").countries
    encoded_df = countries.encode(
        create_local_df(
            spark,
            zip(country_names, country_names, strict=True),
            "home string, country string",
        )
    )
    assert collect_sorted_rows(encoded_df, "home", countries.decode()) == [
        (name, name) for name in sorted(country_names)
    ]


def test_infers_country_names_from_third_party_table_columns(spark):
    third_party_df = create_local_df(
        spark,
        [],
        "country_EIRE int, `country_United Kingdom` int, country_new_zealand int",
    )
    assert list(CountryGroups.of(third_party_df).columns) == [
        "EIRE",
        "United Kingdom",
        "New Zealand",
    ]


def test_models_can_score_after_session_uses_observations(spark, odd_dir):
    # A session that has used an Observation can't be serialized to tasks, and MLlib classifiers reference their session.
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    experiment = experiments.Holdout.prepare(
        read_features(session, odd_dir), FAST_TRAINING
    )
    assert (
        experiment.predict(
            fit_classifiers(experiment.training_set, FAST_TRAINING)
        ).count()
        == 2 * experiment.held_out.count()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_probability_equals_label(spark, odd_dir, label):
    experiment = experiments.Holdout.prepare(
        read_features(spark, odd_dir).where(col("churned") == label), FAST_TRAINING
    )
    assert {
        row.probability
        for row in experiment.predict(
            fit_classifiers(experiment.training_set, FAST_TRAINING)
        ).collect()
    } == {label}


def test_folds_without_customers_are_reported_as_empty(spark, odd_dir):
    two_customers_df = read_features(spark, odd_dir).where("customer_id < 2")
    folds = experiments.cross_validate_within_folds(
        two_customers_df, FAST_TRAINING
    ).toPandas()
    assert len(folds) == 2 * FAST_TRAINING.folds and folds.roc_auc.isna().all()
    assert sorted(folds.positives + folds.negatives) == [0, 0, 1, 1, 1, 1]


def test_empty_training_set_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no customers"):
        Forest.fit(
            experiments.Holdout.prepare(read_features(spark, empty_dir)).training_set
        )


def test_sampled_contributions_average_to_exact_shapley_values(spark):
    model = Logistic([3.0, -2.0, 1.5, 0.0], 0.5)
    customer_point = np.array([1.0, -1.0, 0.5, 9.0])
    baselines = np.array([[-1.0, 1.0, 0.5, 0.0], [0.0, 2.0, -2.0, 1.0]])
    exact_shapley = np.zeros(4)
    for baseline in baselines:
        for feature_order in permutations(range(4)):
            coalition_points = np.array(
                [
                    np.where(
                        np.isin(range(4), feature_order[:step]),
                        customer_point,
                        baseline,
                    )
                    for step in range(5)
                ]
            )
            exact_shapley[list(feature_order)] += np.diff(
                1
                / (1 + np.exp(-coalition_points @ model.coefficients - model.intercept))
            ) / (2 * 24)

    scaler = Scaler(
        [FeatureScale(name, position) for position, name in enumerate("abcd", start=1)]
    )
    identical_customers_df = (
        spark.range(2_000)
        .toDF("customer_id")
        .withColumns(dict(zip("abcd", map(lit, customer_point), strict=True)))
    )
    background = model.with_probability(
        create_points_df(spark, baselines).select("point")
    ).collect()
    attributions = attribution.explain(
        identical_customers_df, model, scaler, background
    ).toPandas()
    np.testing.assert_allclose(
        attributions.groupby("feature_name").contribution.mean(),
        exact_shapley,
        atol=0.02,
    )
    assert attributions.contribution[attributions.feature_name == "d"].eq(0).all()
