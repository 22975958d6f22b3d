"""Feature preprocessing queries: scaling, splitting, class weighting and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staypower.ml.experiments import Holdout
from staypower.ml.oversampling import minority_neighbors, oversample
from staypower.ml.scaling import Scaler
from staypower.ml.splitting import (
    get_class_sizes,
    with_class_weight,
    with_fold,
    with_split,
)
from staypower.operators.countries import CountryGroups
from staypower.operators.scenarios import complete_scenarios
from staypower.queries.inputs import read_features
from staypower.session import new_run_folder
from staypower.settings import Training
from staypower.sources.tables import read_table

# Country groups in the prior-year feature table.
PRIOR_COUNTRIES = ("France", "Germany", "Ireland", "Other", "Spain", "United Kingdom")

# Limits the approximate search radius to two thirds of the distance to the current k-th nearest neighbour.
NEIGHBOR_SLACK = 0.5


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler and save each feature's mean and standard deviation."""
    return Scaler.fit(read_features(spark, data_dir)).save(
        spark, new_run_folder(spark, "scaler")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature to zero mean and unit variance."""
    features = read_features(spark, data_dir)
    return features.select("customer_id", *Scaler.fit(features).columns, "churned")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to a deterministic 80/20 train/test split with exact class proportions."""
    return with_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five equally sized stratified folds."""
    return with_fold(_read_labels(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a sample weight so that both classes have equal total weight."""
    labels = _read_labels(spark, data_dir)
    return with_class_weight(labels, get_class_sizes(labels))


def minority_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five exact nearest neighbours within that class."""
    features = read_features(spark, data_dir)
    return minority_neighbors(
        Scaler.fit(features).with_point(features), Training().neighbors
    )


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five approximate nearest neighbours by searching fewer cells."""
    features = read_features(spark, data_dir)
    return minority_neighbors(
        Scaler.fit(features).with_point(features), Training().neighbors, NEIGHBOR_SLACK
    )


def oversample_minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features and add synthetic minority rows to balance the classes."""
    features = read_features(spark, data_dir)
    scaler = Scaler.fit(features)
    return oversample(scaler.with_point(features), get_class_sizes(features)).select(
        "customer_id",
        col("draw_no").isNotNull().alias("synthetic"),
        "neighbor_id",
        "gap",
        "churned",
        *(col("point")[index].alias(name) for index, name in enumerate(scaler.names)),
    )


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class before and after oversampling, excluding the 20% test split."""
    return Holdout.prepare(read_features(spark, data_dir)).class_balance()


def complete_what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the what-if scenarios into full feature rows for the prior-year model."""
    return complete_scenarios(
        read_table(spark, data_dir, "scenarios"), CountryGroups.named(PRIOR_COUNTRIES)
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_features(spark, data_dir).select("customer_id", "churned")
