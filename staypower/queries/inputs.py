"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from staypower.operators.cleaning import filter_sales
from staypower.plans.feature_table import FeatureTable
from staypower.plans.training import train_model
from staypower.session import new_run_folder
from staypower.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines, filtered to sales."""
    return filter_sales(read_lines(spark, data_dir))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled prior-year feature table."""
    return read_table(spark, data_dir, "prior_features")


def save_prior_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save a random forest on the prior-year features, and return the model path."""
    path = new_run_folder(spark, "model")
    train_model(FeatureTable.of(read_features(spark, data_dir))).save(spark, path)
    return path
