"""Persistence and scoring for the churn model: a forest, its scaler and feature list, and its country groups."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staypower.ml.classifiers import Forest
from staypower.ml.scaling import Scaler
from staypower.operators.countries import CountryGroups
from staypower.operators.risk import with_risk
from staypower.session import run_concurrently


@dataclass(frozen=True)
class ChurnModel:
    """All fitted model components. Nothing is refitted during scoring, so customers are scored independently."""

    forest: Forest
    scaler: Scaler
    countries: CountryGroups

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        components = run_concurrently(
            spark,
            lambda: Forest.load(spark, f"{path}/forest"),
            lambda: Scaler.load(spark, f"{path}/scaler"),
            lambda: CountryGroups.load(spark, f"{path}/country_groups"),
        )
        return cls(*components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all components under `path`, overwriting any existing ones."""
        run_concurrently(
            spark,
            lambda: self.forest.save(spark, f"{path}/forest"),
            lambda: self.scaler.save(spark, f"{path}/scaler"),
            lambda: self.countries.save(spark, f"{path}/country_groups"),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add `churn_probability`, revenue at risk, segment, risk band and action to feature rows."""
        scored = self.forest.with_probability(
            self.scaler.with_point(features), "churn_probability"
        )
        return with_risk(scored.drop("point"))

    def score_profiles(self, profiles: DataFrame) -> DataFrame:
        """Encode each customer's `country` as indicator columns, then apply `score`."""
        return self.score(self.countries.encode(profiles))
