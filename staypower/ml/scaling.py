"""Model feature definitions and standardization."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, expr, stddev_pop, when

from staypower.sources.files import write_parquet
from staypower.sources.schemas import COUNTRY_FLAG_PREFIX
from staypower.sources.tables import create_local_df

# Numeric features used by every model, in input order. The table's country flags are appended after them.
MEASURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "total_items",
    "tenure",
    "return_rate",
    "season",
)

_SAVED_SCHEMA = "feature_name string, feature_no int, filled_nulls bigint, mean_value double, scale_value double"


def feature_names(features: DataFrame) -> list[str]:
    """Return the names of the feature table columns used as model inputs."""
    return [
        *MEASURES,
        *(name for name in features.columns if name.startswith(COUNTRY_FLAG_PREFIX)),
    ]


def feature_value(name: str) -> Column:
    """Cast a feature to double, replacing nulls with 0."""
    return expr(f"coalesce(double(`{name}`), 0)")


class FeatureScale(NamedTuple):
    """Fitted scaling statistics for one feature. The defaults apply when the input table is empty."""

    feature_name: str
    feature_no: int
    filled_nulls: int = 0
    mean_value: float = 0.0
    scale_value: float = 1.0


@dataclass(frozen=True)
class Scaler:
    """An ordered feature list with each feature's mean and population standard deviation.

    Spark's StandardScaler uses the sample standard deviation instead, and only supports vector columns.
    """

    scales: Sequence[FeatureScale]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Compute all feature statistics in one pass. Constant features get scale 1 and standardize to exactly 0."""
        names = feature_names(features)
        numeric_df = features.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in names)
        )
        value = feature_value("given")
        has_variance = F.min(value) < F.max(value)
        stats_df = (
            numeric_df.unpivot([], None, "feature_name", "given")
            .groupBy("feature_name")
            .agg(
                count_if(col("given").isNull()),
                when(has_variance, avg(value)).otherwise(F.min(value)),
                when(has_variance, stddev_pop(value)).otherwise(1.0),
            )
        )
        stats_by_name = {name: stats for name, *stats in stats_df.collect()}
        return cls(
            [
                FeatureScale(name, i, *stats_by_name.get(name, ()))
                for i, name in enumerate(names, start=1)
            ]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by `save`."""
        rows = spark.read.schema(_SAVED_SCHEMA).parquet(path).collect()
        return cls(
            [FeatureScale(*row) for row in sorted(rows, key=lambda row: row.feature_no)]
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write one row per feature, overwriting any existing scaler, and return the saved table."""
        return write_parquet(
            create_local_df(spark, self.scales, _SAVED_SCHEMA).coalesce(1), path
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in model input order."""
        return [scale.feature_name for scale in self.scales]

    @cached_property
    def columns(self) -> list[Column]:
        """The standardized feature columns, aliased to their original names."""
        return [
            (
                (feature_value(scale.feature_name) - scale.mean_value)
                / scale.scale_value
            ).alias(scale.feature_name)
            for scale in self.scales
        ]

    def with_point(self, features: DataFrame) -> DataFrame:
        """Add `point`, the array of standardized features used by the models and the neighbour search."""
        return features.withColumn("point", array(*self.columns))
