"""Derive each customer's primary country and one-hot encode it as model features."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from staypower.operators.ranking import RangePartitionedOrdering
from staypower.sources.files import write_parquet
from staypower.sources.schemas import COUNTRY_FLAG_PREFIX
from staypower.sources.tables import create_local_df

TOP_N_COUNTRIES = 5
OTHER = "Other"

_GROUP_METADATA = "country_group"
_SAVED_SCHEMA = "country_group string, column_name string"


def most_frequent_country() -> Column:
    """Return an aggregate for the non-null `country` with the most `lines`, breaking ties by code-point order."""
    return F.min(struct(col("country").isNull(), -col("lines"), "country"))[
        "country"
    ].alias("country")


def get_primary_countries(sales: DataFrame) -> DataFrame:
    """Return each customer's most frequent delivery `country` by line count, or null if no line has one."""
    per_country = sales.groupBy("customer_id", "country").agg(
        F.count("*").alias("lines")
    )
    return per_country.groupBy("customer_id").agg(most_frequent_country())


def rank_countries(
    primary_countries: DataFrame, top_n: int = TOP_N_COUNTRIES
) -> DataFrame:
    """Rank primary countries by customer count and flag the `top_n` that get their own feature column."""
    counts = (
        primary_countries.where(col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("customers"))
    )
    return (
        RangePartitionedOrdering.by(counts, [desc("customers"), asc("country")])
        .numbered()
        .select(
            "country",
            "customers",
            col("position").cast("int").alias("country_rank"),
            (col("position") <= top_n).alias("kept"),
        )
    )


@dataclass(frozen=True)
class CountryGroups:
    """Fitted mapping of country groups to one-hot column names. Save it to encode new data consistently."""

    columns: Mapping[str, str]

    @classmethod
    def fit(cls, customers: DataFrame, top_n: int = TOP_N_COUNTRIES) -> Self:
        """Keep the `top_n` countries by customer count, plus 'Other' if any customer has another or a null country."""
        counts = customers.groupBy("country").count()
        ranked = counts.orderBy(col("country").isNull(), desc("count"), "country")
        top_countries = [row.country for row in ranked.take(top_n + 1)]
        return cls.named(
            name if rank < top_n and name is not None else OTHER
            for rank, name in enumerate(top_countries)
        )

    @classmethod
    def named(cls, groups: Iterable[str]) -> Self:
        """Build the mapping from the given group names, sorted in code-point order."""
        columns: dict[str, str] = {}
        for group in sorted(set(groups)):
            columns[group] = _unique_column_name(group, set(columns.values()))
        return cls(columns)

    @classmethod
    def of(cls, features: DataFrame) -> Self:
        """Recover a feature table's groups from the column metadata written by `encode`.

        Falls back to the column names for tables built elsewhere: country_EIRE becomes 'EIRE', and a
        snake_case name such as country_new_zealand becomes 'New Zealand'.
        """
        return cls(
            {
                _get_country_group(field): field.name
                for field in features.schema
                if field.name.startswith(COUNTRY_FLAG_PREFIX)
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the groups written by `save`."""
        return cls(
            dict(sorted(spark.read.schema(_SAVED_SCHEMA).parquet(path).collect()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the groups to Parquet, overwriting any existing ones."""
        write_parquet(
            create_local_df(spark, self.columns.items(), _SAVED_SCHEMA).coalesce(1),
            path,
        )

    def group_of(self, country: Column) -> Column:
        """Map a primary country to its group."""
        return when(country.isin(list(self.columns)), country).otherwise(OTHER)

    def encode(self, customers: DataFrame) -> DataFrame:
        """Replace `country` with a one-hot column per group, storing the group name in the column metadata."""
        group = self.group_of(col("country"))
        flags = (
            (group == name).cast("int").alias(column, metadata={_GROUP_METADATA: name})
            for name, column in self.columns.items()
        )
        return customers.select("*", *flags).drop("country")

    def decode(self) -> Column:
        """Decode the one-hot columns back to the group name."""
        cases = (
            when(col(f"`{column}`") == 1, name) for name, column in self.columns.items()
        )
        return coalesce(*cases, lit(OTHER))

    def encode_long(self, customers: DataFrame) -> DataFrame:
        """Encode in long format, one row per customer and group, so the schema doesn't depend on the data."""
        names = array(*map(lit, self.columns)).cast("array<string>")
        return customers.withColumn("group", explode(names)).select(
            "customer_id",
            concat(lit(COUNTRY_FLAG_PREFIX), "group").alias("feature_name"),
            (col("group") == self.group_of(col("country"))).cast("int").alias("flag"),
        )


def _get_country_group(field: StructField) -> str:
    name = field.name.removeprefix(COUNTRY_FLAG_PREFIX)
    fallback_name = (
        name.replace("_", " ").title() if re.fullmatch(r"[a-z0-9_]+", name) else name
    )
    return field.metadata.get(_GROUP_METADATA, fallback_name)


def _unique_column_name(group: str, used_names: set[str]) -> str:
    """Build a warehouse-safe snake_case column name. Collisions, e.g. from case differences, get a numeric suffix."""
    ascii_name = (
        unicodedata.normalize("NFKD", group).encode("ascii", "ignore").decode().lower()
    )
    base_name = COUNTRY_FLAG_PREFIX + (
        "_".join(re.findall(r"[a-z0-9]+", ascii_name)) or "unnamed"
    )
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)
