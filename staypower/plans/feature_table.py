"""Building and publishing the labelled feature table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from staypower.functions.numbers import sum_or_zero
from staypower.ml.scaling import feature_names
from staypower.operators.countries import CountryGroups
from staypower.operators.features import (
    to_profiles,
    aggregate_with_label,
    with_return_rates,
)
from staypower.reporting import log
from staypower.session import run_concurrently, materialize
from staypower.settings import Periods
from staypower.sources import schemas
from staypower.sources.files import (
    TableFormat,
    glob_paths,
    read_parquet_or_csv,
    write_table,
)


@dataclass(frozen=True)
class FeatureTable:
    """One labelled feature row per customer, with the country groups that define its indicator columns."""

    rows: DataFrame
    countries: CountryGroups

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a `build_features` output directory or a standalone table, in Parquet or CSV format."""
        if not glob_paths(spark, f"{path}/country_groups"):
            return cls.of(
                read_parquet_or_csv(spark, path, schemas.customer_column_type)
            )
        countries = CountryGroups.load(spark, f"{path}/country_groups")
        schema = schemas.build_feature_schema(list(countries.columns.values()))
        return cls(
            read_parquet_or_csv(
                spark, f"{path}/features", schemas.customer_column_type, schema
            ),
            countries,
        )

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a feature table from `df`, inferring the country groups from its indicator columns."""
        return cls(df, CountryGroups.of(df))

    def with_group_names(self, *extra_columns: str) -> DataFrame:
        """Select the metrics, `country_group` decoded from the indicators, the label and any `extra_columns`."""
        country_group = self.countries.decode().alias("country_group")
        return self.rows.select(
            *schemas.MEASURE_TYPES, country_group, "churned", *extra_columns
        )


def build_features(
    lines: DataFrame,
    output_dir: str,
    periods: Periods = Periods(),
    return_rates: DataFrame | None = None,
    leak_free: bool = False,
    table_format: TableFormat = TableFormat.PARQUET,
) -> FeatureTable:
    """Compute customer features as of the cutoff, add churn labels from the following period and write the result.

    Return rates use all of `lines`, or only those up to the cutoff if `leak_free` is set. Pass `return_rates` if
    `lines` contains only sales. Overwrites ``features`` and ``country_groups`` under `output_dir`.
    """
    spark = lines.sparkSession
    aggregated = materialize(aggregate_with_label(lines, periods, leak_free))
    profiles = to_profiles(aggregated, periods.cutoff, "churned")
    countries = CountryGroups.fit(profiles)
    encoded = countries.encode(
        profiles if return_rates is None else with_return_rates(profiles, return_rates)
    )
    features = encoded.select(*encoded.drop("churned").columns, "churned")
    written, *_ = run_concurrently(
        spark,
        lambda: write_table(features, f"{output_dir}/features", table_format),
        lambda: countries.save(spark, f"{output_dir}/country_groups"),
        lambda: _log_class_counts(aggregated),
    )
    log.info("Features: %s", ", ".join(feature_names(written)))
    return FeatureTable(written, countries)


def _log_class_counts(aggregated: DataFrame) -> None:
    has_sales = col("line_count") > 0
    training_lines, label_lines, customers, churned = aggregated.agg(
        sum_or_zero(col("line_count")),
        sum_or_zero(col("label_lines")),
        count_if(has_sales),
        sum_or_zero(col("churned"), has_sales),
    ).first()
    log.info(
        "Sales in the training period: %d; in the label period: %d",
        training_lines,
        label_lines,
    )
    log.info(
        "Customers: %d; churned: %d; active: %d",
        customers,
        churned,
        customers - churned,
    )
