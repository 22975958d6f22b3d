"""Customer feature and churn label queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from staypower.functions.dates import calendar_days_between
from staypower.functions.lines import invoiced_on_or_before
from staypower.operators.countries import (
    CountryGroups,
    get_primary_countries,
    rank_countries,
)
from staypower.operators.customers import summarize_labels, period_counts
from staypower.operators.features import build_snapshot_features
from staypower.plans.feature_table import build_features
from staypower.plans.ledger import IncrementalTotalsStore
from staypower.queries.inputs import read_lines, read_sales
from staypower.session import materialize, new_run_folder
from staypower.settings import Periods
from staypower.sources.tables import read_table

BACKTEST_SPLITS = tuple(Periods.at_month_end(2011, month) for month in range(3, 10))
FEED_REPORTING_DATE = date(2012, 3, 1)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled feature table and return it with each customer's country group name."""
    return build_features(
        read_lines(spark, data_dir), new_run_folder(spark, "features")
    ).with_group_names()


def leak_free_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with return rates as of the cutoff to avoid data leakage."""
    features = build_features(
        read_lines(spark, data_dir), new_run_folder(spark, "features"), leak_free=True
    )
    return features.with_group_names()


def period_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales in the training period, in the label period and outside both."""
    return period_counts(read_sales(spark, data_dir), Periods())


def churn_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the churn label."""
    return summarize_labels(read_sales(spark, data_dir), Periods())


def customers_by_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank primary countries by customer count in the training period."""
    return rank_countries(_read_training_countries(spark, data_dir))


def country_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the country groups, and return each customer's one-hot encoding in long format."""
    primary_countries = materialize(_read_training_countries(spark, data_dir))
    groups = CountryGroups.fit(primary_countries)
    groups.save(spark, new_run_folder(spark, "country-groups"))
    return groups.encode_long(primary_countries)


def monthly_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and churn labels for the seven month ends from March to September 2011."""
    snapshots = build_snapshot_features(read_sales(spark, data_dir), BACKTEST_SPLITS)
    return snapshots.select("snapshot_date", *snapshots.drop("snapshot_date").columns)


def merge_new_sales_into_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical customer totals, upsert the feed, and return each customer's totals and merge action."""
    history_load_id, feed_load_id = 0, 1
    totals_store = IncrementalTotalsStore(spark, new_run_folder(spark, "totals"))
    totals_store.merge(read_lines(spark, data_dir), history_load_id)
    totals_store.merge(read_table(spark, data_dir, "invoice_feed"), feed_load_id)
    merge_action = (
        when(col("first_load") == feed_load_id, "inserted")
        .when(col("last_load") == feed_load_id, "updated")
        .otherwise("unchanged")
    )
    return totals_store.read().select(
        "customer_id",
        "last_purchase_date",
        calendar_days_between(col("last_purchase_date"), FEED_REPORTING_DATE).alias(
            "recency_days"
        ),
        "frequency",
        "unique_products",
        col("monetary").cast("double"),
        "avg_order_value",
        merge_action.alias("merge_action"),
    )


def _read_training_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_primary_countries(
        read_sales(spark, data_dir).where(invoiced_on_or_before(Periods().cutoff))
    )
