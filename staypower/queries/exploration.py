"""Queries that explore revenue trends, segments and cohorts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staypower.operators import cohorts, revenue, segments
from staypower.operators.customers import totals_as_of, with_churn_label
from staypower.plans.reports import write_exploration_reports
from staypower.queries.inputs import read_features, read_lines, read_sales
from staypower.session import new_run_folder
from staypower.settings import REPORTING_DATE, Periods


def build_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration reports and return the union of monthly revenue, segment churn and cohort retention."""
    tables = write_exploration_reports(
        read_sales(spark, data_dir),
        read_features(spark, data_dir),
        new_run_folder(spark, "reports"),
    )

    def to_long_format(
        name: str, label_column: str, month_offset: Column, amount_column: str
    ) -> DataFrame:
        report = tables[name].select(
            lit(name), label_column, month_offset, col(amount_column).cast("double")
        )
        return report.toDF("report", "label", "month_offset", "amount")

    reports = [
        to_long_format("monthly_revenue", "invoice_month", lit(0), "revenue"),
        to_long_format("segment_churn", "segment", lit(0), "churn_rate"),
        to_long_format(
            "cohort_retention", "cohort_month", col("month_offset"), "retention"
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month."""
    monthly_totals = revenue.revenue_by_month(read_sales(spark, data_dir))
    return monthly_totals.select("invoice_month", col("revenue").cast("double"))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue, the value of returns and net revenue by calendar month."""
    return revenue.net_revenue_by_month(read_lines(spark, data_dir))


def return_rate_spend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter plot data of return rate versus spend for active and churned customers."""
    return revenue.return_spend_points(read_features(spark, data_dir))


def return_rate_spend_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of return rate and spend for active and churned customers."""
    return revenue.return_spend_grid(read_features(spark, data_dir))


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a rule-based segment as of the training cutoff."""
    totals = totals_as_of(read_sales(spark, data_dir), Periods().cutoff)
    return segments.with_rule_segment(
        totals.select("customer_id", "recency", "frequency")
    )


def churn_by_rule_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rule-based segments by churn rate in the label period."""
    sales = read_sales(spark, data_dir)
    periods = Periods()
    return segments.churn_by_segment(
        with_churn_label(totals_as_of(sales, periods.cutoff), sales, periods)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between rule-based segments in Q3 2011."""
    start = Periods.at_month_end(2011, 6).cutoff
    end = Periods.at_month_end(2011, 9).cutoff
    return segments.count_segment_transitions(read_sales(spark, data_dir), start, end)


def score_segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the quintile segments and the flat-rate risk estimate against actual churn."""
    return segments.backtest_segments(read_sales(spark, data_dir), Periods())


def approx_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores using approximate quintile boundaries."""
    return segments.approx_quintiles(read_sales(spark, data_dir), REPORTING_DATE)


def sales_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's cohort month and the number of months since acquisition."""
    sales_columns = (
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "revenue",
    )
    cohort_sales = cohorts.with_cohort(read_sales(spark, data_dir))
    return cohort_sales.select(
        *sales_columns, "invoice_month", "cohort_month", "month_offset"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active customer count and retention rate by cohort and month offset."""
    return cohorts.compute_retention(read_sales(spark, data_dir))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort retention using approximate distinct customer counts."""
    return cohorts.compute_retention(
        read_sales(spark, data_dir), approximate=True
    ).drop("cohort_size")


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention to one row per cohort and one column for each of its first 12 months."""
    return cohorts.pivot_retention(
        cohorts.compute_retention(read_sales(spark, data_dir))
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by cohort and month, with cumulative revenue per acquired customer."""
    return cohorts.revenue_by_cohort(read_sales(spark, data_dir))
