"""Queries over stored churn scores: the retention dashboard, target lists and campaign ROI."""

from pyspark.sql import DataFrame, SparkSession

from staypower.operators import campaigns, risk
from staypower.plans.reports import refresh_dashboard
from staypower.queries.inputs import read_sales
from staypower.session import new_run_folder
from staypower.sources.tables import read_table


def refresh_retention_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return the overview KPIs with the default campaign's outcome."""
    scores = read_table(spark, data_dir, "prior_scores")
    return refresh_dashboard(scores, new_run_folder(spark, "dashboard"))["overview"]


def customer_risk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored customer's revenue at risk, segment, risk band and recommended action."""
    return _read_customers(spark, data_dir).select(
        "customer_id",
        "churn_probability",
        "revenue_at_risk",
        "segment",
        "risk_band",
        "next_action",
    )


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, mean churn probability and revenue at risk by segment."""
    return risk.segment_summary(_read_customers(spark, data_dir))


def churn_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of churn probability with 30 equal-width bins."""
    return risk.probability_histogram(_read_customers(spark, data_dir))


def priority_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue at risk, formatted for display."""
    return risk.action_list(_read_customers(spark, data_dir))


def top_high_risk_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 high-risk customers by revenue at risk."""
    return risk.high_risk_targets(_read_customers(spark, data_dir))


def campaign_roi_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, revenue saved and ROI for each campaign plan."""
    return campaigns.roi_by_plan(
        _read_customers(spark, data_dir), read_table(spark, data_dir, "campaign_plans")
    )


def campaign_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by contact priority and compute the default campaign's cumulative net return."""
    return campaigns.profit_curve(_read_customers(spark, data_dir))


def flat_versus_model_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flat-rate revenue at risk with the estimate from stored churn probabilities, by risk band."""
    return risk.compare_flat_and_model_risk(
        read_sales(spark, data_dir), read_table(spark, data_dir, "prior_scores")
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.with_risk(read_table(spark, data_dir, "prior_scores"))
