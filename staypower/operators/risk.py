"""Revenue-at-risk metrics, summaries and campaign target lists derived from churn probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, try_divide, when

from staypower.functions.labels import (
    campaign_segment,
    is_high_risk,
    next_action,
    risk_band,
)
from staypower.functions.numbers import (
    as_percent,
    as_pounds,
    sum_or_zero,
    unit_interval_bin,
)
from staypower.operators.joins import fill_missing_groups
from staypower.operators.ranking import top_ranked
from staypower.settings import FLAT_RISK_SHARE

HISTOGRAM_BINS = 30
ACTION_LIST_SIZE = 20
TOP_N_TARGETS = 10


def with_risk(scored: DataFrame) -> DataFrame:
    """Add `revenue_at_risk` (spend times churn probability), `segment`, `risk_band` and `next_action`.

    The other functions in this module and the campaign estimates expect these columns on their customer input.
    """
    probability = col("churn_probability")
    return scored.withColumns(
        {
            "revenue_at_risk": col("monetary") * probability,
            "segment": campaign_segment(col("recency"), col("frequency")),
            "risk_band": risk_band(probability),
            "next_action": next_action(probability),
        }
    )


def target_order() -> list[Column]:
    """Return the sort order for campaign targets: highest revenue at risk first, then customer ID."""
    return [desc("revenue_at_risk"), asc("customer_id")]


def compute_risk_kpis(customers: DataFrame) -> DataFrame:
    """Return one row of customer and revenue-at-risk KPIs, overall and for high-risk customers."""
    high_risk = is_high_risk(col("churn_probability"))
    return customers.agg(
        count("*").alias("customers"),
        count_if(high_risk).alias("high_risk_customers"),
        try_divide(count_if(high_risk), count("*")).alias("high_risk_share"),
        sum_or_zero(col("revenue_at_risk")).alias("total_revenue_at_risk"),
        sum_or_zero(col("revenue_at_risk"), high_risk).alias("high_risk_revenue"),
        avg("churn_probability").alias("avg_churn_probability"),
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Return the customer count, mean churn probability and revenue at risk per segment."""
    return customers.groupBy("segment").agg(
        count("*").alias("customers"),
        avg("churn_probability").alias("avg_churn_probability"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"),
    )


def probability_histogram(
    customers: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers in equal-width churn probability bins from 0 to 1, including empty bins."""
    counts = customers.groupBy(
        unit_interval_bin(col("churn_probability"), num_bins).alias("bin_no")
    ).agg(count("*").alias("customers"))
    return fill_missing_groups(counts, "bin_no", range(num_bins)).select(
        "bin_no",
        (col("bin_no") / num_bins).alias("lower_edge"),
        ((col("bin_no") + 1) / num_bins).alias("upper_edge"),
        "customers",
    )


def action_list(customers: DataFrame, limit: int = ACTION_LIST_SIZE) -> DataFrame:
    """Return the top customers ranked by revenue at risk, with metrics formatted for display."""
    return top_ranked(customers, target_order(), limit, "target_rank").select(
        "target_rank",
        "customer_id",
        "frequency",
        "recency",
        "revenue_at_risk",
        as_pounds(col("monetary")).alias("monetary_text"),
        as_pounds(col("revenue_at_risk")).alias("revenue_at_risk_text"),
        as_percent(col("churn_probability")).alias("probability_text"),
        as_percent(col("return_rate")).alias("return_rate_text"),
    )


def high_risk_targets(customers: DataFrame, limit: int = TOP_N_TARGETS) -> DataFrame:
    """Return the top high-risk customers ranked by revenue at risk."""
    high_risk_customers = customers.where(is_high_risk(col("churn_probability")))
    candidates = high_risk_customers.select(
        "customer_id", "monetary", "churn_probability", "revenue_at_risk"
    )
    return top_ranked(candidates, target_order(), limit, "target_rank")


def compare_flat_and_model_risk(sales: DataFrame, scores: DataFrame) -> DataFrame:
    """Return customer spend per risk band, with flat-rate and probability-weighted loss estimates."""
    probability = col("churn_probability")
    spend = sales.groupBy("customer_id").agg(
        F.sum("revenue").cast("double").alias("spend")
    )
    customers = spend.join(
        scores.select("customer_id", probability), "customer_id", "left"
    )
    band = when(probability.isNull(), "unscored").otherwise(risk_band(probability))
    return customers.groupBy(band.alias("risk_band")).agg(
        count("*").alias("customers"),
        F.sum("spend").alias("spend"),
        (F.sum("spend") * float(FLAT_RISK_SHARE)).alias("flat_estimate"),
        F.sum(col("spend") * probability).alias("model_estimate"),
    )
