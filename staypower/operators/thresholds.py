"""Selection of the churn probability threshold that maximizes expected campaign profit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    rint,
    sequence,
    size,
    struct,
    transform,
    when,
)

from staypower.operators.campaigns import with_default_settings
from staypower.operators.ranking import top_ranked
from staypower.settings import Campaign

MIN_THRESHOLD_PCT = 10
MAX_THRESHOLD_PCT = 90
RUNNERS_UP = 9


def with_spend(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each customer's `monetary` value to the predictions, dropping unmatched predictions."""
    return predictions.join(customers.select("customer_id", "monetary"), "customer_id")


def profit_sweep(predictions: DataFrame, campaign: Campaign = Campaign()) -> DataFrame:
    """Compute the expected profit of contacting all customers at or above each whole-percent threshold.

    Thresholds that select no customers are omitted.
    """
    saved = col("revenue_at_risk") * (campaign.success_pct / 100)
    cost = col("customers") * campaign.cost_per_customer
    return _aggregate_by_threshold(predictions).select(
        "threshold_pct",
        "customers",
        saved.alias("revenue_saved"),
        cost.alias("cost"),
        (saved - cost).alias("profit"),
    )


def best_thresholds(sweep: DataFrame, runners_up: int = RUNNERS_UP) -> DataFrame:
    """Return the most profitable threshold in a sweep and its runners-up, breaking ties by lowest threshold."""
    return top_ranked(
        sweep, [desc("profit"), asc("threshold_pct")], 1 + runners_up, "profit_rank"
    )


def best_threshold_by_plan(predictions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the most profitable threshold for each plan, given its cost and success rate."""

    def evaluate_threshold(candidate: Column) -> Column:
        saved = col("success_pct") / 100 * candidate["revenue_at_risk"]
        profit = saved - col("cost_per_customer") * candidate["customers"]
        return struct(
            profit.alias("profit"),
            -candidate["threshold_pct"],
            candidate.alias("choice"),
        )

    # There are at most 81 thresholds regardless of input size, so collect them into one array shared by all plans.
    candidates = (
        _aggregate_by_threshold(predictions).agg(collect_list(struct("*"))).scalar()
    )
    plan_candidates = (
        with_default_settings(plans)
        .withColumn("choices", candidates)
        .where(size("choices") > 0)
    )
    return plan_candidates.select(
        "plan_id", array_max(transform("choices", evaluate_threshold)).alias("best")
    ).select(
        "plan_id", "best.choice.threshold_pct", "best.choice.customers", "best.profit"
    )


def _aggregate_by_threshold(predictions: DataFrame) -> DataFrame:
    """Return the customer count and revenue at risk per threshold.

    Aggregates into 81 bins in a single pass, then takes cumulative sums in descending order.
    """
    probability = col("probability")
    # Floating-point error can put 100 * p on either side of an integer, so compare p with the threshold itself.
    nearest_pct = rint(probability * 100).cast("int")
    bin_pct = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    bins = (
        predictions.where(probability >= MIN_THRESHOLD_PCT / 100)
        .groupBy(least(bin_pct, lit(MAX_THRESHOLD_PCT)).alias("reached"))
        .agg(
            count("*").alias("customers"),
            F.sum(col("monetary") * probability).alias("revenue_at_risk"),
        )
    )
    window = Window.orderBy(desc("reached"))
    cumulative = bins.withColumns(
        {
            "customers": F.sum("customers").over(window),
            "revenue_at_risk": F.sum("revenue_at_risk").over(window),
            "next_bin": lead("reached", default=MIN_THRESHOLD_PCT - 1).over(window),
        }
    )
    equivalent_thresholds = sequence(col("next_bin") + 1, "reached")
    return cumulative.select(
        explode(equivalent_thresholds).alias("threshold_pct"),
        "customers",
        "revenue_at_risk",
    )
