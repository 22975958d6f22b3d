"""Cost and ROI of retention campaigns that target the customers with the most revenue at risk."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, collect_set, greatest, least, lit, when

from staypower.functions.numbers import sum_or_zero
from staypower.operators.ranking import RangePartitionedOrdering
from staypower.operators.risk import compute_risk_kpis, target_order
from staypower.session import run_concurrently
from staypower.settings import Campaign
from staypower.sources.tables import create_local_df

_OUTCOME_COLUMNS = (
    "targeted",
    "campaign_spend",
    "revenue_saved",
    "net_return",
    "roi_pct",
)


def with_default_settings(
    plans: DataFrame, defaults: Campaign = Campaign()
) -> DataFrame:
    """Fill null campaign plan settings with their defaults."""
    return plans.fillna(asdict(defaults))


def rank_targets(customers: DataFrame) -> DataFrame:
    """Add `target_rank` and `reached_revenue`, the cumulative revenue at risk up to that rank."""
    return (
        RangePartitionedOrdering.by(customers, target_order())
        .numbered(["revenue_at_risk"])
        .select(
            *customers.columns,
            col("position").alias("target_rank"),
            col("running_revenue_at_risk").alias("reached_revenue"),
        )
    )


def profit_curve(customers: DataFrame, campaign: Campaign = Campaign()) -> DataFrame:
    """Compute the outcome at every campaign size, and whether targeting each additional customer is profitable."""
    ranked = rank_targets(customers.select("customer_id", "revenue_at_risk"))
    scenarios = _with_settings(ranked, campaign).withColumn(
        "targeted", col("target_rank")
    )
    expected_savings = col("revenue_at_risk") * (campaign.success_pct / 100)
    return _with_campaign_outcome(scenarios).select(
        "customer_id",
        "target_rank",
        "revenue_at_risk",
        "revenue_saved",
        "campaign_spend",
        "net_return",
        (expected_savings > campaign.cost_per_customer).alias("worthwhile"),
    )


def roi_by_plan(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the outcome of each plan. Only customers near a plan's cutoff rank are sorted.

    A plan's target count is capped at the number of high-risk customers, but targets are selected from all customers.
    """
    kpis, targets = _compute_kpis_and_targets(customers)
    num_targeted = greatest(
        least("target_count", lit(kpis.high_risk_customers)), lit(0)
    )
    scenarios = with_default_settings(plans).withColumn("targeted", num_targeted)
    joined = scenarios.join(
        _cumulative_revenue_at(
            targets, scenarios.agg(collect_set("targeted")).scalar()
        ),
        "targeted",
        "left",
    )
    return _with_campaign_outcome(joined.fillna({"reached_revenue": 0.0})).select(
        "plan_id", *_OUTCOME_COLUMNS
    )


def campaign_overview(
    customers: DataFrame, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return one row with the risk KPIs and the outcome of a campaign sized as in `roi_by_plan`."""
    kpis_df = compute_risk_kpis(customers)
    kpis, targets = _compute_kpis_and_targets(customers)
    num_targeted = max(min(campaign.target_count, kpis.high_risk_customers), 0)
    revenue = (
        _cumulative_revenue_at(targets, array(lit(num_targeted)))
        .agg(sum_or_zero(col("reached_revenue")))
        .first()[0]
    )

    schema = f"{kpis_df.schema.toDDL()}, targeted bigint, reached_revenue double"
    overview = create_local_df(
        customers.sparkSession, [(*kpis, num_targeted, revenue)], schema
    )
    return _with_campaign_outcome(_with_settings(overview, campaign)).select(
        *kpis_df.columns, *_OUTCOME_COLUMNS
    )


def _compute_kpis_and_targets(
    customers: DataFrame,
) -> tuple[Row, RangePartitionedOrdering]:
    """Compute the risk KPIs and range-bucket customers by targeting priority. The two jobs run concurrently."""
    sort_keys = [-col("revenue_at_risk"), col("customer_id")]
    jobs = (
        compute_risk_kpis(customers).first,
        lambda: RangePartitionedOrdering.in_place(customers, sort_keys),
    )
    return tuple(run_concurrently(customers.sparkSession, *jobs))


def _cumulative_revenue_at(
    targets: RangePartitionedOrdering, target_counts: Column
) -> DataFrame:
    """Return the cumulative revenue at risk of the top N targets, for each N in the array `target_counts`."""
    return targets.at(target_counts, ["revenue_at_risk"]).select(
        col("position").alias("targeted"),
        col("running_revenue_at_risk").alias("reached_revenue"),
    )


def _with_settings(df: DataFrame, campaign: Campaign) -> DataFrame:
    return df.withColumns(
        {name: lit(value) for name, value in asdict(campaign).items()}
    )


def _with_campaign_outcome(scenarios: DataFrame) -> DataFrame:
    spend = col("targeted") * col("cost_per_customer")
    revenue_saved = col("success_pct") / 100 * col("reached_revenue")
    return scenarios.withColumns(
        {
            "campaign_spend": spend,
            "revenue_saved": revenue_saved,
            "net_return": revenue_saved - spend,
            "roi_pct": when(spend > 0, 100 * (revenue_saved - spend) / spend).otherwise(
                0.0
            ),
        }
    )
