"""Write the report tables for the exploration charts and the retention dashboard."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staypower.operators import cohorts, revenue, risk
from staypower.operators.campaigns import campaign_overview
from staypower.operators.segments import churn_by_segment
from staypower.reporting import log_table
from staypower.session import run_concurrently
from staypower.settings import Campaign
from staypower.sources.files import write_parquet


def write_reports(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite one Parquet table per report under `output_dir` and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_parquet, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_exploration_reports(
    sales: DataFrame, features: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write monthly revenue, churn by segment, return rate versus spend, and first-year cohort retention."""
    tables = {
        "monthly_revenue": revenue.revenue_by_month(sales),
        "segment_churn": churn_by_segment(features),
        "returns_and_spend": revenue.return_spend_points(features),
        "returns_and_spend_grid": revenue.return_spend_grid(features),
        "cohort_retention": cohorts.compute_retention(sales).where(
            col("month_offset") < cohorts.MATRIX_MONTHS
        ),
    }
    return write_reports(tables, output_dir)


def refresh_dashboard(
    scores: DataFrame, output_dir: str, campaign: Campaign = Campaign()
) -> dict[str, DataFrame]:
    """Write the campaign overview, segment summary, churn probability histogram and action list."""
    customers = risk.with_risk(scores)
    chart_tables = {
        "segment_summary": risk.segment_summary(customers),
        "probability_histogram": risk.probability_histogram(customers),
        "action_list": risk.action_list(customers),
    }
    # The overview runs several sequential Spark jobs, so write the other tables concurrently.
    overview, written_tables = run_concurrently(
        scores.sparkSession,
        lambda: write_parquet(
            campaign_overview(customers, campaign), f"{output_dir}/overview"
        ),
        lambda: write_reports(chart_tables, output_dir),
    )
    log_table("Overview", overview)
    return {"overview": overview, **written_tables}
