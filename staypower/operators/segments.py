"""RFM quintile and rule-based customer segmentation, with churn analysis by segment."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    row_number,
    when,
)

from staypower.functions.dates import (
    calendar_days_between,
    timestamp_ntz_literal,
    full_days_between,
)
from staypower.functions.labels import rule_segment, score_segment
from staypower.functions.lines import invoiced_on_or_before
from staypower.functions.numbers import count_true, sum_or_zero
from staypower.operators.customers import (
    customer_totals,
    invoice_totals,
    totals_as_of,
    with_churn_label,
)
from staypower.operators.ranking import with_ntiles
from staypower.session import materialize
from staypower.settings import FLAT_RISK_SHARE, Periods

QUINTILES = 5

# Each score increases with its expression. Customers with no purchase date have null recency and score lowest.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def quintile_segments(sales: DataFrame, reporting_date: date) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, and assign a segment label.

    Each score splits customers into five equal-sized groups, breaking ties by customer ID.
    """
    scored = _with_segment(
        _with_recency_days(customer_totals(sales), reporting_date), *_RFM_METRICS
    )
    combined_score = sum(map(col, _RFM_METRICS)) / (len(_RFM_METRICS) * QUINTILES)
    return scored.select(
        "customer_id",
        "last_purchase_date",
        "frequency",
        "monetary",
        "avg_order_value",
        "unique_products",
        "recency_days",
        *_RFM_METRICS,
        combined_score.alias("combined_score"),
        "segment_label",
    )


def approx_quintiles(
    sales: DataFrame, reporting_date: date, relative_error: float = 0.001
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a sort. Equal values get the same score."""
    totals = _with_recency_days(invoice_totals(sales), reporting_date)
    customers = materialize(
        totals.select(
            "customer_id", "recency_days", "frequency", col("monetary").cast("double")
        )
    )
    values = {
        score: coalesce(expr(metric).cast("double"), lit(float("-inf")))
        for score, metric in _RFM_METRICS.items()
    }
    quantiles = [quintile / QUINTILES for quintile in range(1, QUINTILES)]
    bounds = customers.agg(
        *(
            percentile_approx(value, quantiles, round(1 / relative_error)).alias(score)
            for score, value in values.items()
        )
    ).first()
    return customers.withColumns(
        {
            score: 1 + count_true(value > bound for bound in bounds[score] or ())
            for score, value in values.items()
        }
    )


def flat_revenue_at_risk(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Join segmented customers to their stored churn labels and add a flat-rate revenue-at-risk estimate."""
    labels = features.select("customer_id", "return_rate", "churned")
    estimate = F.round(col("monetary") * FLAT_RISK_SHARE, 2).cast("decimal(31,2)")
    return segments.join(labels, "customer_id", "left").select(
        "customer_id",
        "segment_label",
        "monetary",
        "recency_days",
        "frequency",
        "return_rate",
        "churned",
        estimate.alias("estimated_revenue_at_risk"),
    )


def summarize_revenue_at_risk(at_risk: DataFrame) -> DataFrame:
    """Aggregate the output of `flat_revenue_at_risk` to one row per segment."""
    return at_risk.groupBy("segment_label").agg(
        count("*").alias("customers"),
        count("churned").alias("labelled_customers"),
        count_if(col("churned") == 1).alias("churned_customers"),
        avg("return_rate").alias("avg_return_rate"),
        F.sum("monetary").cast("double").alias("monetary"),
        F.sum("estimated_revenue_at_risk").alias("estimated_revenue_at_risk"),
    )


def backtest_segments(sales: DataFrame, periods: Periods) -> DataFrame:
    """Segment customers as of the cutoff and compare the flat-rate estimate with churned customers' spend."""
    totals = _with_recency_days(
        totals_as_of(sales, periods.cutoff), periods.cutoff.date()
    )
    customers = with_churn_label(
        totals.select("customer_id", "recency_days", "frequency", "monetary"),
        sales,
        periods,
    )
    return (
        _with_segment(customers, "r_score", "f_score")
        .groupBy("segment_label")
        .agg(
            count("*").alias("customers"),
            avg("churned").alias("churn_rate"),
            F.sum("monetary").cast("double").alias("monetary"),
            (F.sum("monetary").cast("double") * float(FLAT_RISK_SHARE)).alias(
                "flat_estimate"
            ),
            sum_or_zero(col("monetary"), col("churned") == 1)
            .cast("double")
            .alias("churned_monetary"),
        )
    )


def with_rule_segment(customers: DataFrame) -> DataFrame:
    """Add a rule-based `segment` column derived from `recency` and `frequency`."""
    return customers.withColumn(
        "segment", rule_segment(col("recency"), col("frequency"))
    )


def churn_by_segment(labelled: DataFrame) -> DataFrame:
    """Rank the six rule-based segments by churn rate."""
    churn_rates = (
        with_rule_segment(labelled)
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("churned").alias("churned_customers"),
            avg("churned").alias("churn_rate"),
        )
    )
    return churn_rates.withColumn(
        "churn_rank", row_number().over(Window.orderBy(desc("churn_rate"), "segment"))
    )


def count_segment_transitions(
    sales: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count customers by their rule-based segment at `start` ('None' before their first sale) and at `end`."""
    date_up_to_start = when(invoiced_on_or_before(start), col("invoice_date"))
    invoices = (
        sales.where(invoiced_on_or_before(end))
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max(date_up_to_start).alias("by_start"),
            F.max("invoice_date").alias("by_end"),
        )
    )

    def assign_segment(date_column: str, as_of: datetime) -> Column:
        recency = full_days_between(F.max(date_column), timestamp_ntz_literal(as_of))
        frequency = count_if(
            col(date_column).isNotNull() & col("invoice_no").isNotNull()
        )
        return when(recency.isNull(), "None").otherwise(
            rule_segment(recency, frequency)
        )

    customers = invoices.groupBy("customer_id").agg(
        assign_segment("by_start", start).alias("from_segment"),
        assign_segment("by_end", end).alias("to_segment"),
    )
    transitions = customers.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers")
    )
    return transitions.withColumn(
        "share",
        col("customers") / F.sum("customers").over(Window.partitionBy("from_segment")),
    )


def _with_recency_days(totals: DataFrame, reporting_date: date) -> DataFrame:
    return totals.withColumn(
        "recency_days", calendar_days_between(col("last_purchase_date"), reporting_date)
    )


def _with_segment(customers: DataFrame, *score_columns: str) -> DataFrame:
    metrics = {score: expr(_RFM_METRICS[score]) for score in score_columns}
    scored = with_ntiles(customers, metrics, "customer_id", QUINTILES)
    return scored.withColumn(
        "segment_label", score_segment(col("r_score"), col("f_score"))
    )
