"""Rules for the three customer segmentations and the risk bands. The first matching rule applies."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from staypower.settings import HIGH_RISK_THRESHOLD, MODERATE_RISK_THRESHOLD


def rule_segment(recency: Column, frequency: Column) -> Column:
    """Assign one of six exploration report segments from days since the last sale and invoice count."""
    return (
        _engagement_segment(recency, frequency)
        .when(recency <= 30, "New Customer")
        .when((recency > 120) & (frequency >= 3), "At Risk")
        .when(recency > 180, "Lost")
        .otherwise("Potential Loyalist")
    )


def campaign_segment(recency: Column, frequency: Column) -> Column:
    """Assign one of four segments used with churn scores, from days since the last sale and invoice count."""
    return (
        _engagement_segment(recency, frequency)
        .when(recency > 120, "At Risk")
        .otherwise("Other")
    )


def score_segment(r_score: Column, f_score: Column) -> Column:
    """Assign one of six mart segments from recency and frequency quintiles, where 5 is best."""
    return (
        when((r_score >= 4) & (f_score >= 4), "Champion")
        .when((r_score >= 4) & (f_score == 3), "Loyal Customer")
        .when(r_score >= 4, "New Customer")
        .when((r_score == 3) & (f_score >= 3), "Potential Loyalist")
        .when((r_score <= 2) & (f_score >= 3), "At Risk")
        .otherwise("Lost Customer")
    )


def is_high_risk(probability: Column) -> Column:
    """Check whether a churn probability exceeds the high-risk threshold for an immediate retention offer."""
    return probability > HIGH_RISK_THRESHOLD


def risk_band(probability: Column) -> Column:
    """Map a churn probability to 'high', 'moderate' or 'low'. Values equal to a threshold get the lower band."""
    return _map_risk_band(probability, "high", "moderate", "low")


def next_action(probability: Column) -> Column:
    """Return the recommended marketing action for the customer's risk band."""
    return _map_risk_band(probability, "retention_offer", "email_campaign", "none")


def _engagement_segment(recency: Column, frequency: Column) -> Column:
    champion = when((recency <= 30) & (frequency >= 5), "Champion")
    return champion.when((recency <= 60) & (frequency >= 3), "Loyal")


def _map_risk_band(probability: Column, high: str, moderate: str, low: str) -> Column:
    return (
        when(is_high_risk(probability), high)
        .when(probability > MODERATE_RISK_THRESHOLD, moderate)
        .otherwise(low)
    )
