"""Business parameters and their defaults."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Self

SEED = 42

# Default as-of date for recency in the marts. CLI commands default to the current date instead.
REPORTING_DATE = date(2012, 1, 1)

# A customer has churned after this many months without a purchase.
LABEL_MONTHS = 3

# Fraction of a customer's spend considered at risk when no model score is available.
FLAT_RISK_SHARE = Decimal("0.35")

# Churn probability thresholds above which a customer is high or moderate risk.
HIGH_RISK_THRESHOLD = 0.7
MODERATE_RISK_THRESHOLD = 0.4


@dataclass(frozen=True)
class Periods:
    """A time-based split: features use sales up to `cutoff`, and the churn label uses a later period.

    All three bounds are inclusive timestamps.
    """

    cutoff: datetime = datetime(2011, 9, 30)
    label_start: datetime = datetime(2011, 10, 1)
    label_end: datetime = datetime(2011, 12, 31)

    def __post_init__(self) -> None:
        if not self.cutoff < self.label_start <= self.label_end:
            raise ValueError(f"The label period must follow the cutoff: {self}")

    @classmethod
    def at_month_end(
        cls, year: int, month: int, label_months: int = LABEL_MONTHS
    ) -> Self:
        """Set the cutoff to 00:00 on the month's last day and the label period to the next `label_months` months."""
        cutoff = _month_end(year, month)
        year_offset, end_month_index = divmod(month - 1 + label_months, 12)
        return cls(
            cutoff,
            cutoff + timedelta(days=1),
            _month_end(year + year_offset, end_month_index + 1),
        )


@dataclass(frozen=True)
class Campaign:
    """Retention campaign assumptions: cost per contact (GBP), success rate (%) and number of customers targeted."""

    cost_per_customer: int = 15
    success_pct: int = 25
    target_count: int = 100


@dataclass(frozen=True)
class Scenario:
    """What-if inputs for a hypothetical customer, with defaults for unspecified values."""

    recency: int = 45
    frequency: int = 8
    monetary: int = 800
    avg_order_value: int = 100
    unique_products: int = 20
    return_pct: int = 5


@dataclass(frozen=True)
class Training:
    """Hyperparameters and evaluation settings for the churn models."""

    test_share: float = 0.2
    neighbors: int = 5
    trees: int = 200
    max_depth: int = 8
    inverse_penalty: float = 0.1
    max_iterations: int = 1000
    folds: int = 5
    background_rows: int = 16
    scale_on_train_only: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"The test share must lie between 0 and 1, not at {self.test_share}"
            )
        if self.folds < 2 or min(self.neighbors, self.trees, self.background_rows) < 1:
            raise ValueError(
                "Training needs two folds, and one neighbour, tree and background row, or more"
            )


def _month_end(year: int, month: int) -> datetime:
    return datetime(year, month, calendar.monthrange(year, month)[1])
