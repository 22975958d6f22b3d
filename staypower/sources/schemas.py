"""Explicit schemas. Readers use these instead of inferring types from the data."""

from collections.abc import Mapping, Sequence


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


INVOICE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(10,3)",
    "customer_id": "bigint",
    "country": "string",
}
INVOICE_COLUMNS = tuple(INVOICE_TYPES)

INVOICE_LINES = to_ddl(INVOICE_TYPES)
INVOICE_FEED = f"batch_no bigint, sent_at timestamp_ntz, {INVOICE_LINES}"
EXPORT_LINES = "file_name string, line_no bigint, raw_line binary"
QUARANTINE = f"{EXPORT_LINES}, status string"
SALES = f"{INVOICE_LINES}, revenue decimal(21,3)"
RETURNS = f"{INVOICE_LINES}, return_value decimal(21,3)"
RETURN_RATES = (
    "customer_id bigint, units_sold bigint, units_returned bigint, return_rate double"
)
COUNTED_VALUES = "customer_id bigint, is_invoice boolean, value string"
CUSTOMER_TOTALS = (
    "customer_id bigint, first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, "
    "total_items bigint, line_count bigint, monetary decimal(38,3), frequency bigint, unique_products bigint"
)
SCORES = (
    "customer_id bigint, recency bigint, frequency bigint, monetary double, return_rate double, "
    "churn_probability double"
)
PREDICTIONS = "customer_id bigint, model_name string, churned int, probability double"
SCENARIOS = (
    "scenario_id bigint, recency int, frequency int, monetary int, avg_order_value int, "
    "unique_products int, return_pct int"
)
CAMPAIGN_PLANS = (
    "plan_id bigint, cost_per_customer int, success_pct int, target_count bigint"
)

MEASURE_TYPES = {
    "customer_id": "bigint",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "avg_order_value": "double",
    "unique_products": "bigint",
    "total_items": "bigint",
    "tenure": "bigint",
    "return_rate": "double",
    "last_purchase_month": "int",
    "season": "int",
}
_OUTCOME_TYPES = {
    "churned": "int",
    "churn_probability": "double",
    "revenue_at_risk": "double",
}
COUNTRY_FLAG_PREFIX = "country_"


def customer_column_type(name: str) -> str:
    """Return the data type of a column in a feature table or customer scores table."""
    return (
        "int"
        if name.startswith(COUNTRY_FLAG_PREFIX)
        else (MEASURE_TYPES | _OUTCOME_TYPES).get(name, "string")
    )


def build_feature_schema(country_columns: Sequence[str]) -> str:
    """Build the schema of a feature table, whose country flag columns depend on the source data."""
    return to_ddl(
        {
            name: customer_column_type(name)
            for name in (*MEASURE_TYPES, *country_columns, "churned")
        }
    )
