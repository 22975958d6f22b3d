"""Reference SQL for the cleaning queries."""

from staypower.queries.common_sql import (
    CUTOFF,
    INVOICE_COLUMNS,
    IS_RETURN,
    IS_SALE,
    LINE_VALUE,
    PARSED_EXPORT_CTE,
    SALES_CTE,
)
from staypower.sources.schemas import INVOICE_TYPES

PARSED_LINES = f"WITH {PARSED_EXPORT_CTE} SELECT * FROM parsed"

EXPORT_SALES = f"WITH {PARSED_EXPORT_CTE} SELECT {INVOICE_COLUMNS}, {LINE_VALUE} AS revenue FROM parsed WHERE {IS_SALE}"

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS null_count, null_count / nullif(row_count, 0) AS null_share
        FROM invoice_lines"""
    for position, (name, data_type) in enumerate(INVOICE_TYPES.items(), start=1)
)

CLEANING_RECONCILIATION = f"""
WITH judged AS (
    SELECT quantity, {LINE_VALUE} AS value,
           CASE WHEN quantity IS NULL OR quantity = 0 THEN 'no_quantity'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN quantity < 0 THEN 'return'
                WHEN unit_price IS NULL OR unit_price <= 0 THEN 'no_price'
                ELSE 'sale' END AS verdict
    FROM invoice_lines
)
SELECT outcome, count(verdict) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(value), 0) AS line_value
FROM unnest(['no_quantity', 'no_customer', 'return', 'no_price', 'sale']) AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome
"""

RETURNED_LINES = (
    f"SELECT *, -{LINE_VALUE} AS return_value FROM invoice_lines WHERE {IS_RETURN}"
)


def return_rates_sql(source: str) -> str:
    """Build the SQL for per-customer return rates over a table or subquery of invoice lines."""
    return f"""
        SELECT customer_id, units_sold, coalesce(returned, 0) AS units_returned,
               units_returned / (units_sold + units_returned) AS return_rate
        FROM (SELECT customer_id, sum(quantity)::BIGINT AS units_sold FROM {source} WHERE {IS_SALE} GROUP BY 1)
        LEFT JOIN (
            SELECT customer_id, -sum(quantity)::BIGINT AS returned FROM {source} WHERE {IS_RETURN} GROUP BY 1
        ) USING (customer_id)"""


RETURN_RATES = return_rates_sql("invoice_lines")

RETURN_RATES_AT_CUTOFF = f"""
SELECT known.*, whole.return_rate AS all_history_rate
FROM ({return_rates_sql(f"(FROM invoice_lines WHERE invoice_date <= {CUTOFF})")}) AS known
JOIN ({RETURN_RATES}) AS whole USING (customer_id)
"""

SALES_AFTER_CSV = f"""
WITH {SALES_CTE}
SELECT * REPLACE (
    nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, nullif(country, '') AS country
) FROM sales
"""
