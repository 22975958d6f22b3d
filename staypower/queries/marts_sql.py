"""Reference SQL for the warehouse queries."""

from staypower.queries.cleaning_sql import return_rates_sql
from staypower.queries.common_sql import (
    CHURNED,
    CUTOFF,
    INVOICE_COLUMNS,
    IS_SALE,
    LINE_VALUE,
    PARSED_EXPORT_CTE,
    SALES_CTE,
    SCORE_SEGMENT,
    as_double,
)

_SEGMENTED_CTE = f"""
segmented AS (
    SELECT *, {SCORE_SEGMENT} AS segment_label, round(spend * 0.35, 2)::DECIMAL(31, 2) AS flat_estimate
    FROM (
        SELECT customer_id, max(invoice_date) AS last_sale, count(DISTINCT invoice_no) AS invoices,
               count(DISTINCT stock_code) AS products, sum(revenue) AS spend, count(*) AS lines,
               (DATE '2012-01-01' - last_sale::DATE)::INT AS days_since,
               ntile(5) OVER (ORDER BY last_sale::DATE NULLS FIRST, customer_id)::INT AS r_score,
               ntile(5) OVER (ORDER BY invoices, customer_id)::INT AS f_score,
               ntile(5) OVER (ORDER BY spend, customer_id)::INT AS m_score
        FROM sales GROUP BY customer_id
    )
)"""

STAGED_TRANSACTIONS = f"""
WITH {SALES_CTE} SELECT * REPLACE (round(unit_price, 2)::DECIMAL(10, 2) AS unit_price) FROM sales
"""

CUSTOMER_SEGMENTS = f"""
WITH {SALES_CTE}, {_SEGMENTED_CTE}
SELECT customer_id, last_sale AS last_purchase_date, invoices AS frequency, {as_double("spend")} AS monetary,
       monetary / lines AS avg_order_value, products AS unique_products, days_since AS recency_days,
       r_score, f_score, m_score, (r_score + f_score + m_score) / 15 AS combined_score, segment_label
FROM segmented
"""

REVENUE_AT_RISK = f"""
WITH {SALES_CTE}, {_SEGMENTED_CTE}
SELECT customer_id, segment_label, {as_double("spend")} AS monetary, days_since AS recency_days,
       invoices AS frequency, return_rate, churned, flat_estimate AS estimated_revenue_at_risk
FROM segmented LEFT JOIN prior_features USING (customer_id)
"""

# Excludes the two columns that depend on the run date.
SEGMENT_CHANGES_AFTER_FEED = f"""
WITH earlier AS (WITH {SALES_CTE}, {_SEGMENTED_CTE} SELECT customer_id, segment_label AS previous_segment FROM segmented),
all_lines AS (FROM invoice_lines UNION ALL SELECT {INVOICE_COLUMNS} FROM invoice_feed),
later AS (WITH sales AS (SELECT *, {LINE_VALUE} AS revenue FROM all_lines WHERE {IS_SALE}), {_SEGMENTED_CTE} FROM segmented)
SELECT customer_id, previous_segment, segment_label, last_sale AS last_purchase_date, invoices AS frequency,
       {as_double("spend")} AS monetary, churned, flat_estimate AS estimated_revenue_at_risk
FROM later LEFT JOIN earlier USING (customer_id) LEFT JOIN prior_features USING (customer_id)
WHERE segment_label IS DISTINCT FROM previous_segment
"""

EXPORT_SEGMENT_SUMMARY = f"""
WITH {PARSED_EXPORT_CTE},
sales AS (SELECT *, {LINE_VALUE} AS revenue FROM parsed WHERE {IS_SALE}),
{_SEGMENTED_CTE},
labelled AS (
    SELECT customer_id, return_rate, {CHURNED} AS churned FROM ({return_rates_sql("parsed")})
    WHERE customer_id IN (SELECT customer_id FROM sales WHERE invoice_date <= {CUTOFF})
)
SELECT segment_label, count(*) AS customers, count(churned) AS labelled_customers,
       count(*) FILTER (churned = 1) AS churned_customers, avg(return_rate) AS avg_return_rate,
       {as_double("sum(spend)")} AS monetary, sum(flat_estimate) AS estimated_revenue_at_risk
FROM segmented LEFT JOIN labelled USING (customer_id) GROUP BY segment_label
"""


def _load_report_sql(table_name: str, relation: str, value_column: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE SELECT * FROM {relation})) AS column_count,
               count(DISTINCT customer_id) AS customers,
               (SELECT list_sum([*COLUMNS(*)])::BIGINT
                FROM (SELECT count(*) - count(COLUMNS(*)) FROM {relation})) AS null_cells,
               coalesce(sum({value_column}), 0)::DOUBLE AS total_value
        FROM {relation}"""


LOAD_REPORT = f"""
{_load_report_sql("raw_transactions", f"(WITH {SALES_CTE} FROM sales)", "revenue")}
UNION ALL {_load_report_sql("customer_features", "prior_features", "monetary")}
"""


def _check_sql(table_name: str, relation: str, columns: str, check_name: str) -> str:
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns.split(","))
    failures = {
        "not_null": f"FROM {relation} WHERE NOT ({not_null})",
        "unique": f"SELECT 1 FROM {relation} WHERE {not_null} GROUP BY {columns} HAVING count(*) > 1",
    }[check_name]
    return f"SELECT '{table_name}', '{columns}', '{check_name}', count(*), (SELECT count(*) FROM ({failures})) FROM {relation}"


def _check_results_sql(first_column: str, checks: list[str]) -> str:
    columns = f"{first_column}, column_name, check_name, rows_checked, failures"
    return f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(checks)}) AS results({columns})"


_NOT_NULL_COLUMNS = ("invoice_no", "customer_id", "quantity", "revenue")

MART_CHECK_RESULTS = f"WITH {SALES_CTE}, {_SEGMENTED_CTE}" + _check_results_sql(
    "model_name",
    [
        *(
            _check_sql("stg_transactions", "sales", column, "not_null")
            for column in _NOT_NULL_COLUMNS
        ),
        _check_sql("customer_segments", "segmented", "customer_id", "unique"),
        _check_sql("customer_segments", "segmented", "customer_id", "not_null"),
        _check_sql(
            "revenue_at_risk", f"({REVENUE_AT_RISK})", "customer_id", "not_null"
        ),
    ],
)

SOURCE_CHECK_RESULTS = _check_results_sql(
    "table_name",
    [
        *(
            _check_sql(
                table,
                f"(SELECT *, {LINE_VALUE} AS revenue FROM {table})",
                column,
                "not_null",
            )
            for table in ("invoice_lines", "invoice_feed")
            for column in _NOT_NULL_COLUMNS
        ),
        _check_sql("invoice_lines", "invoice_lines", "invoice_no,stock_code", "unique"),
        _check_sql("invoice_feed", "invoice_feed", "invoice_no,stock_code", "unique"),
        _check_sql("prior_features", "prior_features", "customer_id", "not_null"),
        _check_sql("prior_features", "prior_features", "customer_id", "unique"),
    ],
)
