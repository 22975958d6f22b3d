"""DuckDB SQL fragments shared by the reference queries."""

IS_SALE = "quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL"
IS_RETURN = "quantity < 0 AND customer_id IS NOT NULL"
LINE_VALUE = "CAST(CAST(unit_price AS DECIMAL(21, 3)) * quantity AS DECIMAL(21, 3))"
INVOICE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

CUTOFF = "TIMESTAMP '2011-09-30'"
IN_LABEL_PERIOD = (
    "invoice_date BETWEEN TIMESTAMP '2011-10-01' AND TIMESTAMP '2011-12-31'"
)

SALES_CTE = (
    f"sales AS (SELECT *, {LINE_VALUE} AS revenue FROM invoice_lines WHERE {IS_SALE})"
)
FEED_SALES_CTE = f"feed_sales AS (SELECT *, {LINE_VALUE} AS revenue FROM invoice_feed WHERE {IS_SALE})"
CHURNED = f"CAST(customer_id NOT IN (SELECT customer_id FROM sales WHERE {IN_LABEL_PERIOD}) AS INT)"

RULE_SEGMENT = """
    CASE WHEN recency <= 30 AND frequency >= 5 THEN 'Champion'
         WHEN recency <= 60 AND frequency >= 3 THEN 'Loyal'
         WHEN recency <= 30 THEN 'New Customer'
         WHEN recency > 120 AND frequency >= 3 THEN 'At Risk'
         WHEN recency > 180 THEN 'Lost'
         ELSE 'Potential Loyalist' END"""

SCORE_SEGMENT = """
    CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion'
         WHEN r_score >= 4 AND f_score = 3 THEN 'Loyal Customer'
         WHEN r_score >= 4 THEN 'New Customer'
         WHEN r_score = 3 AND f_score >= 3 THEN 'Potential Loyalist'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
         ELSE 'Lost Customer' END"""

RISK_BAND = """
    CASE WHEN churn_probability > 0.7::DOUBLE THEN 'high'
         WHEN churn_probability > 0.4::DOUBLE THEN 'moderate' ELSE 'low' END"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Parse each export line into a status and, when it is 'ok', typed fields. Bytes are decoded as Latin-1.
PARSED_EXPORT_CTE = rf"""
decoded AS (
    SELECT file_name, line_no,
           array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], '')
               || ',' AS line
    FROM invoice_export WHERE line_no <> 1 AND octet_length(raw_line) > 0
),
fields AS (
    SELECT file_name, line_no, regexp_full_match(line, '(?:{_FIELD_PATTERN},){{8}}') AS well_formed,
           [nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line, '{_FIELD_PATTERN},', 1)] AS f
    FROM decoded
),
judged AS (
    SELECT file_name, line_no, f,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN NOT regexp_full_match(f[4], '-?\d{{1,9}}') THEN 'bad_quantity'
                WHEN NOT regexp_full_match(f[5], '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):\d\d')
                     OR contains(f[5], '/0000 ')
                     OR (f[5] IS NOT NULL AND try_strptime(f[5], '%m/%d/%Y %H:%M') IS NULL) THEN 'bad_date'
                WHEN NOT regexp_full_match(f[6], '-?\d{{1,7}}(\.\d{{1,3}})?') THEN 'bad_price'
                WHEN NOT regexp_full_match(f[7], '\d{{1,18}}(\.0)?') THEN 'bad_customer'
                ELSE 'ok' END AS status
    FROM fields
),
parsed AS (
    SELECT file_name, line_no, status, v[1] AS invoice_no, v[2] AS stock_code, v[3] AS description,
           v[4]::INT AS quantity, strptime(v[5], '%m/%d/%Y %H:%M') AS invoice_date,
           v[6]::DECIMAL(10, 3) AS unit_price, regexp_extract(v[7], '\d+')::BIGINT AS customer_id,
           v[8] AS country
    FROM (SELECT *, IF(status = 'ok', f, NULL) AS v FROM judged)
)"""


def as_double(decimal_expr: str) -> str:
    """Build SQL that casts a decimal to the nearest double, via VARCHAR to avoid rounding twice."""
    return f"CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE)"
