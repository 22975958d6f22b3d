"""Reference SQL for the exploration queries."""

from staypower.queries.common_sql import (
    CHURNED,
    CUTOFF,
    IS_RETURN,
    IS_SALE,
    LINE_VALUE,
    RULE_SEGMENT,
    SALES_CTE,
    SCORE_SEGMENT,
    as_double,
)

MONTHLY_REVENUE = f"""
WITH {SALES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, {as_double("sum(revenue)")} AS revenue
FROM sales WHERE invoice_date IS NOT NULL GROUP BY 1
"""

MONTHLY_NET_REVENUE = f"""
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month,
       coalesce(sum({LINE_VALUE}) FILTER (quantity > 0), 0) AS revenue,
       coalesce(sum(-{LINE_VALUE}) FILTER (quantity < 0), 0) AS return_value,
       revenue - return_value AS net_revenue
FROM invoice_lines WHERE invoice_date IS NOT NULL AND (({IS_SALE}) OR ({IS_RETURN})) GROUP BY 1
"""

RETURN_SPEND_POINTS = """
SELECT customer_id, IF(churned = 1, 'Churned', 'Active') AS status, return_rate, monetary
FROM prior_features WHERE return_rate IS NOT NULL
"""

RETURN_SPEND_GRID = """
SELECT churned, least(greatest(floor(20 * return_rate), 0), 19)::INT AS rate_bin,
       (monetary >= 10)::INT + (monetary >= 100)::INT + (monetary >= 1000)::INT + (monetary >= 10000)::INT
           AS spend_bin,
       count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY churned) AS class_share
FROM prior_features WHERE return_rate IS NOT NULL GROUP BY 1, 2, 3
"""


def _rule_segments_sql(as_of: str) -> str:
    return f"""
        SELECT customer_id, date_sub('day', max(invoice_date), {as_of}) AS recency,
               count(DISTINCT invoice_no) AS frequency, {RULE_SEGMENT} AS segment
        FROM sales WHERE invoice_date <= {as_of} GROUP BY customer_id"""


RULE_SEGMENTS = f"WITH {SALES_CTE} {_rule_segments_sql(CUTOFF)}"

CHURN_BY_RULE_SEGMENT = f"""
WITH {SALES_CTE}
SELECT segment, count(*) AS customers, sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC, segment)::INT AS churn_rank
FROM (SELECT segment, {CHURNED} AS churned FROM ({_rule_segments_sql(CUTOFF)})) GROUP BY segment
"""

SEGMENT_TRANSITIONS = f"""
WITH {SALES_CTE}
SELECT coalesce(earlier.segment, 'None') AS from_segment, later.segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM ({_rule_segments_sql(CUTOFF)}) AS later
LEFT JOIN ({_rule_segments_sql("TIMESTAMP '2011-06-30'")}) AS earlier USING (customer_id)
GROUP BY 1, 2
"""

SEGMENT_BACKTEST = f"""
WITH {SALES_CTE},
scored AS (
    SELECT customer_id, sum(revenue) AS spend, {CHURNED} AS churned,
           ntile(5) OVER (ORDER BY max(invoice_date)::DATE, customer_id) AS r_score,
           ntile(5) OVER (ORDER BY count(DISTINCT invoice_no), customer_id) AS f_score
    FROM sales WHERE invoice_date <= {CUTOFF} GROUP BY customer_id
)
SELECT {SCORE_SEGMENT} AS segment_label, count(*) AS customers, avg(churned) AS churn_rate,
       {as_double("sum(spend)")} AS monetary, monetary * 0.35 AS flat_estimate,
       {as_double("sum(spend * churned)")} AS churned_monetary
FROM scored GROUP BY 1
"""

SALES_WITH_COHORT = f"""
WITH {SALES_CTE}
SELECT invoice_no, stock_code, customer_id, invoice_date, revenue,
       strftime(invoice_date, '%Y-%m') AS invoice_month, strftime(first_sale, '%Y-%m') AS cohort_month,
       date_diff('month', first_sale, invoice_date)::INT AS month_offset
FROM (SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_sale FROM sales)
"""

_COHORT_TOTALS_CTE = f"""
cells AS (
    SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS active_customers,
           first(active_customers) OVER since AS cohort_size,
           sum(revenue) AS spend, sum(spend) OVER since AS spend_so_far
    FROM ({SALES_WITH_COHORT}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2
    WINDOW since AS (PARTITION BY cohort_month ORDER BY month_offset)
)"""

COHORT_RETENTION = f"""
WITH {_COHORT_TOTALS_CTE}
SELECT cohort_month, month_offset, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM cells
"""

_MONTH_COLUMNS = ", ".join(
    f"max(retention) FILTER (month_offset = {month}) AS m{month}" for month in range(12)
)

COHORT_RETENTION_MATRIX = f"SELECT cohort_month, cohort_size, {_MONTH_COLUMNS} FROM ({COHORT_RETENTION}) GROUP BY 1, 2"

COHORT_REVENUE = f"""
WITH {_COHORT_TOTALS_CTE}
SELECT cohort_month, month_offset, {as_double("spend")} AS revenue,
       {as_double("spend_so_far")} AS cumulative_revenue,
       cumulative_revenue / cohort_size AS revenue_per_customer
FROM cells
"""

EXPLORATION_REPORT = f"""
SELECT 'monthly_revenue' AS report, invoice_month AS label, 0 AS month_offset, revenue AS amount
FROM ({MONTHLY_REVENUE})
UNION ALL SELECT 'segment_churn', {RULE_SEGMENT}, 0, avg(churned) FROM prior_features GROUP BY 2
UNION ALL SELECT 'cohort_retention', cohort_month, month_offset, retention FROM ({COHORT_RETENTION})
WHERE month_offset < 12
"""
