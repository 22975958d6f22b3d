"""Reference SQL for the streaming queries' final tables, computed over the entire feed."""

from staypower.queries.cleaning_sql import return_rates_sql
from staypower.queries.common_sql import (
    FEED_SALES_CTE,
    INVOICE_COLUMNS,
    IS_RETURN,
    IS_SALE,
    LINE_VALUE,
    PARSED_EXPORT_CTE,
    as_double,
)

LIVE_ROWS_WITHOUT_INSERT_TIME = f"""
WITH {FEED_SALES_CTE}
SELECT invoice_no, customer_id, stock_code, quantity, round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
       round(revenue, 2)::DECIMAL(10, 2) AS revenue, country, invoice_date
FROM feed_sales WHERE round(revenue, 2) < 100000000
"""

FILE_RECONCILIATION = f"""
WITH {PARSED_EXPORT_CTE}
SELECT file_name, count(*) FILTER ({IS_SALE}) AS sale_count, count(*) FILTER ({IS_RETURN}) AS return_count,
       count(*) FILTER (status = 'ok') - sale_count - return_count AS dropped_count,
       count(*) FILTER (status <> 'ok') AS unreadable_count,
       coalesce(sum({LINE_VALUE}) FILTER ({IS_SALE}), 0) AS revenue,
       coalesce(sum(-{LINE_VALUE}) FILTER ({IS_RETURN}), 0) AS return_value
FROM parsed GROUP BY file_name
"""

FEED_CUSTOMER_TOTALS = f"""
WITH {FEED_SALES_CTE}
SELECT customer_id, min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
       count(DISTINCT invoice_no) AS frequency, count(DISTINCT stock_code) AS unique_products,
       sum(quantity)::BIGINT AS total_items, {as_double("sum(revenue)")} AS monetary,
       monetary / count(*) AS avg_order_value
FROM feed_sales GROUP BY customer_id
"""

FEED_RETURN_RATES = return_rates_sql("invoice_feed")

FEED_MONTHLY_REVENUE = f"""
WITH {FEED_SALES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, count(*) AS sale_count, sum(revenue) AS revenue
FROM feed_sales WHERE invoice_date IS NOT NULL GROUP BY 1
"""

DELIVERY_LOG = f"""
SELECT batch_no, min(feed.sent_at) AS sent_at, count(*) AS row_count,
       count(*) FILTER ({IS_SALE}) AS sale_count,
       count(*) FILTER (invoice_date + INTERVAL 24 HOUR < feed.sent_at) AS late_count,
       count(*) - count(invoice_date) AS undated_count
FROM invoice_feed AS feed GROUP BY batch_no
"""

DISTINCT_FEED_SALES = (
    f"WITH {FEED_SALES_CTE} SELECT DISTINCT {INVOICE_COLUMNS}, revenue FROM feed_sales"
)

HIGH_RISK_PURCHASES = f"""
WITH {FEED_SALES_CTE}
SELECT batch_no, sent_at, invoice_no, stock_code, customer_id, invoice_date, revenue, churn_probability,
       monetary * churn_probability AS revenue_at_risk
FROM feed_sales JOIN prior_scores USING (customer_id) WHERE churn_probability > 0.7::DOUBLE
"""
