"""Reference SQL for the feature queries."""

from staypower.queries.cleaning_sql import RETURN_RATES, RETURN_RATES_AT_CUTOFF
from staypower.queries.common_sql import (
    CHURNED,
    CUTOFF,
    FEED_SALES_CTE,
    IN_LABEL_PERIOD,
    INVOICE_COLUMNS,
    PARSED_EXPORT_CTE,
    SALES_CTE,
    as_double,
)

_COUNTRY_GROUPS_CTE = f"""
{SALES_CTE},
training AS (FROM sales WHERE invoice_date <= {CUTOFF}),
homes AS (
    SELECT customer_id, country FROM training WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
),
ranked AS (
    SELECT country, count(*) AS customers,
           row_number() OVER (ORDER BY count(*) DESC, country)::INT AS country_rank
    FROM homes GROUP BY country
),
grouped AS (
    SELECT customer_id, IF(country_rank <= 5, country, 'Other') AS country_group
    FROM (SELECT DISTINCT customer_id FROM training)
    LEFT JOIN homes USING (customer_id) LEFT JOIN ranked USING (country)
)"""

CUSTOMER_FEATURES = f"""
WITH {_COUNTRY_GROUPS_CTE},
measured AS (
    SELECT customer_id, date_sub('day', max(invoice_date), {CUTOFF}) AS recency,
           count(DISTINCT invoice_no) AS frequency, {as_double("sum(revenue)")} AS monetary,
           monetary / count(*) AS avg_order_value, count(DISTINCT stock_code) AS unique_products,
           sum(quantity)::BIGINT AS total_items,
           date_sub('day', min(invoice_date), max(invoice_date)) AS tenure,
           month(max(invoice_date))::INT AS last_month
    FROM training GROUP BY customer_id
)
SELECT measured.* EXCLUDE (last_month), return_rate, last_month AS last_purchase_month,
       [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0][last_month] AS season, country_group, {CHURNED} AS churned
FROM measured JOIN ({RETURN_RATES}) USING (customer_id) JOIN grouped USING (customer_id)
"""

LEAK_FREE_FEATURES = f"""
SELECT features.* REPLACE (rates.return_rate AS return_rate)
FROM ({CUSTOMER_FEATURES}) AS features JOIN ({RETURN_RATES_AT_CUTOFF}) AS rates USING (customer_id)
"""

PRIMARY_COUNTRY_RANKS = (
    f"WITH {_COUNTRY_GROUPS_CTE} SELECT *, country_rank <= 5 AS kept FROM ranked"
)

COUNTRY_FLAGS = f"""
WITH {_COUNTRY_GROUPS_CTE}
SELECT customer_id, 'country_' || name AS feature_name, (name = country_group)::INT AS flag
FROM (SELECT *, unnest((SELECT list(DISTINCT country_group) FROM grouped)) AS name FROM grouped)
"""

PERIOD_COUNTS = f"""
WITH {SALES_CTE},
placed AS (
    SELECT *, CASE WHEN invoice_date IS NULL THEN 'undated'
                   WHEN invoice_date <= {CUTOFF} THEN 'training'
                   WHEN invoice_date < TIMESTAMP '2011-10-01' THEN 'gap'
                   WHEN {IN_LABEL_PERIOD} THEN 'label' ELSE 'after' END AS place
    FROM sales
)
SELECT period_name, count(place) AS line_count, count(DISTINCT customer_id) AS customers,
       {as_double("coalesce(sum(revenue), 0)")} AS revenue
FROM unnest(['training', 'gap', 'label', 'after', 'undated']) AS periods(period_name)
LEFT JOIN placed ON place = period_name
GROUP BY period_name
"""

LABEL_SUMMARY = f"""
WITH {SALES_CTE},
known AS (SELECT DISTINCT customer_id FROM sales WHERE invoice_date <= {CUTOFF}),
labelled AS (SELECT {CHURNED} AS label FROM known)
SELECT count(*) AS customers, count(*) FILTER (label = 0) AS active, count(*) FILTER (label = 1) AS churned,
       avg(label) AS churn_rate,
       (SELECT count(DISTINCT customer_id) FROM sales ANTI JOIN known USING (customer_id)
        WHERE {IN_LABEL_PERIOD}) AS newcomers
FROM labelled
"""

SNAPSHOT_FEATURES = f"""
WITH {SALES_CTE},
repeated AS (SELECT *, last_day(make_date(2011, unnest(range(3, 10)), 1)) AS snapshot_date FROM sales),
active AS (
    SELECT DISTINCT snapshot_date, customer_id, 0 AS label FROM repeated
    WHERE invoice_date BETWEEN (snapshot_date + 1)::TIMESTAMP
                           AND last_day(snapshot_date + INTERVAL 3 MONTH)::TIMESTAMP
),
measured AS (
    SELECT snapshot_date, customer_id, date_sub('day', max(invoice_date), snapshot_date::TIMESTAMP) AS recency,
           date_sub('day', min(invoice_date), max(invoice_date)) AS tenure,
           count(DISTINCT invoice_no) AS frequency, {as_double("sum(revenue)")} AS monetary
    FROM repeated WHERE invoice_date <= snapshot_date::TIMESTAMP GROUP BY snapshot_date, customer_id
)
SELECT measured.*, coalesce(label, 1) AS churned
FROM measured LEFT JOIN active USING (snapshot_date, customer_id)
"""

MERGED_TOTALS = f"""
WITH {SALES_CTE}, {FEED_SALES_CTE},
together AS (SELECT *, false AS fed FROM sales UNION ALL BY NAME SELECT *, true AS fed FROM feed_sales)
SELECT customer_id, max(invoice_date) AS last_purchase_date,
       (DATE '2012-03-01' - last_purchase_date::DATE)::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency, count(DISTINCT stock_code) AS unique_products,
       {as_double("sum(revenue)")} AS monetary, monetary / count(*) AS avg_order_value,
       CASE WHEN bool_and(fed) THEN 'inserted' WHEN bool_or(fed) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM together GROUP BY customer_id
"""

METRICS_AT_YEAR_END = f"""
WITH {SALES_CTE}
SELECT customer_id, date_sub('day', max(invoice_date), TIMESTAMP '2011-12-31') AS recency,
       count(DISTINCT invoice_no) AS frequency, {as_double("sum(revenue)")} AS monetary
FROM sales WHERE invoice_date <= TIMESTAMP '2011-12-31' GROUP BY customer_id
"""

EXPORT_FEATURES = f"""
WITH {PARSED_EXPORT_CTE}, invoice_lines AS (SELECT {INVOICE_COLUMNS} FROM parsed WHERE status = 'ok')
FROM ({CUSTOMER_FEATURES})
"""
